"""JDBC stage round trip on Derby's in-memory database (embedded, no server)."""

import uuid

from pyspark.sql import functions as F

from barkeep.jobs import history_jobs
from barkeep.sources.jdbc import read_jdbc, write_jdbc


def test_stage_round_trip_through_jdbc(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    stage = history_jobs.write_stage(spark, folder)
    url = f"jdbc:derby:memory:stage{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc(stage, url, "STAGE", properties=props, num_partitions=2)
    back = read_jdbc(spark, url, "STAGE", properties=props)
    back = back.select([F.col(c.upper()).alias(c) for c in stage.columns])
    assert back.count() == stage.count()
    assert back.exceptAll(stage).count() == 0
    # Overwrite replaces, it does not add.
    write_jdbc(stage, url, "STAGE", properties=props)
    assert read_jdbc(spark, url, "STAGE", properties=props).count() == stage.count()


def test_partitioned_jdbc_read(spark):
    df = spark.range(0, 1000).selectExpr("id", "cast(id % 7 as string) AS k")
    url = f"jdbc:derby:memory:part{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc(df, url, "T", properties=props)
    back = read_jdbc(spark, url, "T", properties=props, partition_column="ID", lower_bound=0, upper_bound=1000, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 1000


def test_read_table_by_path_and_name(spark, data_dir):
    from barkeep.sources.tables import read_project_table, read_table

    path = str(data_dir / "sf0.001" / "bar_history.parquet")
    by_path = read_table(spark, path)
    by_path.createOrReplaceTempView("history_for_read_test")
    assert read_table(spark, "history_for_read_test").count() == by_path.count()
    assert read_project_table(spark, str(data_dir / "sf0.001"), "bar_history").columns[0] == "week_from"
