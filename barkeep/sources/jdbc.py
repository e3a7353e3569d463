"""JDBC: read a table, write a stage or export over a database connection.

Spark's JDBC writer can append or overwrite a table but not delete by key, so
upserts commit to the versioned history table; JDBC serves to scan a
warehouse table, to hand a stage to a warehouse, and to export. Reads can be
split over partitions on a numeric column; writes open one connection per
partition, capped by ``num_partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table; with a partition column the scan runs as parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def varchar_types(df: DataFrame, length: int = 256) -> str:
    """``createTableColumnTypes`` declaring every string column VARCHAR(length),
    so databases that cannot compare long text types can filter on them."""
    return ", ".join(
        f"`{f.name}` VARCHAR({length})" for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table`` (overwrite for a stage, append for an export)."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
