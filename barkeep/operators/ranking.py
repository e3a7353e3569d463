"""Exact ranks and positions within groups, without a group in one task.

A window partitioned by the group puts every row of a group in one task, and
an exact median buffers every value of the group. Here the rows are instead
range-partitioned on (group, value) and sorted inside each partition, so a
large group is spread over several tasks and equal (group, value) pairs stay
together. Each row's position inside its partition comes from
``monotonically_increasing_id`` (its low bits count rows in partition order);
the positioned rows are checkpointed once so every later step sees the same
partitions.
A small table of per-(partition, group) counts, at most partitions + groups
rows because every partition holds a contiguous key range, gives every
partition the number of rows of the group that sort before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.workspace import shared_root

_ROW_BITS = (1 << 33) - 1


def ranks_within(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_n`` (rows in the group), ``_rank`` (1 + rows of the group with a
    smaller value, so ties share a rank) and ``_pos`` (1-based position in
    value order; ties take consecutive positions in any order).

    ``value`` must not be NULL.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = df.repartitionByRange(p, group, value).sortWithinPartitions(group, value)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_lpos", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    )
    # Partition ids and positions must be the same in every branch below, so
    # the sorted rows are written once to the shared checkpoint folder (a
    # recomputation would sample new range bounds). The checkpoint keeps the
    # partitioning, so the steps below add no shuffle of the rows.
    shared_root(spark)
    s = s.checkpoint(eager=True)
    # Per (partition, group): rows and first local position. Small by design.
    stats = s.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_c"), F.min("_lpos").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = stats.select(
        "_pid",
        group,
        "_first",
        F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    # First local position of each (group, value): equal pairs share one
    # partition, and the data is already clustered by them, so this
    # aggregation and the join back need no further shuffle.
    firsts = s.groupBy(group, value, "_pid").agg(F.min("_lpos").alias("_vfirst"))
    out = s.join(F.broadcast(offsets), ["_pid", group]).join(firsts, [group, value, "_pid"])
    return out.select(
        *[c for c in df.columns],
        F.col("_n"),
        (F.col("_before") + F.col("_vfirst") - F.col("_first") + 1).alias("_rank"),
        (F.col("_before") + F.col("_lpos") - F.col("_first") + 1).alias("_pos"),
    )


def exact_median(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Median of ``value`` per group (mean of the two middle values for an
    even count), from positions rather than a buffered group."""
    r = ranks_within(df.where(F.col(value).isNotNull()), group, value, partitions)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    mid = r.where((F.col("_pos") == k1) | (F.col("_pos") == k2))
    return mid.groupBy(group).agg(F.avg(value).alias("median"))
