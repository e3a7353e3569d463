"""Delete-then-insert upsert of a stage into the history.

This is not a MERGE: every history copy of a staged key goes, every stage row
(duplicates included) comes in, and NULL keys never match, so rows with a
NULL key stay. Keys compare with plain equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.schemas import HISTORY_COLUMNS


def delete_matching(target: DataFrame, stage: DataFrame, key: str = "pk") -> DataFrame:
    """History rows whose key is NULL or matches no stage key (an anti-join)."""
    keys = stage.select(F.col(key).alias("_stage_key")).where(F.col("_stage_key").isNotNull())
    return target.join(keys, target[key] == keys["_stage_key"], "left_anti")


def upsert(target: DataFrame, stage_conformed: DataFrame, key: str = "pk") -> DataFrame:
    """Staged rows win for their keys; all other history stays."""
    return delete_matching(target, stage_conformed, key).unionByName(stage_conformed.select(*target.columns))


def latest_run_rows(run_bars: DataFrame, key: str = "pk") -> DataFrame:
    """Per key, all rows of the largest ``run_id`` that holds it. Rows with a NULL key are left out.

    One window over ``key``: a key's rows number at most the runs that delivered
    it, and the bars are shuffled once.
    """
    latest = F.max("run_id").over(Window.partitionBy(key))
    bars = run_bars.where(F.col(key).isNotNull()).withColumn("_latest_run", latest)
    return bars.where(F.col("run_id") == F.col("_latest_run")).drop("_latest_run")


def apply_runs_in_order(history: DataFrame, run_bars: DataFrame, key: str = "pk") -> DataFrame:
    """Result of upserting each run's bars in ascending ``run_id`` order.

    Applying runs one after another leaves, for every key any run delivered,
    exactly the rows of the largest run holding it; other history rows stay. So
    one upsert of these rows does.
    """
    return upsert(history.select(*HISTORY_COLUMNS), latest_run_rows(run_bars, key), key)


def upsert_change_counts(target: DataFrame, stage_conformed: DataFrame, key: str = "pk") -> DataFrame:
    """One row: rows deleted, kept, inserted; keys matched and new.

    Both sides are first reduced to one row per key (partial aggregation), then
    full-outer-joined on the key; NULL keys never match, as in the upsert.
    """
    stage_keys = stage_conformed.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_stage_rows"))
    hist_keys = target.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_rows"))
    j = hist_keys.join(stage_keys, hist_keys["_hk"] == stage_keys["_k"], "full_outer")
    matched = F.col("_hk").isNotNull() & F.col("_k").isNotNull()
    counts = j.agg(
        F.coalesce(F.sum(F.when(matched, F.col("_rows"))), F.lit(0)).alias("deleted"),
        F.coalesce(F.sum(F.when(~matched, F.col("_rows"))), F.lit(0)).alias("kept"),
        F.coalesce(F.sum("_stage_rows"), F.lit(0)).alias("inserted"),
        F.count_if(matched).alias("matched_keys"),
        F.count_if(F.col("_k").isNotNull() & F.col("_rows").isNull()).alias("new_keys"),
    )
    return counts.select(
        F.col("deleted").cast("bigint"),
        F.col("kept").cast("bigint"),
        F.col("inserted").cast("bigint"),
        F.col("matched_keys").cast("bigint"),
        F.col("new_keys").cast("bigint"),
        (F.col("kept") + F.col("inserted")).cast("bigint").alias("rows_after"),
    )
