"""The watchlist: which symbols and series a run requests, and how fresh they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.labels import clean_symbol


def active_entries(watchlist: DataFrame) -> DataFrame:
    """Entries not removed, with a non-blank symbol; symbol and series cleaned."""
    active = watchlist.where(
        F.col("removed_at").isNull() & F.col("symbol").isNotNull() & (F.trim("symbol") != "")
    )
    return active.withColumn("symbol", clean_symbol("symbol")).withColumn("series", F.lower("series"))


def fetch_symbol_list(watchlist: DataFrame) -> DataFrame:
    """One row per (symbol, series) to request, with entry count and lists."""
    return active_entries(watchlist).groupBy("symbol", "series").agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_set("list_name")).alias("lists")
    )


def watchlist_freshness(watchlist: DataFrame, screened: DataFrame) -> DataFrame:
    """Per active (symbol, series): requests, usable responses, last usable run."""
    wanted = active_entries(watchlist).select("symbol", "series").distinct()
    req = screened.select(
        clean_symbol("symbol").alias("symbol"), F.lower("series").alias("series"), "run_id", "kept"
    )
    per = req.groupBy("symbol", "series").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("kept").alias("kept"),
        F.max(F.when(F.col("kept"), F.col("run_id"))).alias("last_kept_run"),
    )
    out = wanted.join(per, ["symbol", "series"], "left")
    return out.select(
        "symbol",
        "series",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        "last_kept_run",
    )
