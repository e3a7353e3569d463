"""Audits and data-quality checks of the history and the landed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.labels import clean_symbol, is_valid_date_label, month_of
from barkeep.functions.numbers import digits_only, parse_number, row_key
from barkeep.schemas import HISTORY_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]


def audit_uniqueness(df: DataFrame, key: str = "pk") -> DataFrame:
    """Exact key audit: n_keys, n_distinct, n_null, n_duplicates, unq.

    ``unq`` is the key count integer-divided by the distinct count, NULL when
    there are no keys; ``n_duplicates`` is exact where ``unq`` is lenient.
    """
    a = df.agg(
        F.count(key).alias("n_keys"),
        F.count_distinct(key).alias("n_distinct"),
        F.count_if(F.col(key).isNull()).alias("n_null"),
    )
    return a.select(
        "n_keys",
        "n_distinct",
        F.col("n_null").cast("bigint"),
        (F.col("n_keys") - F.col("n_distinct")).alias("n_duplicates"),
        F.when(F.col("n_distinct") > 0, F.expr("n_keys div n_distinct")).cast("bigint").alias("unq"),
    )


def status_of(unq: F.Column, n_duplicates: F.Column) -> F.Column:
    """Verdict from the ratio and duplicate count of a key audit."""
    return (
        F.when(unq.isNull(), F.lit("error"))
        .when(n_duplicates > 0, F.lit("duplicates"))
        .otherwise(F.lit("ok"))
    )


def run_status(audit: DataFrame) -> DataFrame:
    """Verdict of a key audit: ``error`` if absent or unq is NULL, then
    ``duplicates`` if any key repeats, else ``ok``. Always exactly one row."""
    one = audit.agg(
        F.max("unq").alias("unq"), F.max("n_duplicates").alias("n_duplicates"), F.count(F.lit(1)).alias("_n")
    )
    unq = F.when(F.col("_n") == 1, F.col("unq"))
    return one.select(
        unq.alias("unq"), F.col("n_duplicates"), status_of(unq, F.col("n_duplicates")).alias("status")
    )


def approx_key_audit(df: DataFrame, key: str = "pk", rsd: float = 0.01) -> DataFrame:
    """Key audit with a HyperLogLog++ distinct estimate instead of an exact one."""
    a = df.agg(F.count(key).alias("n_keys"), F.approx_count_distinct(key, rsd).alias("_d"))
    d = F.col("_d").cast("double")
    return a.select(
        "n_keys",
        d.alias("approx_distinct"),
        F.greatest(F.col("n_keys") - d, F.lit(0.0)).alias("approx_duplicates"),
    )


def duplicate_keys_report(df: DataFrame, key: str = "pk") -> DataFrame:
    """Keys stored more than once: copies and number of distinct row versions.

    Rows are partitioned by the key once; counting versions per row and then
    per key both reuse that partitioning.
    """
    keyed = df.where(F.col(key).isNotNull()).repartition(key)
    per_version = keyed.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.where(F.col("copies") > 1)


def dedup_history(df: DataFrame, key: str = "pk") -> DataFrame:
    """One row per non-NULL key (greatest close, open, high, low, volume);
    rows with a NULL key are kept as they are."""
    order = ["close", "open", "high", "low", "volume", "week_from", "symbol", "avg"]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*order)).alias("_b"))
        .select(*[F.col(f"_b.{c}").alias(c) for c in order], key)
    )
    nulls = df.where(F.col(key).isNull())
    return best.select(*HISTORY_COLUMNS).unionByName(nulls.select(*HISTORY_COLUMNS))


def repair_null_keys(df: DataFrame, key: str = "pk") -> DataFrame:
    """Fill NULL keys with symbol || week_from; other keys stay."""
    return df.withColumn(key, F.coalesce(F.col(key), row_key("symbol", "week_from"))).select(*HISTORY_COLUMNS)


def ohlc_sanity_violations(landing: DataFrame) -> DataFrame:
    """Landed bars breaking at least one sanity rule, with the rules sorted."""
    landing = landing.select(
        "run_id", "source_file", "symbol", "week_from", *PRICE_COLUMNS, "volume",
        *[parse_number(c).alias(f"_n_{c}") for c in PRICE_COLUMNS],
    )
    nums = {c: F.col(f"_n_{c}") for c in PRICE_COLUMNS}
    any_null = F.lit(False)
    for c in PRICE_COLUMNS + ["volume"]:
        any_null = any_null | F.col(c).isNull()
    not_numeric = F.lit(False)
    for c in PRICE_COLUMNS:
        not_numeric = not_numeric | (F.col(c).isNotNull() & nums[c].isNull())
    non_positive = F.lit(False)
    for c in PRICE_COLUMNS:
        non_positive = non_positive | F.coalesce(nums[c] <= 0, F.lit(False))
    o, h, lo, c = nums["open"], nums["high"], nums["low"], nums["close"]
    all_num = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    out_of_range = all_num & ((lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h))
    bad_volume = F.col("volume").isNotNull() & ~digits_only("volume")
    # Rule names in ascending order, so compacting keeps them sorted.
    rules = F.array_compact(
        F.array(
            F.when(bad_volume, F.lit("bad_volume")),
            F.when(non_positive, F.lit("non_positive")),
            F.when(not_numeric, F.lit("not_numeric")),
            F.when(any_null, F.lit("null_value")),
            F.when(F.coalesce(out_of_range, F.lit(False)), F.lit("range")),
        )
    )
    flagged = landing.select("run_id", "source_file", "symbol", "week_from", rules.alias("rules"))
    return flagged.where(F.size("rules") > 0)


def invalid_date_labels(landing: DataFrame) -> DataFrame:
    """Distinct missing or invalid date labels with row and run counts."""
    bad = landing.where(~F.coalesce(is_valid_date_label("week_from"), F.lit(False)))
    return bad.groupBy(F.col("week_from").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs")
    )


def symbol_case_conflicts(landing: DataFrame) -> DataFrame:
    """Clean symbols landed under more than one raw spelling."""
    per_raw = landing.groupBy(clean_symbol("symbol").alias("clean_symbol"), "symbol").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_clean = per_raw.groupBy("clean_symbol").agg(
        F.sort_array(F.collect_list("symbol")).alias("variants"), F.sum("_n").cast("bigint").alias("rows")
    )
    return per_clean.where(F.size("variants") > 1)


def stale_month_labels(history: DataFrame) -> DataFrame:
    """(symbol, month) pairs stored under several date labels.

    One partitioning by (symbol, month) serves both the per-label and the
    per-month counts.
    """
    pinned = history.withColumn("month", month_of("week_from")).repartition("symbol", "month")
    per_label = pinned.groupBy("symbol", "month", "week_from").agg(F.count(F.lit(1)).alias("_n"))
    per_month = per_label.groupBy("symbol", "month").agg(
        F.sort_array(F.collect_list("week_from")).alias("labels"),
        F.max("week_from").alias("kept_label"),
        (F.sum("_n") - F.max_by("_n", "week_from")).cast("bigint").alias("stale_rows"),
    )
    return per_month.where(F.size("labels") > 1)


def symbol_key_audit(df: DataFrame, key: str = "pk") -> DataFrame:
    """The key audit per symbol, so a symbol loaded twice stands out.

    Keys are first reduced to one row per (symbol, key) with their copies,
    then summed per symbol: two partial aggregations, no distinct count.
    """
    per_key = df.groupBy("symbol", key).agg(F.count(F.lit(1)).alias("_copies"))
    g = per_key.groupBy("symbol").agg(
        F.sum(F.when(F.col(key).isNotNull(), F.col("_copies"))).alias("n_keys"),
        F.count(key).alias("n_distinct"),
        F.sum(F.when(F.col(key).isNull(), F.col("_copies"))).alias("n_null"),
    )
    n_keys = F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint")
    n_distinct = F.col("n_distinct").cast("bigint")
    return g.select(
        "symbol",
        n_keys.alias("n_keys"),
        n_distinct.alias("n_distinct"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        (n_keys - n_distinct).alias("n_duplicates"),
        status_of(F.when(n_distinct > 0, F.lit(1)), n_keys - n_distinct).alias("status"),
    )
