"""Analyses of the landed bar files.

Each run lands whole snapshots, so a key recurs across runs and sometimes
changes. A run's *version* of a key is its row with the latest ``landed_at``,
then the greatest ``source_file``, then the greatest value texts; ties of a
file landed twice therefore collapse to one version. Versions are computed
with one partially aggregated ``max(struct(...))`` per (key, run), which
keeps a hot symbol from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.labels import is_valid_date_label, label_date, last_weekday_of_month
from barkeep.functions.numbers import row_key
from barkeep.schemas import BAR_VALUE_COLUMNS, LANDING_COLUMNS

VERSION_ORDER = ["landed_at", "source_file", *BAR_VALUE_COLUMNS]


def _same(a: str, b: str) -> F.Column:
    """Null-safe equality of all value columns between prefixes a and b."""
    eq = F.lit(True)
    for c in BAR_VALUE_COLUMNS:
        eq = eq & F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return eq


def with_pk(landing: DataFrame) -> DataFrame:
    """Add the bar key to landed rows."""
    return landing.withColumn("pk", row_key("symbol", "week_from"))


def run_versions(landing: DataFrame) -> DataFrame:
    """One row per (pk, run_id): that run's version, NULL keys dropped.

    Rows are partitioned by ``pk`` only and ordered by run, then landing order
    (latest first); the first row of each run is its version. Callers that go
    on to compare a key's runs in run order window over the same ``pk``
    partitioning and ordering, so the whole chain needs one shuffle.
    """
    keyed = with_pk(landing).where(F.col("pk").isNotNull())
    order = [F.col("run_id").asc()] + [F.col(c).desc_nulls_last() for c in VERSION_ORDER + ["symbol", "week_from"]]
    w = Window.partitionBy("pk").orderBy(*order)
    marked = keyed.withColumn("_prev_run", F.lag("run_id").over(w))
    first = F.col("_prev_run").isNull() | (F.col("_prev_run") != F.col("run_id"))
    return marked.where(first).select("pk", "run_id", *VERSION_ORDER, "symbol", "week_from")


def latest_snapshot_bars(landing: DataFrame) -> DataFrame:
    """For each key, the version of the largest run that delivered it."""
    keyed = with_pk(landing).where(F.col("pk").isNotNull())
    order = ["run_id", *VERSION_ORDER, "symbol", "week_from"]
    w = Window.partitionBy("pk").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    best = keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("pk", "run_id", "symbol", "week_from", *BAR_VALUE_COLUMNS)


def bar_revisions(landing: DataFrame) -> DataFrame:
    """Every (pk, run) whose version differs from the previous delivering run."""
    v = run_versions(landing)
    w = Window.partitionBy("pk").orderBy("run_id")
    prev = v.select(
        "pk",
        "run_id",
        *BAR_VALUE_COLUMNS,
        F.lag("run_id").over(w).alias("prev_run_id"),
        *[F.lag(c).over(w).alias(f"old_{c}") for c in BAR_VALUE_COLUMNS],
    )
    changed = prev.where(F.col("prev_run_id").isNotNull() & ~_same("old_", ""))
    return changed.select(
        "pk",
        "run_id",
        "prev_run_id",
        "old_open",
        F.col("open").alias("new_open"),
        "old_close",
        F.col("close").alias("new_close"),
        "old_volume",
        F.col("volume").alias("new_volume"),
    )


def bar_versions_scd(landing: DataFrame) -> DataFrame:
    """Type-2 history of each key's values across runs.

    Consecutive runs with equal values merge into one version; a version holds
    from its first run until the run where the next differing version starts.
    """
    v = run_versions(landing)
    w = Window.partitionBy("pk").orderBy("run_id")
    marked = v.select(
        "*", *[F.lag(c).over(w).alias(f"old_{c}") for c in BAR_VALUE_COLUMNS], F.lag("run_id").over(w).alias("_p")
    )
    starts = marked.where(F.col("_p").isNull() | ~_same("old_", ""))
    out = starts.select(
        "pk",
        "symbol",
        "week_from",
        *BAR_VALUE_COLUMNS,
        F.col("run_id").alias("valid_from_run"),
        F.lead("run_id").over(w).alias("valid_to_run"),
    )
    return out.withColumn("is_current", F.col("valid_to_run").isNull())


def landing_snapshot_diff(landing: DataFrame) -> DataFrame:
    """Per symbol and run: labels added, removed, changed and unchanged
    against the symbol's previous run.

    Work happens at label level, partitioned by (symbol, label): one window
    marks each run's version and finds the label's previous and next
    delivering runs. One join with the symbol's run sequence then tells
    whether the label was also in the symbol's previous run (changed or
    unchanged, else added) and whether it is missing from the symbol's next
    run (removed there). Each label-version contributes to one or two
    (symbol, run) counters, summed with a partial aggregation.
    """
    rows = landing.where(F.col("week_from").isNotNull())
    by_label = Window.partitionBy("symbol", "week_from")
    order = [F.col("run_id").asc()] + [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    marked = rows.withColumn("_pr", F.lag("run_id").over(by_label.orderBy(*order)))
    v = marked.where(F.col("_pr").isNull() | (F.col("_pr") != F.col("run_id")))
    in_runs = by_label.orderBy("run_id")
    v = v.select(
        "symbol",
        "week_from",
        "run_id",
        *BAR_VALUE_COLUMNS,
        F.lag("run_id").over(in_runs).alias("_lprev"),
        F.lead("run_id").over(in_runs).alias("_lnext"),
        *[F.lag(c).over(in_runs).alias(f"old_{c}") for c in BAR_VALUE_COLUMNS],
    )
    by_symbol = Window.partitionBy("symbol").orderBy("run_id")
    seq = rows.select("symbol", "run_id").distinct().select(
        "symbol",
        "run_id",
        F.lag("run_id").over(by_symbol).alias("_sprev"),
        F.lead("run_id").over(by_symbol).alias("_snext"),
    )
    j = v.join(seq, ["symbol", "run_id"])
    in_prev = F.coalesce(F.col("_lprev") == F.col("_sprev"), F.lit(False))
    same = _same("old_", "")
    gone_next = F.col("_snext").isNotNull() & (F.col("_lnext").isNull() | (F.col("_lnext") != F.col("_snext")))

    def contribution(run, prev, added, removed, changed, unchanged):
        return F.struct(
            run.alias("t"),
            prev.alias("p"),
            added.cast("int").alias("a"),
            removed.cast("int").alias("r"),
            changed.cast("int").alias("c"),
            unchanged.cast("int").alias("u"),
        )

    no = F.lit(False)
    here = contribution(F.col("run_id"), F.col("_sprev"), ~in_prev, no, in_prev & ~same, in_prev & same)
    there = F.when(gone_next, contribution(F.col("_snext"), F.lit(None).cast("bigint"), no, F.lit(True), no, no))
    parts = j.select("symbol", F.explode(F.array(here, there)).alias("x")).where(F.col("x").isNotNull())
    counted = parts.groupBy("symbol", F.col("x.t").alias("run_id")).agg(
        F.max("x.p").alias("prev_run_id"),
        F.sum("x.a").cast("bigint").alias("added"),
        F.sum("x.r").cast("bigint").alias("removed"),
        F.sum("x.c").cast("bigint").alias("changed"),
        F.sum("x.u").cast("bigint").alias("unchanged"),
    )
    return counted.select("symbol", "run_id", "prev_run_id", "added", "removed", "changed", "unchanged")


def landing_exact_duplicates(landing: DataFrame) -> DataFrame:
    """Rows landed more than once, identical in every column, with copies."""
    g = landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def run_landing_summary(landing: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per run: files, rows, symbols, keys, landing window and late files."""
    keyed = with_pk(landing)
    per_run = keyed.groupBy("run_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("pk").alias("keys"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    per_file = landing.groupBy("run_id", "source_file").agg(F.max("landed_at").alias("_file_last"))
    late = (
        per_file.join(per_run.select("run_id", "first_landed"), "run_id")
        .where(F.col("_file_last") > F.col("first_landed") + F.make_interval(hours=F.lit(late_after_hours)))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("late_files"))
    )
    out = per_run.join(late, "run_id", "left")
    return out.select(
        "run_id",
        "files",
        "rows",
        "symbols",
        "keys",
        "first_landed",
        "last_landed",
        F.coalesce("late_files", F.lit(0)).cast("bigint").alias("late_files"),
    )


def open_month_bars(landing: DataFrame) -> DataFrame:
    """Bars labelled with an as-of date instead of the month's last weekday.

    Rows are hash-partitioned once by (symbol, month); the distinct-run count
    per label and the per-month check for a month-end label both reuse that
    partitioning, so the job shuffles once.
    """
    valid = landing.where(is_valid_date_label("week_from")).select(
        "symbol", "week_from", "run_id", F.substring("week_from", 1, 7).alias("month"), label_date("week_from").alias("_d")
    )
    closing = F.date_format(last_weekday_of_month(F.col("_d")), "yyyy-MM-dd")
    pinned = valid.withColumn("_is_closing", F.col("week_from") == closing).repartition("symbol", "month")
    per_label = pinned.groupBy("symbol", "month", "week_from").agg(
        F.count_distinct("run_id").alias("runs"), F.max("_is_closing").alias("_is_closing")
    )
    seen = F.max("_is_closing").over(Window.partitionBy("symbol", "month"))
    out = per_label.withColumn("closed_seen", seen).where(~F.col("_is_closing"))
    return out.select("symbol", "week_from", "runs", "closed_seen")


def approx_symbols_per_run(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per run, with HyperLogLog++ estimates of distinct symbols and keys."""
    return with_pk(landing).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"),
        F.approx_count_distinct("pk", rsd).cast("double").alias("approx_keys"),
    )


def run_restatement_summary(landing: DataFrame) -> DataFrame:
    """Per run: keys delivered, keys delivered before, and how many of those
    changed value since their previous delivery (restated)."""
    v = run_versions(landing)
    w = Window.partitionBy("pk").orderBy("run_id")
    prev = v.select(
        "run_id",
        *BAR_VALUE_COLUMNS,
        F.lag("run_id").over(w).alias("_prev"),
        *[F.lag(c).over(w).alias(f"old_{c}") for c in BAR_VALUE_COLUMNS],
    )
    seen = F.col("_prev").isNotNull()
    g = prev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(seen).alias("keys_seen_before"),
        F.count_if(seen & ~_same("old_", "")).alias("restated"),
    )
    return g.select(
        "run_id",
        "keys",
        "keys_seen_before",
        "restated",
        F.when(F.col("keys_seen_before") > 0, F.col("restated") / F.col("keys_seen_before")).alias("restated_share"),
    )
