"""Streams over landed bar files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep import workspace
from barkeep.functions.labels import is_valid_date_label
from barkeep.functions.numbers import midpoint, parse_number, row_key
from barkeep.plans.history_table import HistoryTable
from barkeep.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA
from barkeep.streaming.common import batch_folder_writer, count_by_batch, file_stream, read_batches, read_current, run

# History rows carry the run that delivered them, so a late file of an
# already applied run can be recognised as that run.
REPLAY_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("run_id", T.LongType())])


def landing_stream(spark: SparkSession, source: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Landed bar files arriving in folder ``source`` (names matching ``pattern``)."""
    return file_stream(spark, source, pattern, LANDING_SCHEMA, max_files)


def landed_bars(df: DataFrame) -> DataFrame:
    """Landed rows as history rows plus ``run_id``."""
    df = df.withColumn("_o", parse_number("open")).withColumn("_c", parse_number("close"))
    o, c = F.col("_o"), F.col("_c")
    return df.select(
        "week_from",
        o.alias("open"),
        "high",
        "low",
        c.alias("close"),
        "volume",
        "symbol",
        midpoint(o, c).cast("double").alias("avg"),
        row_key("symbol", "week_from").alias("pk"),
        "run_id",
    )


def fold_runs(current: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows to upsert into history rows that carry their run, for a micro-batch of runs.

    Per key, the batch's largest run wins over history rows of an older (or
    no) run; rows of the same run as the history's are added (a late file);
    rows of an older run than the history's are ignored. The result equals
    applying every run seen so far in run order, whatever the arrival order.
    """
    columns = REPLAY_SCHEMA.fieldNames()
    both = bars.select(*columns, F.lit(True).alias("_new")).unionByName(
        current.join(bars.select("pk").distinct(), "pk", "left_semi").select(*columns, F.lit(False).alias("_new"))
    )
    by_key = Window.partitionBy("pk")
    arrived = F.max(F.when(F.col("_new"), F.col("run_id"))).over(by_key)
    stored = F.max(F.when(~F.col("_new"), F.coalesce("run_id", F.lit(-1)))).over(by_key)
    both = both.withColumn("_arrived", arrived).withColumn("_stored", stored)
    newest = F.coalesce(F.col("_arrived") >= F.col("_stored"), F.lit(True))
    # Every history row of a key that a late file adds to is upserted again beside the new ones.
    stays = ~F.col("_new") & (F.col("_arrived") == F.col("_stored"))
    return both.where(newest & (stays | (F.col("_new") & (F.col("run_id") == F.col("_arrived"))))).select(*columns)


def replay_landing(
    spark: SparkSession,
    source: str,
    target: HistoryTable,
    workdir: str,
    pattern: str = "*.parquet",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Fold landed snapshots into the history as they arrive.

    Each micro-batch is committed as one new version of ``target`` (whose
    schema carries ``run_id``); the version records the batch and the stream it
    came from, so a batch replayed after a restart is not applied twice, while
    a new stream over the same table starts counting afresh. Rows with a NULL
    key go to a quarantine folder per batch.
    """
    workdir = workdir.rstrip("/")
    quarantine = batch_folder_writer(f"{workdir}/quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps this id in the checkpoint, so it survives restarts.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_name = f"{stream}/{batch_id}"
        if any(batch_name in c.get("batches", []) for c in target.commits()):
            return
        bars = landed_bars(batch).persist()
        try:
            quarantine(bars.where(F.col("pk").isNull()), batch_id)
            good = bars.where(F.col("pk").isNotNull())
            current = target.read_parts_of(good)
            runs = [r["run_id"] for r in good.select("run_id").distinct().orderBy("run_id").collect()]  # one value per run
            target.upsert(fold_runs(current, good), note="landing replay", base=target.read_version, runs=runs, batches=[batch_name])
        finally:
            bars.unpersist()

    writer = landing_stream(spark, source, pattern, max_files).writeStream.foreachBatch(apply)
    run(writer, f"{workdir}/checkpoint", trigger)
    return target.read().select(*HISTORY_COLUMNS)


def dedup_landing(spark: SparkSession, source: str, workdir: str, pattern: str = "*.parquet", trigger: dict | None = None) -> DataFrame:
    """Emit each distinct landed row once, however late a repeat arrives.

    Each micro-batch is compared with the rows that earlier batches emitted for
    the same runs, so no state has to expire. A batch replayed after a restart
    replaces its own output and is not compared with it.
    """
    out = f"{workdir.rstrip('/')}/output"
    write = batch_folder_writer(out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LANDING_COLUMNS).distinct()
        if workspace.exists(spark, out):
            runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]  # one value per run
            earlier = read_batches(spark, out, LANDING_SCHEMA).where((F.col("batch_id") != batch_id) & F.col("run_id").isin(runs))
            same = [rows[c].eqNullSafe(earlier[c]) for c in LANDING_COLUMNS]
            rows = rows.join(earlier, reduce(and_, same), "left_anti")
        write(rows, batch_id)

    run(landing_stream(spark, source, pattern).writeStream.foreachBatch(apply), f"{workdir.rstrip('/')}/checkpoint", trigger)
    return read_batches(spark, out, LANDING_SCHEMA).drop("batch_id")


def run_bar_counts(spark: SparkSession, source: str, workdir: str, pattern: str = "*.parquet", trigger: dict | None = None) -> DataFrame:
    """Rows and distinct symbols per run and clock hour of landing time."""
    rows = landing_stream(spark, source, pattern).withColumn("window_start", F.date_trunc("hour", "landed_at").cast("timestamp_ntz"))
    return count_by_batch(rows, ["run_id", "window_start"], "rows", workdir, trigger)


def latest_bar_state(
    spark: SparkSession, source: str, workdir: str, pattern: str = "*.parquet", trigger: dict | None = None
) -> DataFrame:
    """Each symbol's latest bar by date label, from the latest delivering run.

    The state is one row per symbol: a running ``max`` of (label, run, landing
    order) that Spark keeps in its state store.
    """
    workdir = workdir.rstrip("/")
    order = ["week_from", "run_id", "landed_at", "source_file", "open", "high", "low", "close", "volume"]
    agg = (
        landing_stream(spark, source, pattern)
        .where(is_valid_date_label("week_from"))
        .groupBy("symbol")
        .agg(F.max(F.struct(*order)).alias("_b"))
        .select("symbol", *[F.col(f"_b.{c}").alias(c) for c in ["week_from", "run_id", "close", "volume"]])
    )
    log = f"{workdir}/changelog"
    run(agg.writeStream.outputMode("update").foreachBatch(batch_folder_writer(log)), f"{workdir}/checkpoint", trigger)
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("week_from", T.StringType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("close", T.StringType()),
            T.StructField("volume", T.StringType()),
        ]
    )
    return read_current(spark, log, ["symbol"], schema)
