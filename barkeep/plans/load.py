"""Load plans: take responses or landed bars into the history table.

The daily load follows the job's order of work, with each hand-off written
down so a failure can be inspected and a rerun changes nothing:

1. persist the run's responses once (a retried task must not refetch);
2. screen them, quarantining rejects with a reason, and stop if none is left;
3. flatten survivors, derive midpoint and key, write the stage, checking it
   against the history's rules on the way;
4. upsert it as a new history version, then switch readers to that;
5. drop the stage after success (it is kept after a failure);
6. audit the key and store and send the status row, also after a failure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep import workspace
from barkeep.functions.labels import year_of
from barkeep.operators.bars import BatchRejected, conform_raw_bars, conform_to_target, derive_stage, violation_count, written_if_valid
from barkeep.operators.payloads import explode_series, screen_payloads
from barkeep.operators.quality import audit_uniqueness, run_status
from barkeep.operators.upsert import latest_run_rows
from barkeep.plans.history_table import HistoryTable
from barkeep.schemas import HISTORY_COLUMNS, STAGE_COLUMNS, STAGE_SCHEMA
from barkeep.sources.http import Transport, fetch_and_land

log = logging.getLogger(__name__)


class NoSurvivor(Exception):
    """Not one response of a run is usable; no stage was written."""


def log_notifier(status: dict) -> None:
    """Default notification: one log line with the run's verdict."""
    log.warning("history load status: %s", status)


@dataclass
class LoadResult:
    run_id: object
    outcome: str  # applied, skipped, rejected, failed, already_applied
    reason: str | None = None
    status: dict = field(default_factory=dict)


def _overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_stage(stage: DataFrame, location: str) -> DataFrame:
    """Overwrite the stage at ``location`` and return it as read back."""
    return _overwrite_parquet(stage.select(*STAGE_COLUMNS), location)


def read_stage(spark: SparkSession, location: str) -> DataFrame:
    """Read a written stage with its fixed schema."""
    return spark.read.schema(STAGE_SCHEMA).parquet(location)


def stage_responses(
    responses: DataFrame, workdir: str, run_id, transform: Callable[[DataFrame], DataFrame] = derive_stage, gate=written_if_valid
) -> DataFrame:
    """Turn a run's landed responses into its stage, read back from ``<workdir>/stage/run_id=<run_id>``.

    Responses that cannot be used are listed with a reason under ``quarantine``.
    Raises :class:`NoSurvivor` before any stage is written if none can be used.
    """
    screened = screen_payloads(responses).select("request_id", "run_id", "symbol", "series", "status", "reason", "kept", "entries")
    # Written once, so that each body is parsed once.
    screened = _overwrite_parquet(screened, f"{workdir}/screened/run_id={run_id}")
    _overwrite_parquet(screened.where("not kept").drop("kept", "entries"), f"{workdir}/quarantine/run_id={run_id}")
    if screened.where("kept").isEmpty():
        raise NoSurvivor(f"no usable response in run {run_id}")
    stage = transform(explode_series(screened, keep=("symbol",)))
    return gate(stage, lambda rows: write_stage(rows, f"{workdir}/stage/run_id={run_id}"))


def fetch_stage(requests: DataFrame, transport: Transport, run_id, workdir: str, parallelism: int | None = None, at_once: int = 4) -> DataFrame:
    """The extract job: ask the service for every requested series and stage the answers' bars.

    ``requests`` has one row per ``symbol`` and ``series``. All answers, failed
    ones too, are landed under ``<workdir>/responses`` before any is parsed, so
    nothing is asked for twice. A symbol without a usable answer is listed with
    its reason under ``<workdir>/quarantine`` and the others go on. Raises
    :class:`NoSurvivor` if none is left; an earlier stage then stays as it was.
    Whoever loads the stage checks it (see :func:`written_if_valid`).
    """
    workdir = workdir.rstrip("/")
    responses = fetch_and_land(requests, transport, run_id, f"{workdir}/responses", parallelism, at_once)
    return stage_responses(responses, workdir, run_id, gate=lambda stage, write: write(stage))


def drop_stage(spark: SparkSession, location: str, made_here: set[str]) -> bool:
    """Remove a stage this process wrote (never one it did not write)."""
    return workspace.remove_own(spark, location, made_here)


def landing_stage(landing: DataFrame, run_id) -> DataFrame:
    """Stage rows of one landed run: text values, midpoint and key."""
    return derive_stage(landing.where(F.col("run_id") == F.lit(run_id)))


def latest_run(df: DataFrame):
    """Largest run id of a table (one scalar to the driver)."""
    return df.agg(F.max("run_id").alias("r")).first()["r"]


def record_status(history: HistoryTable, status_dir: str, run_id, outcome: str, reason, notify) -> dict:
    """Audit the current history, store the status row and send it."""
    spark = history.spark
    if history.exists():
        audit = audit_uniqueness(history.read())
    else:
        audit = spark.createDataFrame([], "unq bigint, n_duplicates bigint")
    st = run_status(audit)
    row = st.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(outcome).alias("outcome"),
        F.lit(reason).cast("string").alias("reason"),
        "unq",
        "n_duplicates",
        "status",
        F.current_timestamp().alias("recorded_at"),
    )
    # The audit scans the whole history: compute it once, then store the
    # one-row result.
    first = row.first().asDict()
    spark.createDataFrame([first], row.schema).write.mode("append").parquet(status_dir)
    (notify or log_notifier)(first)
    return first


def daily_history_load(
    spark: SparkSession,
    payloads: DataFrame,
    history: HistoryTable,
    run_id,
    workdir: str,
    notify: Callable[[dict], None] | None = None,
    transform: Callable[[DataFrame], DataFrame] = derive_stage,
) -> LoadResult:
    """One scheduled load of run ``run_id``'s monthly responses.

    ``transform`` turns the flattened raw bars into stage rows; the default
    adds the midpoint and the key, and a caller may pass its own.
    """
    workdir = workdir.rstrip("/")
    if run_id in history.applied_runs():
        status = record_status(history, f"{workdir}/status", run_id, "already_applied", None, notify)
        return LoadResult(run_id, "already_applied", None, status)

    outcome, reason = "failed", None
    try:
        batch = payloads.where((F.col("run_id") == F.lit(run_id)) & (F.col("series") == "monthly"))
        responses = _overwrite_parquet(batch, f"{workdir}/responses/run_id={run_id}")
        stage = stage_responses(responses, workdir, run_id, transform)
        history.upsert(conform_to_target(stage), note="daily load", runs=[run_id])
        stage_path = f"{workdir}/stage/run_id={run_id}"
        drop_stage(spark, stage_path, {stage_path})
        outcome = "applied"
    except NoSurvivor:
        outcome, reason = "skipped", "no_survivor"
    except BatchRejected:
        outcome, reason = "rejected", "constraint_violation"
    except Exception as exc:
        reason = type(exc).__name__
        raise
    finally:
        status = record_status(history, f"{workdir}/status", run_id, outcome, reason, notify)
    return LoadResult(run_id, outcome, reason, status)


def stage_merge_load(spark: SparkSession, stage_location: str, history: HistoryTable, made_here: set[str]) -> DataFrame:
    """Warehouse half of a load: delete staged keys, insert conformed stage
    rows, commit as one new version, drop the stage."""
    stage = read_stage(spark, stage_location)
    new = history.upsert(conform_to_target(stage), note="stage merge")
    drop_stage(spark, stage_location, made_here)
    return new


def apply_landed_runs(history: HistoryTable, landing: DataFrame, note: str) -> DataFrame:
    """Upsert all landed rows given, of one run or many, as one version.

    Each key ends with the rows of the latest of these runs that delivered it.
    Rows without a key are not applied.
    """
    # One value for each run.
    runs = [r["run_id"] for r in landing.select("run_id").distinct().orderBy("run_id").collect()]
    bars = conform_raw_bars(landing, keep=("run_id",))
    return history.upsert(latest_run_rows(bars), note=note, runs=runs)


def withdraw_run(history: HistoryTable, landing: DataFrame, run_id, workdir: str) -> DataFrame:
    """Take a faulty run out of the history, as if it had never landed, and report every key that this touches.

    A key whose rows came from the run gets those of the latest other run that
    delivered it, or else the rows that the table began with, or none. That is
    one new version, which rewrites only the years of these keys. The run stays on
    record as applied, so no later load brings it back, and its rows are kept under
    ``<workdir>/quarantine``. Withdrawing a run again changes nothing.

    Columns: ``pk``, ``rows_before``, ``rows_after`` and ``restored_run``.
    """
    workdir = workdir.rstrip("/")
    counting = landing.where(~F.col("run_id").isin(history.withdrawn_runs()))
    by_key = Window.partitionBy("pk")
    bars = conform_raw_bars(counting, keep=("run_id",)).where("pk IS NOT NULL").withColumn("_latest", F.max("run_id").over(by_key))
    bars = bars.where(F.col("_latest") == run_id).withColumn("_other", F.max(F.when(F.col("run_id") != run_id, F.col("run_id"))).over(by_key))
    bars = _overwrite_parquet(bars.drop("_latest"), f"{workdir}/touched")
    _overwrite_parquet(bars.where(F.col("run_id") == run_id).drop("_other"), f"{workdir}/quarantine")
    restored = bars.where(F.col("run_id") == F.col("_other"))
    original = history.read(version=0).join(bars.where("_other IS NULL").select("pk").distinct(), "pk", "left_semi")
    rows = restored.select(*HISTORY_COLUMNS, "run_id").unionByName(original, allowMissingColumns=True)
    if run_id not in history.withdrawn_runs():
        history.upsert(rows, note=f"withdraw run {run_id}", gone=bars.select("pk").distinct(), withdrawn=[run_id])
    after = rows.groupBy("pk").agg(F.count(F.lit(1)).alias("rows_after"), F.max("run_id").alias("restored_run"))
    before = bars.where(F.col("run_id") == run_id).groupBy("pk").agg(F.count(F.lit(1)).alias("rows_before"))
    return before.join(after, "pk", "left").select("pk", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "restored_run")


def run_bars(screened: DataFrame) -> DataFrame:
    """Conformed bars of every kept response, tagged with their run."""
    bars = explode_series(screened, keep=("run_id", "symbol"))
    return conform_raw_bars(bars, keep=("run_id",))


def run_validation(screened: DataFrame, bars: DataFrame) -> DataFrame:
    """Per run: applied or skipped, with the reason.

    A run is skipped when no response survived screening (``no_survivor``) or
    any of its bars breaks the history's constraints
    (``constraint_violation``).
    """
    runs = screened.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("kept").alias("survivors")
    )
    viol = bars.groupBy("run_id").agg(F.count(F.lit(1)).alias("bars"), violation_count().alias("violations"))
    j = runs.join(viol, "run_id", "left")
    reason = F.when(F.col("survivors") == 0, F.lit("no_survivor")).when(
        F.coalesce(F.col("violations"), F.lit(0)) > 0, F.lit("constraint_violation")
    )
    return j.select(
        "run_id",
        F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("skipped")).alias("outcome"),
        reason.alias("reason"),
        "requests",
        F.col("survivors").alias("kept"),
        F.coalesce("bars", F.lit(0)).alias("bars"),
        F.coalesce("violations", F.lit(0)).alias("violations"),
    )


def payload_backfill(spark: SparkSession, payloads: DataFrame, history: HistoryTable, workdir: str) -> DataFrame:
    """Apply every pending run's monthly responses in run order, skipping
    runs whose batch fails validation.

    Applying valid runs one by one in run order leaves each key with the rows
    of the largest valid run that delivered it. So all pending runs are folded
    in one pass and one commit, and a missed run that is older than an applied
    one only sets keys which no newer applied run delivered. The run log holds
    one row per run over all calls (``read_run_log``); runs that were skipped
    are looked at again.
    """
    workdir = workdir.rstrip("/")
    done = spark.createDataFrame([(r,) for r in sorted(history.applied_runs())], "run_id bigint")
    monthly = payloads.where(F.col("series") == "monthly")
    pending = monthly.join(done, "run_id", "left_anti")
    screened = screen_payloads(_overwrite_parquet(pending, f"{workdir}/responses"))
    bars = _overwrite_parquet(run_bars(screened), f"{workdir}/bars")
    attempt = len(workspace.list_names(spark, f"{workdir}/run_log"))
    run_log = _overwrite_parquet(run_validation(screened, bars), f"{workdir}/run_log/attempt={attempt}")
    valid = run_log.where(F.col("outcome") == "applied").select("run_id")
    # The list of applied run ids is run metadata: one value per run.
    applied = sorted(r["run_id"] for r in valid.collect())
    if not applied:
        return history.read()
    good = bars.join(valid, "run_id", "left_semi")
    counting = done.where((F.col("run_id") > applied[0]) & ~F.col("run_id").isin(history.withdrawn_runs()))
    newer = monthly.join(counting, "run_id", "left_semi")
    delivered = run_bars(screen_payloads(newer)).groupBy("pk").agg(F.max("run_id").alias("_newest")).withColumnRenamed("pk", "_pk")
    good = good.join(delivered, (good["pk"] == F.col("_pk")) & (good["run_id"] < F.col("_newest")), "left_anti")
    return history.upsert(latest_run_rows(good), note="backfill", runs=applied)


def read_run_log(spark: SparkSession, workdir: str) -> DataFrame:
    """The latest entry of every run that a backfill in ``workdir`` has looked at."""
    log = spark.read.parquet(f"{workdir.rstrip('/')}/run_log")
    columns = [c for c in log.columns if c not in ("run_id", "attempt")]
    return log.groupBy("run_id").agg(F.max_by(F.struct(*columns), "attempt").alias("_last")).select("run_id", "_last.*")


def export_by_year(history: DataFrame, location: str) -> DataFrame:
    """Write the history to one subfolder per year of the date label,
    replacing any earlier export, and return it as read back."""
    out = history.select(*HISTORY_COLUMNS).withColumn("year", year_of("week_from"))
    # Rebalance by year lets adaptive execution split a large year across tasks
    # and merge small ones, giving few, evenly sized files per folder.
    out.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(location)
    schema = out.schema
    return history.sparkSession.read.schema(schema).parquet(location)
