"""Jobs that read, load, maintain and audit the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.jobs.common import adopted_history, history_path, table
from barkeep.operators import quality
from barkeep.operators.bars import conform_raw_bars
from barkeep.operators.upsert import apply_runs_in_order, delete_matching, latest_run_rows
from barkeep.operators.upsert import upsert_change_counts as change_counts
from barkeep.operators.payloads import screen_payloads as screen
from barkeep.plans import load
from barkeep.plans.history_table import HistoryTable
from barkeep.schemas import HISTORY_COLUMNS
from barkeep.streaming.landing import landed_bars
from barkeep.workspace import new_job_dir


def _stage(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    landing = table(spark, folder, "bar_landing")
    run_id = load.latest_run(landing) if run_id is None else run_id
    return conform_raw_bars(landing.where(F.col("run_id") == F.lit(run_id)))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table as stored, nine columns in order."""
    return table(spark, folder, "bar_history").select(*HISTORY_COLUMNS)


def create_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the history table exists and is listed in the catalog (an existing one is left alone)."""
    hist, _ = adopted_history(spark, folder, "create_history_table")
    hist.name = hist.name or "barkeep_bar_history"
    hist.create_if_absent()
    return hist.read()


def history_version_log(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log of a history that a catch-up and a later session have brought up to date.

    Version 0 is ``bar_history``. The catch-up applies all landed runs but the
    latest one, which a session of its own then applies to the table it finds
    under its catalog name.
    """
    workdir = new_job_dir(spark, "history_version_log")
    name = "barkeep_" + workdir.rsplit("-", 1)[-1]
    HistoryTable(spark, f"{workdir}/history", name).adopt(history_path(folder), note="created from bar_history")
    last = load.latest_run(table(spark, folder, "bar_landing"))
    steps = [("catch-up", spark, F.col("run_id") < F.lit(last)), ("scheduled load", spark.newSession(), F.col("run_id") == F.lit(last))]
    for note, session, wanted in steps:
        load.apply_landed_runs(HistoryTable.named(session, name), table(session, folder, "bar_landing").where(wanted), note)
    log = HistoryTable.named(spark, name).log()
    spark.sql(f"DROP VIEW {name}")
    return log


def withdraw_run(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """Keys touched by taking one run (default: the latest) out of a history with all landed runs applied."""
    landing = table(spark, folder, "bar_landing")
    run_id = load.latest_run(landing) if run_id is None else run_id
    hist, workdir = adopted_history(spark, folder, "withdraw_run")
    load.apply_landed_runs(hist, landing, "catch-up")
    return load.withdraw_run(hist, landing, run_id, workdir)


def delete_staged_keys(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """History rows left after deleting every key staged by one landed run."""
    hist = read_history(spark, folder)
    return delete_matching(hist, _stage(spark, folder, run_id)).select(*HISTORY_COLUMNS)


def upsert_history(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """Upsert one landed run's stage, committed as a new history version."""
    hist, _ = adopted_history(spark, folder, "upsert_history")
    return hist.upsert(_stage(spark, folder, run_id))


def append_history(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """Insert one landed run's conformed stage without deduplication."""
    hist, _ = adopted_history(spark, folder, "append_history")
    return hist.append(_stage(spark, folder, run_id))


def upsert_change_counts(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """What upserting one landed run would do: rows deleted, kept, inserted; keys matched and new."""
    return change_counts(read_history(spark, folder), _stage(spark, folder, run_id))


def write_stage(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """Write one landed run's stage (overwriting) and return it as read back."""
    landing = table(spark, folder, "bar_landing")
    run_id = load.latest_run(landing) if run_id is None else run_id
    location = new_job_dir(spark, "write_stage") + "/stage"
    return load.write_stage(load.landing_stage(landing, run_id), location)


def stage_merge_load(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """Write one landed run's stage, merge it into the history, drop it."""
    landing = table(spark, folder, "bar_landing")
    run_id = load.latest_run(landing) if run_id is None else run_id
    hist, workdir = adopted_history(spark, folder, "stage_merge_load")
    location = f"{workdir}/stage"
    load.write_stage(load.landing_stage(landing, run_id), location)
    return load.stage_merge_load(spark, location, hist, {location})


def daily_history_load(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """One scheduled load of a run's monthly responses into the history."""
    payloads = table(spark, folder, "api_payloads")
    if run_id is None:
        run_id = load.latest_run(payloads.where(F.col("series") == "monthly"))
    hist, workdir = adopted_history(spark, folder, "daily_history_load")
    load.daily_history_load(spark, payloads, hist, run_id, workdir)
    return hist.read()


def payload_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every run's monthly responses in run order, skipping bad runs."""
    hist, workdir = adopted_history(spark, folder, "payload_backfill")
    return load.payload_backfill(spark, table(spark, folder, "api_payloads"), hist, workdir)


def history_as_of_run(spark: SparkSession, folder: str, run_id=None) -> DataFrame:
    """The history as it stood after run ``run_id`` (default: the latest)."""
    landing = table(spark, folder, "bar_landing")
    if run_id is not None:
        landing = landing.where(F.col("run_id") <= F.lit(run_id))
    return apply_runs_in_order(read_history(spark, folder), landed_bars(landing))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history into one bucketed, key-sorted version."""
    hist, _ = adopted_history(spark, folder, "compact_history")
    out = hist.compact()
    hist.retire_unused()
    return out


def null_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The history with missing keys rebuilt from symbol and date label, committed as a new version."""
    hist, _ = adopted_history(spark, folder, "null_key_repair")
    return hist.commit(quality.repair_null_keys(hist.read()), note="repair null keys")


def history_dedup_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The history reduced to one row per key, committed as a new version."""
    hist, _ = adopted_history(spark, folder, "history_dedup_rebuild")
    return hist.commit(quality.dedup_history(hist.read()), note="deduplicate keys")


def export_history_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The history exported to one folder per year of the date label, read back."""
    location = new_job_dir(spark, "export_history_by_year") + "/export"
    return load.export_by_year(read_history(spark, folder), location)


def audit_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact audit of the history key: keys, distinct keys, NULL keys, duplicates, ratio."""
    return quality.audit_uniqueness(read_history(spark, folder))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the key audit: ok, duplicates or error."""
    return quality.run_status(quality.audit_uniqueness(read_history(spark, folder)))


def history_audit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Key audit plus verdict, stored as a status row and sent."""
    audit = quality.audit_uniqueness(read_history(spark, folder))
    row = audit.withColumn("status", quality.status_of(F.col("unq"), F.col("n_duplicates")))
    location = new_job_dir(spark, "history_audit_status") + "/status"
    row.write.mode("append").parquet(location)
    stored = spark.read.schema(row.schema).parquet(location)
    load.log_notifier(stored.first().asDict())
    return stored


def approx_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key audit with an estimated distinct count, for tables too large for an exact one."""
    return quality.approx_key_audit(read_history(spark, folder))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once, with copies and distinct row versions."""
    return quality.duplicate_keys_report(read_history(spark, folder))


def stale_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Months stored under several date labels, the sign of a relabelled open month."""
    return quality.stale_month_labels(read_history(spark, folder))



def bars_to_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's history as a response-shaped JSON body."""
    from barkeep.operators.payloads import bars_to_payload_json as to_json_bodies

    return to_json_bodies(read_history(spark, folder))


def backfill_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per run of monthly responses: applied or skipped (with the reason), and
    its requests, usable responses, bars and rows breaking the rules."""
    monthly = table(spark, folder, "api_payloads").where(F.col("series") == "monthly")
    screened = screen(monthly)
    return load.run_validation(screened, load.run_bars(screened))


def symbol_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The history's key audit per symbol, with each symbol's verdict."""
    return quality.symbol_key_audit(read_history(spark, folder))
