"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.plans.history_table import HistoryTable
from barkeep.operators.payloads import spread
from barkeep.sources.tables import read_project_table
from barkeep.workspace import new_job_dir


# Tables whose rows carry enough work (JSON bodies, text prices) that a scan
# narrower than the cluster is worth spreading before the first operator.
SPREAD_TABLES = ("api_payloads", "bar_landing")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one of the loader's tables in ``folder``, spread if the scan is narrow."""
    df = read_project_table(spark, folder, name)
    return spread(df) if name in SPREAD_TABLES else df


def history_path(folder: str) -> str:
    """Path of the existing history table in ``folder``."""
    return f"{folder.rstrip('/')}/bar_history.parquet"


def adopted_history(spark: SparkSession, folder: str, job: str) -> tuple[HistoryTable, str]:
    """The history table that a job works on, and the job's work folder.

    With ``spark.barkeep.history.location`` set, all jobs share the table at that
    place, so each run builds on what earlier ones left; it is listed in the
    catalog under ``spark.barkeep.history.name``. Without the setting a job gets a
    table of its own. Either way a new table starts from ``bar_history`` in
    ``folder``, used in place and not copied.
    """
    workdir = new_job_dir(spark, job)
    location = spark.conf.get("spark.barkeep.history.location", None)
    name = spark.conf.get("spark.barkeep.history.name", "barkeep_bar_history")
    hist = HistoryTable(spark, location or f"{workdir}/history", name if location else None)
    hist.adopt(history_path(folder))
    return hist, workdir
