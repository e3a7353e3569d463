"""Scans of the loader's tables.

Tables are Parquet. A catalog name or a path is accepted; columns are selected
by name so Spark prunes the scan to what the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.schemas import HISTORY_COLUMNS

PROJECT_TABLES = ("watchlist", "api_payloads", "bar_landing", "bar_history")


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Scan a table by catalog name, or by path when it contains a slash."""
    if "/" in location or location.endswith(".parquet"):
        return spark.read.parquet(location)
    return spark.table(location)


def read_project_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``, one of the loader's input tables."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name == "bar_history":
        df = df.select(*HISTORY_COLUMNS)
    return df
