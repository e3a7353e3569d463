"""Jobs deriving bar columns from landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.jobs.common import table
from barkeep.operators import bars as ops


def bar_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with the DECIMAL(18,4) midpoint of its open and close."""
    landing = table(spark, folder, "bar_landing")
    return ops.add_midpoint(landing).select("run_id", "source_file", "symbol", "week_from", "open", "close", "avg")


def bar_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its key, symbol followed by date label."""
    return ops.add_key(table(spark, folder, "bar_landing")).select("run_id", "symbol", "week_from", "pk")


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row cast and reordered to the history table's nine columns."""
    return ops.conform_raw_bars(table(spark, folder, "bar_landing"))


def check_bar_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations per landed run, column and rule."""
    landing = table(spark, folder, "bar_landing")
    conformed = ops.conform_raw_bars(landing, keep=("run_id",))
    return ops.check_constraints(conformed, by=("run_id",))
