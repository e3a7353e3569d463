"""Raw bars to history rows: midpoint, key, conformance and constraints."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barkeep.functions.numbers import midpoint, parse_number, row_key
from barkeep.schemas import HISTORY_SCHEMA, HISTORY_TEXT_LIMIT, STAGE_COLUMNS

# Columns the history declares NOT NULL, and the text columns limited to 256
# characters, in history order.
NOT_NULL_COLUMNS = ["week_from", "open", "high", "low", "close", "volume", "symbol", "avg"]
MAX_LENGTH_COLUMNS = ["week_from", "high", "low", "volume", "symbol", "pk"]


class BatchRejected(Exception):
    """A batch broke the history's constraints; the history was not touched."""


def add_midpoint(df: DataFrame, open_col="open", close_col="close", out="avg") -> DataFrame:
    """Add the DECIMAL(18,4) midpoint of the open and close texts.

    The parsed numbers are columns of their own first, so each text is parsed
    once per row however often the midpoint refers to it.
    """
    parsed = df.withColumn("_mo", parse_number(open_col)).withColumn("_mc", parse_number(close_col))
    return parsed.withColumn(out, midpoint(F.col("_mo"), F.col("_mc"))).drop("_mo", "_mc")


def add_key(df: DataFrame, symbol="symbol", week_from="week_from", out="pk") -> DataFrame:
    """Add the bar key, symbol followed by date label, NULL if either is."""
    return df.withColumn(out, row_key(symbol, week_from))


def derive_stage(raw_bars: DataFrame, keep=()) -> DataFrame:
    """Raw bars (text values) to stage rows: text values, midpoint and key."""
    return add_key(add_midpoint(raw_bars)).select(*keep, *STAGE_COLUMNS)


def conformed_columns(stage: DataFrame, schema=HISTORY_SCHEMA) -> list[Column]:
    """The history's columns as expressions over stage rows.

    Numeric columns that arrive as text are read with the strict number rule,
    so bad prices become NULL here and are caught by the constraint check.
    """
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        src = stage.schema[f.name].dataType if f.name in stage.columns else None
        if src is not None and src.simpleString() == "string" and f.dataType.simpleString() == "double":
            c = parse_number(c)
        elif src is not None and src != f.dataType:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return out


def conform_to_target(stage: DataFrame, schema=HISTORY_SCHEMA, keep=()) -> DataFrame:
    """Reorder and cast stage rows to the history's columns and types.

    Columns named in ``keep`` (such as ``run_id``) are carried in front.
    """
    return stage.select(*keep, *conformed_columns(stage, schema))


def constraint_rules(inside: str = "") -> dict[tuple[str, str], Column]:
    """Whether a conformed row breaks the history's rules, by column and rule.

    ``inside`` is the prefix of the columns where they are fields of a struct.
    """
    rules = {(c, "not_null"): F.col(inside + c).isNull() for c in NOT_NULL_COLUMNS}
    too_long = {(c, f"max_length_{HISTORY_TEXT_LIMIT}"): F.coalesce(F.length(inside + c) > HISTORY_TEXT_LIMIT, F.lit(False)) for c in MAX_LENGTH_COLUMNS}
    return rules | too_long


def check_constraints(conformed: DataFrame, by=("run_id",)) -> DataFrame:
    """Violations per group, column and rule, with ``batch_ok`` per group.

    One aggregation computes every count; the result is unpivoted to one row
    per (group, column, rule). A count of 0 is reported too.
    """
    by = [c for c in by if c in conformed.columns]
    rules = constraint_rules()
    counts = [
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(broken).cast("bigint").alias("violations"))
        for (column, rule), broken in rules.items()
    ]
    found = conformed.groupBy(*by).agg(F.array(*counts).alias("_counts"))
    found = found.withColumn("batch_ok", F.forall("_counts", lambda c: c["violations"] == 0))
    return found.select(*by, "batch_ok", F.inline("_counts")).select(*by, "column_name", "rule", "violations", "batch_ok")


def violation_count(inside: str = "") -> Column:
    """Aggregate: rows breaking at least one of the history's rules."""
    return F.count_if(reduce(or_, constraint_rules(inside).values()))


def written_if_valid(stage: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pass a stage on to ``write``, and raise :class:`BatchRejected` if any of its rows breaks the history's rules.

    The rows are checked as they are written, so the batch is read only once.
    Every load goes through here before it touches the history.
    """
    seen = Observation("batch")
    checked = stage.select("*", F.struct(*conformed_columns(stage)).alias("_row")).observe(seen, violation_count("_row.").alias("violations"))
    out = write(checked.drop("_row"))
    if seen.get["violations"]:
        raise BatchRejected(f"{seen.get['violations']} rows of the batch break the history's rules")
    return out


def conform_raw_bars(raw_bars: DataFrame, keep=()) -> DataFrame:
    """Raw text bars straight to the history's nine columns.

    The same result as deriving the stage and conforming it, with each price
    text parsed once per row; for paths that do not write a text stage first.
    """
    parsed = raw_bars.withColumn("_o", parse_number("open")).withColumn("_c", parse_number("close"))
    return parsed.select(
        *keep,
        "week_from",
        F.col("_o").alias("open"),
        "high",
        "low",
        F.col("_c").alias("close"),
        "volume",
        "symbol",
        midpoint(F.col("_o"), F.col("_c")).cast("double").alias("avg"),
        row_key("symbol", "week_from").alias("pk"),
    )
