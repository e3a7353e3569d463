"""Responses of the price service: parse, screen, flatten, combine.

One row per request goes in. The body is parsed on executors with Spark's
JSON reader; nothing is collected. Rejected requests are kept as rows with a
reason so a run can skip bad symbols and still report them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.numbers import digits_only, parse_number
from barkeep.functions.labels import month_of
from barkeep.functions.series import (
    dedupe_labels_last_wins,
    envelope_is_object,
    member_for_series,
    member_is_object,
    parse_entries,
    parse_envelope,
    parse_member,
)
from barkeep.schemas import FIELD_NAMES

REASONS = ("transport_error", "http_error", "malformed_json", "missing_series", "empty_series")


def parse_series(payloads: DataFrame, only_ok_status: bool = False) -> DataFrame:
    """Add ``is_json``, ``has_series``, ``entries`` and ``n_entries``.

    ``entries`` is the series member chosen by ``series`` as a map from date
    label to a map of field texts, every field kept, repeated labels reduced to
    their last occurrence. With ``only_ok_status`` bodies of non-200 responses
    are not parsed at all, which saves the JSON work for failed requests.
    """
    env = parse_envelope(F.col("body"))
    if only_ok_status:
        env = F.when(F.col("status") == 200, env)
    df = spread(payloads).withColumn("_env", env)
    df = df.withColumn("is_json", F.coalesce(envelope_is_object(F.col("_env")), F.lit(False)))
    df = df.withColumn("_member", F.when(F.col("is_json"), member_for_series(F.col("_env"), F.col("series"))))
    df = df.withColumn("has_series", F.col("is_json") & member_is_object(F.col("_member")))
    # The envelope re-emits the member as compact JSON, so an object without
    # entries is exactly "{}"; screening needs no parse of the member.
    df = df.withColumn("_has_entries", F.col("has_series") & (F.col("_member") != F.lit("{}")))
    # Each parse step is its own column; Catalyst does not inline a JSON
    # parse into several references, so every body is parsed once.
    df = df.withColumn("_parsed", F.when(F.col("has_series"), parse_member(F.col("_member"))))
    df = df.withColumn("entries", parse_entries(dedupe_labels_last_wins(F.col("_parsed"))))
    df = df.withColumn("n_entries", F.when(F.col("has_series"), F.size("entries")))
    return df.drop("_env", "_member", "_parsed")


def screen_columns(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when usable) and ``kept`` to parsed responses."""
    return parsed.withColumn("reason", reject_reason()).withColumn("kept", F.col("reason").isNull())


def spread(payloads: DataFrame) -> DataFrame:
    """Give JSON parsing at least one task per core.

    Response bodies are large and parsing them is CPU-bound, so a scan that
    yields fewer partitions than the cluster has cores (one big file, few row
    groups) is spread round-robin first. Scans that are already wide are left
    alone, so at scale no shuffle is added.
    """
    if payloads.isStreaming:
        return payloads
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def reject_reason() -> F.Column:
    """First failing check of a parsed response, NULL when it is usable."""
    return (
        F.when(F.col("status").isNull(), F.lit("transport_error"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(~F.col("is_json"), F.lit("malformed_json"))
        .when(~F.col("has_series"), F.lit("missing_series"))
        .when(~F.col("_has_entries"), F.lit("empty_series"))
    )


def screen_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and give every response ``reason`` (NULL if usable) and ``kept``."""
    return screen_columns(parse_series(payloads, only_ok_status=True))


def explode_series(screened: DataFrame, keep=("request_id", "run_id", "series", "symbol")) -> DataFrame:
    """One raw bar per distinct label of each kept response, fields by name.

    Field order in the body does not matter and unknown fields are ignored; an
    absent field is NULL. Values are not trimmed or converted.
    """
    cols = [c for c in keep if c in screened.columns]
    # Only kept responses have non-empty entries, so exploding them directly
    # is the same as filtering on ``kept`` first, without evaluating the
    # parse once more in a pushed-down filter.
    usable = F.when(F.col("reason").isNull(), F.col("entries"))
    rows = screened.select(*cols, F.explode(usable).alias("week_from", "_fields"))
    return rows.select(
        *cols,
        "week_from",
        *[F.try_element_at("_fields", F.lit(name)).alias(bare) for name, bare in FIELD_NAMES.items()],
    )


def normalize_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns per ``mapping``; names that are absent are ignored."""
    mapping = dict(FIELD_NAMES if mapping is None else mapping)
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def combine_series(frames) -> DataFrame:
    """UNION ALL by column name of per-response frames, skipping missing ones."""
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("no frames to combine")
    return reduce(lambda a, b: a.unionByName(b), frames)


def payload_reject_summary(screened: DataFrame) -> DataFrame:
    """Per run and outcome (``kept`` or a reject reason): requests and symbols."""
    outcome = F.coalesce(F.col("reason"), F.lit("kept")).alias("reason")
    return screened.groupBy("run_id", outcome).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("symbol").alias("symbols")
    )


def weekly_to_monthly_bars(weekly_bars: DataFrame) -> DataFrame:
    """Resample flattened weekly entries into one bar per request and month.

    Open comes from the month's earliest label and close from its latest; high
    and low are the extremes of the numeric values; volume sums the entries
    whose volume is only digits (NULL if none).
    """
    e = weekly_bars.select(
        "request_id",
        "symbol",
        "week_from",
        month_of("week_from").alias("month"),
        parse_number("open").alias("o"),
        parse_number("high").alias("h"),
        parse_number("low").alias("l"),
        parse_number("close").alias("c"),
        F.when(digits_only("volume"), F.trim("volume").try_cast("bigint")).alias("v"),
    )
    return e.groupBy("request_id", "symbol", "month").agg(
        F.max("week_from").alias("week_from"),
        F.min_by("o", "week_from").alias("open"),
        F.max("h").alias("high"),
        F.min("l").alias("low"),
        F.max_by("c", "week_from").alias("close"),
        F.try_sum("v").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    )


def bars_to_payload_json(history, member: str = "Monthly Time Series"):
    """Each symbol's bars as one response-shaped JSON body (the inverse of
    flattening). Rows sharing a (symbol, date label) keep the one with the
    greatest close, then open, then high; open and close are written with
    exactly four decimals, other fields as stored."""
    per_label = history.groupBy("symbol", "week_from").agg(
        F.max(F.struct("close", "open", "high", "low", "volume")).alias("_b")
    )
    fields = F.create_map(
        F.lit("1. open"), F.format_string("%.4f", F.col("_b.open")),
        F.lit("2. high"), F.col("_b.high"),
        F.lit("3. low"), F.col("_b.low"),
        F.lit("4. close"), F.format_string("%.4f", F.col("_b.close")),
        F.lit("5. volume"), F.col("_b.volume"),
    )
    entries = per_label.select("symbol", F.struct(F.col("week_from").alias("key"), fields.alias("value")).alias("_e"))
    per_symbol = entries.groupBy("symbol").agg(F.collect_list("_e").alias("_es"))
    body = F.to_json(F.create_map(F.lit(member), F.map_from_entries("_es")))
    return per_symbol.select("symbol", F.size("_es").cast("int").alias("n_entries"), body.alias("body"))
