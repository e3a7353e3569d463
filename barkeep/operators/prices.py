"""One clean price per instrument and date, from the stored history and everything that landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.labels import clean_symbol
from barkeep.functions.numbers import digits_only, parse_number

PRICES = ("open", "high", "low", "close")
DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$"

#: Volumes of this size and more are taken for garbage.
VOLUME_LIMIT = 10**18


def price_date(week_from: str = "week_from") -> Column:
    """DATE of a label written ``yyyy-MM-dd`` or ``yyyy/MM/dd``, blanks around it ignored; NULL for all else."""
    label = F.trim(week_from)
    return F.when(label.rlike(DATE_TEXT), F.try_to_date(F.translate(label, "/", "-"), "yyyy-MM-dd"))


def price_candidates(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Every bar of both tables with typed values, and ``reason``, why it cannot be used (NULL if it can).

    Bars of the history have no ``run_id`` and no ``landed_at``. ``source`` holds
    the texts as they came.
    """
    texts = ("symbol", "week_from", *PRICES, "volume")
    stored = history.select(
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("timestamp_ntz").alias("landed_at"), *[F.col(c).cast("string").alias(c) for c in texts]
    )
    rows = stored.unionByName(landing.select("run_id", "landed_at", *texts))
    # Each text is parsed into a column of its own first, so it is parsed once.
    volume = F.when(digits_only("volume"), F.trim("volume").try_cast("bigint"))
    rows = rows.select(
        clean_symbol("symbol").alias("symbol"),
        price_date().alias("bar_date"),
        *[parse_number(c).alias(c) for c in PRICES],
        volume.alias("volume"),
        "run_id",
        "landed_at",
        F.struct(*texts).alias("source"),
    )
    reason = (
        F.when(F.coalesce(F.col("symbol"), F.lit("")) == "", F.lit("no_symbol"))
        .when(F.col("bar_date").isNull(), F.lit("no_date"))
        .when(F.least(*[F.coalesce(c, F.lit(0.0)) for c in PRICES]) <= 0, F.lit("no_price"))
        .when(~F.col("open").between(F.col("low"), F.col("high")) | ~F.col("close").between(F.col("low"), F.col("high")), F.lit("outside_range"))
    )
    return rows.withColumn("volume", F.when(F.col("volume") < VOLUME_LIMIT, F.col("volume"))).withColumn("reason", reason)


def curated_monthly_bars(candidates: DataFrame) -> DataFrame:
    """Per symbol and calendar month, the usable bar with the latest date.

    Of several with that date, the one from the latest run counts (the history
    comes before all runs), then the one that landed last, then the greatest
    values. So a bad delivery never displaces an older good one.
    """
    usable = candidates.where("reason IS NULL").withColumn("month", F.date_format("bar_date", "yyyy-MM"))
    best_first = [F.col(c).desc_nulls_last() for c in ("bar_date", "run_id", "landed_at", *PRICES, "volume")]
    place = F.row_number().over(Window.partitionBy("symbol", "month").orderBy(*best_first))
    return usable.withColumn("_place", place).where("_place = 1").select("symbol", "month", "bar_date", *PRICES, "volume", "run_id")
