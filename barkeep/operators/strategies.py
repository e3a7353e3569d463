"""What investing by a rule or by a list would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.analytics import counting_bars, monthly_returns
from barkeep.operators.watchlist import active_entries

MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _growth(ret: Column, window: Window) -> Column:
    """What one unit becomes over the rows up to this one."""
    return F.product(1 + ret).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def momentum_backtest(history: DataFrame, first: int = 13, last: int = 2, parts: int = 10) -> DataFrame:
    """Per month, the return of buying last year's strongest symbols and selling its weakest.

    The signal is how far a close rose from ``first`` to ``last`` calendar months
    ago; the months in between do not matter, but those two and the month before
    must not be missing. Winners and losers are the best and worst of ``parts``
    equal parts, rounded up. ``growth`` compounds the spread between them.
    """
    bars = counting_bars(history).where(F.col("month").rlike(MONTH_TEXT) & (F.col("close") > 0) & (F.col("close") < float("inf")))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    bars = bars.select("symbol", "month", "close", number.alias("_number"))
    by_symbol = Window.partitionBy("symbol").orderBy("_number")

    def close_before(months: int) -> Column:
        # A symbol has one bar a month, so this range holds one bar or none.
        return F.max("close").over(by_symbol.rangeBetween(-months, -months))

    scored = bars.select("symbol", "month", (close_before(last) / close_before(first)).alias("_signal"), (F.col("close") / close_before(1) - 1).alias("_ret"))
    scored = scored.where("_signal IS NOT NULL AND _ret IS NOT NULL")
    in_month = Window.partitionBy("month")
    place = F.row_number().over(in_month.orderBy(F.col("_signal").desc(), "symbol"))
    ranked = scored.withColumn("_place", place).withColumn("_n", F.count(F.lit(1)).over(in_month))
    size = F.ceil(F.col("_n") / parts)
    months = ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg(F.when(F.col("_place") <= size, F.col("_ret"))).alias("winners_ret"),
        F.avg(F.when(F.col("_place") > F.col("_n") - size, F.col("_ret"))).alias("losers_ret"),
    )
    months = months.withColumn("spread", F.col("winners_ret") - F.col("losers_ret"))
    # One row for each calendar month is left.
    return months.withColumn("growth", _growth(F.col("spread"), Window.orderBy("month")))


def watchlist_performance(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Per watchlist and month, the mean return of its current symbols and the level that it compounds to, from 100.

    A symbol's returns are computed once, however many lists it is on, and a
    symbol that is on a list twice counts once.
    """
    members = active_entries(watchlist).select("list_name", "symbol").distinct()
    returns = monthly_returns(history).where("ret IS NOT NULL").select("symbol", "month", "ret")
    months = members.join(returns, "symbol").groupBy("list_name", "month").agg(F.count(F.lit(1)).alias("members"), F.avg("ret").alias("ret"))
    return months.withColumn("level", 100 * _growth(F.col("ret"), Window.partitionBy("list_name").orderBy("month")))
