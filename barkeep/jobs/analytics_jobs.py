"""Analytics jobs over the history's monthly bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.jobs.common import table
from barkeep.operators import analytics as ops
from barkeep.operators import prices, strategies
from barkeep.workspace import new_job_dir


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "bar_history")


def monthly_close_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month close-to-close return of every counting bar, with the previous bar's month."""
    return ops.monthly_close_returns(_history(spark, folder))


def rolling_close_mean_12(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-bar moving average of the close (bars, not calendar months) for every counting bar."""
    return ops.rolling_close_mean(_history(spark, folder), bars=12)


def symbol_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample spread of each symbol's monthly returns, and the spread annualised."""
    return ops.symbol_volatility(_history(spark, folder))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted volatility of each symbol's monthly returns (decay 0.94), bar by bar."""
    return ops.ewma_volatility(_history(spark, folder), decay=0.94)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fall of each symbol's close from its running peak, with the peak and trough months."""
    return ops.max_drawdown(_history(spark, folder))


def top_movers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the largest absolute monthly return in each month."""
    return ops.top_movers_by_month(_history(spark, folder), top=10)


def return_rank_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile rank of each monthly return among all symbols' returns of that month."""
    return ops.return_rank_in_month(_history(spark, folder))


def cross_section_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: bars, returns, and the mean, median and share of positive returns across symbols."""
    return ops.cross_section_month_stats(_history(spark, folder))


def benchmark_beta(spark: SparkSession, folder: str, benchmark: str | None = None) -> DataFrame:
    """Correlation and beta of each symbol's monthly returns against a benchmark symbol."""
    return ops.benchmark_beta(_history(spark, folder), benchmark)


def close_autoregression(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol least-squares fit of each monthly close on the previous one (slope, intercept, r2)."""
    return ops.close_autoregression(_history(spark, folder))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each symbol's monthly closes from a mergeable sketch."""
    return ops.approx_close_quantiles(_history(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: first and last month held, bars held and calendar months missing in between."""
    return ops.symbol_coverage(_history(spark, folder))


def month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar month missing between a symbol's first and last bar, with the gap it belongs to."""
    return ops.month_gaps(_history(spark, folder))


def yearly_bar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bars rolled up to yearly bars: first open, highest high, lowest low, last close, volume."""
    return ops.yearly_bar_rollup(_history(spark, folder))


def latest_bar_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent counting bar of every symbol."""
    return ops.latest_bar_per_symbol(_history(spark, folder))


def symbol_return_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols grouped by similar monthly return behaviour (k-means on return features)."""
    return ops.symbol_return_clusters(_history(spark, folder))


def curated_monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One clean bar per symbol and month from the history and all landed runs; unusable rows go to a quarantine with a reason."""
    candidates = prices.price_candidates(_history(spark, folder), table(spark, folder, "bar_landing"))
    rejected = candidates.where("reason IS NOT NULL").select("run_id", "landed_at", "source.*", "reason")
    rejected.write.parquet(new_job_dir(spark, "curated_monthly_bars") + "/quarantine")
    return prices.curated_monthly_bars(candidates)


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the return of buying the strongest tenth of symbols and selling the weakest, compounded."""
    return strategies.momentum_backtest(_history(spark, folder))


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly return and index level of an equal-weight portfolio of each watchlist's current symbols."""
    return strategies.watchlist_performance(table(spark, folder, "watchlist"), _history(spark, folder))
