"""Analytics over the bar history.

All of them start from the *counting bars*: per (symbol, month) one bar, the
one with the greatest date label, then greater close, then greater open. This
is one partially aggregated ``max(struct)``, so duplicate loads, stale labels
and hot symbols collapse before any shuffle by symbol. After it a symbol has
at most one row per calendar month, which bounds every per-symbol window by
the length of the calendar rather than by the size of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.labels import month_of, year_of
from barkeep.functions.numbers import digits_only, parse_number
from barkeep.operators.ranking import exact_median, ranks_within

BAR_FIELDS = ["week_from", "close", "open", "high", "low", "volume", "avg"]


def counting_bars(history: DataFrame) -> DataFrame:
    """One bar per (symbol, month): greatest week_from, then close, then open
    (then the remaining fields, so the choice is deterministic).

    A ``row_number() = 1`` window: Catalyst adds a per-partition group limit
    ahead of the shuffle, and with string fields it measured faster than a
    ``max(struct)`` aggregate, which Spark runs as a sort-based aggregate.
    """
    b = history.select("symbol", month_of("week_from").alias("month"), *BAR_FIELDS)
    w = Window.partitionBy("symbol", "month").orderBy(*[F.col(c).desc_nulls_last() for c in BAR_FIELDS])
    return b.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("month")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add prev_month, prev_close and ret (NULL for the first bar or a zero
    previous close)."""
    w = _by_symbol()
    df = bars.withColumn("prev_month", F.lag("month").over(w)).withColumn("prev_close", F.lag("close").over(w))
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - F.lit(1.0))
    return df.withColumn("ret", ret)


def monthly_returns(history: DataFrame) -> DataFrame:
    """Counting bars with previous month, previous close and return."""
    return with_returns(counting_bars(history))


def monthly_close_returns(history: DataFrame) -> DataFrame:
    """Month-over-month close-to-close return of every counting bar, with the previous bar's month."""
    return monthly_returns(history).select("symbol", "month", "close", "prev_month", "ret")


def symbol_volatility(history: DataFrame, periods_per_year: int = 12) -> DataFrame:
    """Mean and sample spread of each symbol's monthly returns, and the spread annualised."""
    r = monthly_returns(history)
    g = r.groupBy("symbol").agg(
        F.count("ret").alias("n_returns"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("_sd")
    )
    sd = F.when(F.col("n_returns") >= 2, F.col("_sd"))
    return g.select(
        "symbol",
        "n_returns",
        "mean_ret",
        sd.alias("stdev_ret"),
        (sd * F.lit(math.sqrt(periods_per_year))).alias("annual_vol"),
    )


def ewma_volatility(history: DataFrame, decay: float = 0.94) -> DataFrame:
    """RiskMetrics-style EWMA volatility per symbol, bar by bar.

    v1 = r1^2 and v_k = decay * v_(k-1) + (1 - decay) * r_k^2. The recurrence is
    linear, so v_k = decay^k * cumsum(a_j) with a_1 = r1^2 / decay and
    a_j = (1 - decay) * r_j^2 / decay^j (j > 1): a running window sum, evaluated in the
    JVM. All terms are positive, so the sum loses no precision to cancellation.
    """
    r = monthly_returns(history).where(F.col("ret").isNotNull()).select("symbol", "month", "ret")
    w = _by_symbol()
    k = F.row_number().over(w)
    r = r.withColumn("_k", k)
    sq = F.col("ret") * F.col("ret")
    a = F.when(F.col("_k") == 1, sq).otherwise(F.lit(1.0 - decay) * sq) * F.pow(
        F.lit(decay), -F.col("_k")
    )
    r = r.withColumn("_a", a)
    run = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.pow(F.lit(decay), F.col("_k")) * F.sum("_a").over(run)
    return r.select("symbol", "month", "ret", F.sqrt(v).alias("ewma_vol"))


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest fall from a running peak per symbol, with peak and trough months."""
    b = counting_bars(history).select("symbol", "month", "close")
    run = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_peak", F.max("close").over(run))
    b = b.withColumn("_dd", F.when(F.col("_peak") != 0, F.col("close") / F.col("_peak") - F.lit(1.0)))
    trough = b.where(F.col("_dd").isNotNull()).groupBy("symbol").agg(
        F.min(F.struct("_dd", "month", "_peak")).alias("_t")
    )
    trough = trough.select(
        "symbol",
        F.col("_t._dd").alias("max_drawdown"),
        F.col("_t.month").alias("trough_month"),
        F.col("_t._peak").alias("_peak_close"),
    )
    cand = b.select("symbol", F.col("month").alias("_m"), F.col("close").alias("_c"))
    peaks = (
        trough.join(cand, "symbol")
        .where((F.col("_m") <= F.col("trough_month")) & (F.col("_c") == F.col("_peak_close")))
        .groupBy("symbol")
        .agg(F.max("_m").alias("peak_month"))
    )
    out = trough.join(peaks, "symbol", "left")
    return out.select("symbol", "max_drawdown", "peak_month", "trough_month")


def rolling_close_mean(history: DataFrame, bars: int = 12) -> DataFrame:
    """Moving average of the close over this bar and up to ``bars - 1`` before."""
    b = counting_bars(history)
    w = Window.partitionBy("symbol").orderBy("month").rowsBetween(-(bars - 1), Window.currentRow)
    return b.select(
        "symbol", "month", F.count("close").over(w).cast("int").alias("n_bars"), F.avg("close").over(w).alias("mean_close")
    )


def return_rank_in_month(history: DataFrame) -> DataFrame:
    """Cross-sectional percentile rank of each return within its month.

    Ranks come from a range-partitioned sort, so a month with many symbols is
    spread over several tasks instead of one.
    """
    r = monthly_returns(history).where(F.col("ret").isNotNull()).select("symbol", "month", "ret")
    ranked = ranks_within(r, "month", "ret")
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1))
    return ranked.select("symbol", "month", "ret", pct.alias("pct_rank"))


def cross_section_month_stats(history: DataFrame) -> DataFrame:
    """Per month: bars, returns, and the mean, median and share of positive returns across symbols."""
    r = monthly_returns(history)
    g = r.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("mean_ret"),
        F.count_if(F.col("ret") > 0).alias("_up"),
    )
    # The exact median comes from positions in a range-partitioned sort; the
    # result has one row per month, joined to the per-month counts.
    med = exact_median(r.select("month", "ret"), "month", "ret").withColumnRenamed("median", "median_ret")
    g = g.join(med, "month", "left")
    has = F.col("n_returns") > 0
    return g.select(
        "month",
        "n_bars",
        "n_returns",
        F.when(has, F.col("mean_ret")).alias("mean_ret"),
        F.when(has, F.col("median_ret")).cast("double").alias("median_ret"),
        F.when(has, F.col("_up") / F.col("n_returns")).alias("up_share"),
    )


def top_movers_by_month(history: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest absolute returns per month (ties by symbol).

    Catalyst turns the rank filter into a per-partition group limit ahead of
    the shuffle, so only ``top`` rows per month and partition move.
    """
    r = monthly_returns(history).where(F.col("ret").isNotNull())
    w = Window.partitionBy("month").orderBy(F.abs("ret").desc(), F.col("symbol").asc())
    ranked = r.select("month", "symbol", "ret", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).select("month", F.col("rank").cast("int"), "symbol", "ret")


def default_benchmark(history: DataFrame) -> str | None:
    """Symbol with the most counting bars, ties broken by the smallest name."""
    row = (
        counting_bars(history)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol").asc())
        .first()
    )
    return None if row is None else row["symbol"]


def benchmark_beta(history: DataFrame, benchmark: str | None = None) -> DataFrame:
    """Correlation and beta of each symbol's returns against ``benchmark``.

    The benchmark's return series has at most one row per month, so the join
    side is bounded by the calendar and is broadcast.
    """
    if benchmark is None:
        benchmark = default_benchmark(history)
    r = monthly_returns(history).where(F.col("ret").isNotNull()).select("symbol", "month", "ret")
    b = r.where(F.col("symbol") == F.lit(benchmark)).select("month", F.col("ret").alias("_b"))
    # One symbol's counting bars: at most one row per calendar month, a bound
    # that does not grow with the table, so broadcasting it is safe and keeps
    # the large side from being shuffled by month.
    pairs = r.where(F.col("symbol") != F.lit(benchmark)).join(F.broadcast(b), "month")
    g = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.corr("ret", "_b").alias("_corr"),
        F.covar_samp("ret", "_b").alias("_cov"),
        F.var_samp("ret").alias("_vx"),
        F.var_samp("_b").alias("_vb"),
    )
    ok = (F.col("n_common") >= 2) & (F.col("_vx") > 0) & (F.col("_vb") > 0)
    return g.select(
        "symbol",
        F.lit(benchmark).alias("benchmark"),
        "n_common",
        F.when(ok, F.col("_corr")).alias("corr"),
        F.when(ok, F.col("_cov") / F.col("_vb")).alias("beta"),
    )


def close_autoregression(history: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per symbol OLS of close on previous close: slope, intercept, r2."""
    r = monthly_returns(history).where(F.col("prev_close").isNotNull())
    g = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("close", "prev_close").alias("_slope"),
        F.regr_intercept("close", "prev_close").alias("_icpt"),
        F.corr("close", "prev_close").alias("_corr"),
        F.var_pop("prev_close").alias("_vx"),
        F.var_pop("close").alias("_vy"),
    )
    fit = F.col("_vx") > 0
    return g.where(F.col("n_pairs") >= min_pairs).select(
        "symbol",
        "n_pairs",
        F.when(fit, F.col("_slope")).alias("slope"),
        F.when(fit, F.col("_icpt")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_corr") * F.col("_corr")).alias("r2"),
    )


def approx_close_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each symbol's monthly closes from a mergeable sketch."""
    b = counting_bars(history)
    g = b.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def _month_start(month: F.Column) -> F.Column:
    return F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def symbol_coverage(history: DataFrame) -> DataFrame:
    """Per symbol: first and last month held, bars held and calendar months missing in between."""
    b = counting_bars(history)
    g = b.groupBy("symbol").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("bars")
    )
    span = F.months_between(_month_start(F.col("last_month")), _month_start(F.col("first_month"))).cast("bigint") + 1
    return g.select("symbol", "first_month", "last_month", "bars", (span - F.col("bars")).alias("missing_months"))


def month_gaps(history: DataFrame) -> DataFrame:
    """Each calendar month missing between a symbol's consecutive bars."""
    b = counting_bars(history).select("symbol", "month")
    b = b.withColumn("prev_month", F.lag("month").over(_by_symbol()))
    cur = _month_start(F.col("month"))
    prev = _month_start(F.col("prev_month"))
    gap = F.months_between(cur, prev).cast("int") - 1
    g = b.where(F.col("prev_month").isNotNull()).withColumn("gap_length", gap).where(F.col("gap_length") > 0)
    g = g.withColumn("_start", F.add_months(prev, 1))
    months = F.sequence(F.col("_start"), F.add_months(cur, -1), F.expr("interval 1 month"))
    out = g.select("symbol", "gap_length", F.date_format("_start", "yyyy-MM").alias("gap_start"), F.explode(months).alias("_m"))
    return out.select("symbol", F.date_format("_m", "yyyy-MM").alias("month"), "gap_start", "gap_length")


def yearly_bar_rollup(history: DataFrame) -> DataFrame:
    """Yearly bars: first open, highest high, lowest low, last close, volume."""
    b = counting_bars(history)
    vol = F.when(digits_only("volume"), F.trim("volume").try_cast("decimal(38,0)"))
    b = b.select(
        "symbol",
        year_of("week_from").alias("year"),
        "month",
        "open",
        "close",
        parse_number("high").alias("_h"),
        parse_number("low").alias("_l"),
        vol.alias("_v"),
    )
    return b.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("open", "month").alias("open"),
        F.max("_h").alias("high"),
        F.min("_l").alias("low"),
        F.max_by("close", "month").alias("close"),
        F.try_sum("_v").cast("decimal(38,0)").alias("volume"),
    )


def latest_bar_per_symbol(history: DataFrame) -> DataFrame:
    """The most recent counting bar of every symbol."""
    b = counting_bars(history)
    g = b.groupBy("symbol").agg(F.max(F.struct("month", "week_from", "close", "volume", "avg")).alias("_l"))
    return g.select("symbol", *[F.col(f"_l.{c}").alias(c) for c in ["week_from", "close", "volume", "avg"]])


def return_features(history: DataFrame) -> DataFrame:
    """Per symbol: mean, spread, downside share and beta to the equal-weight
    market return of each month (the cross-sectional mean)."""
    r = monthly_returns(history).where(F.col("ret").isNotNull()).select("symbol", "month", "ret")
    market = r.groupBy("month").agg(F.avg("ret").alias("_mkt"))
    # One row per calendar month: bounded by the calendar, safe to broadcast.
    j = r.join(F.broadcast(market), "month")
    g = j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("stdev_ret"),
        F.avg(F.when(F.col("ret") < 0, 1.0).otherwise(0.0)).alias("down_share"),
        F.covar_samp("ret", "_mkt").alias("_cov"),
        F.var_samp("_mkt").alias("_vm"),
    )
    beta = F.when(F.col("_vm") > 0, F.col("_cov") / F.col("_vm"))
    return g.where(F.col("n_returns") >= 2).select(
        "symbol", "n_returns", "mean_ret", "stdev_ret", "down_share", F.coalesce(beta, F.lit(0.0)).alias("market_beta")
    )


def symbol_return_clusters(history: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster symbols by standardised return features with k-means.

    Features are computed by Spark aggregations; Spark ML's distributed
    k-means assigns each symbol with at least two returns to a cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = return_features(history)
    cols = ["mean_ret", "stdev_ret", "down_share", "market_beta"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="skip"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipe.fit(feats)
    out = model.transform(feats)
    return out.select("symbol", F.col("cluster").cast("int"), "n_returns", *cols)

