"""Curated prices, the momentum backtest and watchlist returns, worked out by hand. All prices are made up for the tests."""

import datetime as dt

import pytest

from barkeep.operators.prices import curated_monthly_bars, price_candidates
from barkeep.operators.strategies import momentum_backtest, watchlist_performance
from barkeep.schemas import HISTORY_SCHEMA, LANDING_SCHEMA


def history(spark, rows):
    """History rows from (symbol, date label, close)."""
    return spark.createDataFrame([(label, close, "1", "1", close, "9", symbol, close, symbol + label) for symbol, label, close in rows], HISTORY_SCHEMA)


def landing(spark, rows):
    """Landed rows from (run, symbol, date label, open, high, low, close, volume)."""
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(run, at, "f", *rest) for run, *rest in rows], LANDING_SCHEMA)


def test_bad_late_delivery_never_displaces_a_good_one(spark):
    stored = history(spark, [("A", "2024-01-31", 1.0), ("B", "2024-01-31", 1.0)])
    landed = landing(
        spark,
        [
            (1, " a ", "2024/01/31", "2", "3", "1", "2.5", " 7 "),
            (2, "A", "2024-01-31", "2", "3", "1", "4", "7"),  # close above high
            (3, "A", "2024-01-31", "2", "n/a", "1", "2", "7"),
            (4, "A", "2024-01-32", "2", "3", "1", "2", "7"),
            (4, "A", "2024-01/31", "2", "3", "1", "2", "7"),
            (5, "A", "2024-01-15", "2", "3", "1", "2", "7"),  # good, but an earlier date
            (6, " ", "2024-01-31", "2", "3", "1", "2", "7"),
            (7, "B", "2024-02-29", "-2", "3", "-3", "2", "7"),
            (8, "C", "2024-02-29", "2e0", "3", "1", "2", "1000000000000000000"),
        ],
    )
    candidates = price_candidates(stored, landed)
    found = {(r.symbol, r.month): (r.bar_date.isoformat(), r.close, r.volume, r.run_id) for r in curated_monthly_bars(candidates).collect()}
    assert found == {
        ("A", "2024-01"): ("2024-01-31", 2.5, 7, 1),
        ("B", "2024-01"): ("2024-01-31", 1.0, 9, None),
        ("C", "2024-02"): ("2024-02-29", 2.0, None, 8),
    }
    reasons = {(r.run_id, r.source.week_from): r.reason for r in candidates.where("reason IS NOT NULL").collect()}
    assert reasons == {
        (2, "2024-01-31"): "outside_range",
        (3, "2024-01-31"): "no_price",
        (4, "2024-01-32"): "no_date",
        (4, "2024-01/31"): "no_date",
        (6, "2024-01-31"): "no_symbol",
        (7, "2024-02-29"): "no_price",
    }


def test_momentum_with_gaps_and_ties(spark):
    def closes(symbol, **by_month):
        return [(symbol, f"{month[1:5]}-{month[5:]}-28", close) for month, close in by_month.items()]

    rows = [
        # Signals of 2024-02: A and B 2.0 (a tie), C 0.5; D lacks the bar of 13 months before.
        *closes("A", m202301=1.0, m202312=2.0, m202401=2.0, m202402=3.0, m202403=3.0),
        *closes("B", m202301=2.0, m202312=4.0, m202401=1.0, m202402=4.0),
        *closes("C", m202301=2.0, m202302=1.0, m202312=1.0, m202401=1.0, m202402=1.5, m202403=3.0),
        *closes("D", m202302=1.0, m202312=9.0, m202401=9.0, m202402=18.0, m202403=9.0),
        ("A", "2024-0x-28", 5.0),
    ]
    found = [tuple(r) for r in momentum_backtest(history(spark, rows)).orderBy("month").collect()]
    assert [r[:2] for r in found] == [("2024-02", 3), ("2024-03", 2)]
    # February buys A (first of the tie) and sells C; both rose by half.
    assert found[0][2:] == pytest.approx((0.5, 0.5, 0.0, 1.0))
    # March buys D (signal 9, halved) and sells C (signal 1, doubled).
    assert found[1][2:] == pytest.approx((-0.5, 1.0, -1.5, -0.5))


def test_watchlists_share_symbols(spark):
    prices = history(spark, [("A", "2024-01-31", 1.0), ("A", "2024-02-29", 2.0), ("A", "2024-03-29", 1.0), ("B", "2024-02-29", 4.0), ("B", "2024-03-29", 5.0), ("Z", "2024-03-29", 5.0)])
    gone = dt.datetime(2024, 1, 1)
    entries = [("x", "A", None), ("x", " a", None), ("x", "B", None), ("y", "a", None), ("y", "B", gone), ("X", "B", None), ("x", " ", None), ("x", None, None), ("n", "Q", None)]
    watchlist = spark.createDataFrame([(*e, "monthly") for e in entries], "list_name string, symbol string, removed_at timestamp_ntz, series string")
    found = {(r.list_name, r.month): (r.members, r.ret, r.level) for r in watchlist_performance(watchlist, prices).collect()}
    expected = {
        ("x", "2024-02"): (1, 1.0, 200.0),
        ("x", "2024-03"): (2, -0.125, 175.0),
        ("y", "2024-02"): (1, 1.0, 200.0),
        ("y", "2024-03"): (1, -0.5, 100.0),
        ("X", "2024-03"): (1, 0.25, 125.0),
    }
    assert {k: pytest.approx(v) for k, v in expected.items()} == found
