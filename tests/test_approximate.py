"""Approximate jobs stay within their stated error; clustering covers every symbol."""

import math
from collections import defaultdict

import pytest

from barkeep.jobs import analytics_jobs, history_jobs
from tests import bruteforce as bf


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip("tables not present")
    return str(data_dir / request.param)


def counting_closes(folder):
    best = {}
    for r in bf.rows(folder, "bar_history"):
        k = (r["symbol"], r["week_from"][:7])
        cand = (r["week_from"], r["close"], r["open"])
        if k not in best or cand > best[k]:
            best[k] = cand
    closes = defaultdict(list)
    for (sym, _), v in best.items():
        closes[sym].append(v[1])
    return closes


def test_approx_key_audit_within_five_percent(spark, folder):
    keys = [r["pk"] for r in bf.rows(folder, "bar_history") if r["pk"] is not None]
    row = history_jobs.approx_key_audit(spark, folder).first()
    assert row["n_keys"] == len(keys)
    assert abs(row["approx_distinct"] - len(set(keys))) <= 0.05 * len(set(keys))
    assert row["approx_duplicates"] >= 0


def test_approx_quartiles_within_rank_tolerance(spark, folder):
    closes = counting_closes(folder)
    got = {r["symbol"]: r for r in analytics_jobs.approx_close_quantiles(spark, folder).collect()}
    assert set(got) == set(closes)
    for sym, values in closes.items():
        values.sort()
        n = len(values)
        assert got[sym]["n"] == n
        tol = max(1, 0.01 * n)
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[sym][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (sym, col)


def test_clusters_cover_symbols_with_returns(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    out = analytics_jobs.symbol_return_clusters(spark, folder).collect()
    vol = {r["symbol"]: r["n_returns"] for r in analytics_jobs.symbol_volatility(spark, folder).collect()}
    assert {r["symbol"] for r in out} == {s for s, n in vol.items() if n >= 2}
    assert all(0 <= r["cluster"] < 4 for r in out)
    again = {r["symbol"]: r["cluster"] for r in analytics_jobs.symbol_return_clusters(spark, folder).collect()}
    assert again == {r["symbol"]: r["cluster"] for r in out}
