"""Jobs without reference SQL, checked against plain-Python versions."""

import json
from collections import Counter

import pytest

from barkeep.jobs import history_jobs
from barkeep.operators.payloads import bars_to_payload_json, explode_series, screen_payloads
from tests import bruteforce as bf

SCALES = ["sf0.01", "odd"]


def folder_of(data_dir, scale):
    if not (data_dir / scale).exists():
        pytest.skip(f"{scale} tables not present")
    return str(data_dir / scale)


def spark_history(df):
    return sorted((tuple(r[c] for c in bf.HISTORY) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_history_load_matches_python(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    payloads = [p for p in bf.rows(folder, "api_payloads") if p["series"] == "monthly"]
    run = max(p["run_id"] for p in payloads)
    batch = [bf.conform(b) for p in payloads if p["run_id"] == run for b in bf.raw_bars(p)]
    history = bf.rows(folder, "bar_history")
    expected = bf.apply_batch(history, batch) if batch and bf.batch_ok(batch) else history
    assert spark_history(history_jobs.daily_history_load(spark, folder, run)) == bf.as_tuples(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_backfill_matches_sequential_python(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    payloads = [p for p in bf.rows(folder, "api_payloads") if p["series"] == "monthly"]
    history = bf.rows(folder, "bar_history")
    for run in sorted({p["run_id"] for p in payloads}):
        batch = [bf.conform(b) for p in payloads if p["run_id"] == run for b in bf.raw_bars(p)]
        if batch and bf.batch_ok(batch):
            history = bf.apply_batch(history, batch)
    assert spark_history(history_jobs.payload_backfill(spark, folder)) == bf.as_tuples(history)


def test_payload_json_round_trip(spark, data_dir):
    folder = folder_of(data_dir, "sf0.01")
    hist = history_jobs.read_history(spark, folder)
    bodies = bars_to_payload_json(hist)
    replay = bodies.selectExpr("0L AS request_id", "0L AS run_id", "symbol", "'monthly' AS series", "200 AS status", "body")
    flat = explode_series(screen_payloads(replay), keep=("symbol",))
    best = {}
    for r in bf.rows(folder, "bar_history"):
        k = (r["symbol"], r["week_from"])
        cand = (r["close"], r["open"], r["high"], r["low"], r["volume"])
        if k not in best or cand > best[k]:
            best[k] = cand
    expected = Counter((s, w, f"{v[1]:.4f}", v[2], v[3], f"{v[0]:.4f}", v[4]) for (s, w), v in best.items())
    got = Counter((r["symbol"], r["week_from"], r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in flat.collect())
    assert got == expected
    counts = {r["symbol"]: r["n_entries"] for r in bodies.collect()}
    assert sum(counts.values()) == len(best)


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_run_log_matches_python(spark, data_dir, scale):
    folder = folder_of(data_dir, scale)
    payloads = [p for p in bf.rows(folder, "api_payloads") if p["series"] == "monthly"]
    expected = {}
    for run in sorted({p["run_id"] for p in payloads}):
        reqs = [p for p in payloads if p["run_id"] == run]
        kept = [p for p in reqs if bf.usable_entries(p) is not None]
        batch = [bf.conform(b) for p in reqs for b in bf.raw_bars(p)]
        reason = "no_survivor" if not kept else (None if bf.batch_ok(batch) else "constraint_violation")
        expected[run] = ("applied" if reason is None else "skipped", reason, len(reqs), len(kept), len(batch))
    got = {
        r["run_id"]: (r["outcome"], r["reason"], r["requests"], r["kept"], r["bars"])
        for r in history_jobs.backfill_run_log(spark, folder).collect()
    }
    assert got == expected
