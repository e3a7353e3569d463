"""The versioned history table and the load plan's failure handling."""

import json

import pytest
from pyspark.sql import functions as F

from barkeep import workspace
from barkeep.plans import load
from barkeep.plans.history_table import ConcurrentCommit, HistoryTable
from barkeep.schemas import PAYLOAD_SCHEMA
from barkeep.sources.http import fetch_payloads


def hist_rows(spark, folder):
    return spark.read.parquet(f"{folder}/bar_history.parquet")


def test_create_if_absent_never_replaces(spark, workdir):
    t = HistoryTable(spark, f"{workdir}/h")
    assert t.create_if_absent() is True
    assert t.read().count() == 0
    assert t.read().columns == ["week_from", "open", "high", "low", "close", "volume", "symbol", "avg", "pk"]
    assert t.create_if_absent() is False
    assert len(t.commits()) == 1
    assert spark.table("barkeep_bar_history").count() == 0


def test_adopt_append_compact_retire(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.001")
    t = HistoryTable(spark, f"{workdir}/h")
    t.adopt(f"{folder}/bar_history.parquet")
    n = t.read().count()
    t.append(hist_rows(spark, folder).limit(5))
    assert t.read().count() == n + 5
    assert len(t.current()["folders"]) == 2
    t.compact()
    assert len(t.current()["folders"]) == 1
    assert t.read().count() == n + 5
    gone = t.retire_unused()
    assert len(gone) == 1  # the appended folder; the adopted one is never deleted
    assert workspace.exists(spark, f"{folder}/bar_history.parquet")


def test_concurrent_commit_loses(spark, workdir):
    t = HistoryTable(spark, f"{workdir}/h")
    t.create_if_absent()
    base = t.read()
    # Another writer claims version 1 after this one read version 0.
    workspace.publish_text(spark, f"{workdir}/h/_commits/{1:09d}.json", json.dumps({"version": 1, "folders": []}))
    with pytest.raises(ConcurrentCommit):
        t.commit(base)


def test_rejected_batch_leaves_history_and_keeps_stage(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.001")
    t = HistoryTable(spark, f"{workdir}/h")
    t.adopt(f"{folder}/bar_history.parquet")
    # Made-up response whose only bar lacks an open price.
    body = json.dumps({"Monthly Time Series": {"2024-01-31": {"2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "9"}}})
    payloads = spark.createDataFrame(
        [(1, 7, "ZZZ", "monthly", None, 200, body, None)], PAYLOAD_SCHEMA.simpleString().replace("timestamp_ntz", "timestamp")
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    statuses = []
    res = load.daily_history_load(spark, payloads, t, 7, f"{workdir}/run", notify=statuses.append)
    assert res.outcome == "rejected"
    assert len(t.commits()) == 1
    assert workspace.exists(spark, f"{workdir}/run/stage/run_id=7")
    assert statuses and statuses[0]["outcome"] == "rejected"


def test_rerun_of_applied_run_changes_nothing(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.01")
    t = HistoryTable(spark, f"{workdir}/h")
    t.adopt(f"{folder}/bar_history.parquet")
    payloads = spark.read.parquet(f"{folder}/api_payloads.parquet")
    runs = sorted(r[0] for r in payloads.select("run_id").distinct().collect())
    outcomes = [load.daily_history_load(spark, payloads, t, r, f"{workdir}/run").outcome for r in runs]
    assert "applied" in outcomes
    applied = next(r for r, o in zip(runs, outcomes) if o == "applied")
    before = sorted(map(str, t.read().collect()))
    n = len(t.commits())
    assert load.daily_history_load(spark, payloads, t, applied, f"{workdir}/run").outcome == "already_applied"
    assert len(t.commits()) == n
    assert sorted(map(str, t.read().collect())) == before
    assert not workspace.exists(spark, f"{workdir}/run/stage/run_id={applied}")


def test_fetch_runs_transport_on_executors(spark):
    # Made-up service: one good body, one HTTP error, one transport failure.
    def transport(req):
        if req["symbol"] == "AAA":
            return 200, '{"Monthly Time Series": {"2024-01-31": {"1. open": "1"}}}', None
        if req["symbol"] == "BBB":
            return 503, "busy", None
        raise_error = req["symbol"] == "CCC"
        return (None, None, "ConnectTimeout") if raise_error else (404, "", None)

    reqs = spark.createDataFrame([("AAA", "monthly"), ("BBB", "monthly"), ("CCC", "weekly")], "symbol string, series string")
    out = fetch_payloads(reqs, transport, run_id=5, parallelism=2)
    assert out.columns == PAYLOAD_SCHEMA.fieldNames()
    got = {r["symbol"]: (r["status"], r["error"], r["run_id"]) for r in out.collect()}
    assert got == {"AAA": (200, None, 5), "BBB": (503, None, 5), "CCC": (None, "ConnectTimeout", 5)}
    assert out.select("request_id").distinct().count() == 3


def test_export_rerun_replaces(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.001")
    hist = spark.read.parquet(f"{folder}/bar_history.parquet")
    first = load.export_by_year(hist, f"{workdir}/export").count()
    again = load.export_by_year(hist, f"{workdir}/export")
    assert again.count() == first == hist.count()
    year = again.select("year").first()["year"]
    one = spark.read.parquet(f"{workdir}/export/year={year}")
    assert one.count() == hist.where(F.substring("week_from", 1, 4) == year).count()


def test_stage_written_twice_keeps_one_copy(spark, data_dir, workdir):
    landing = spark.read.parquet(f"{data_dir / 'sf0.001'}/bar_landing.parquet")
    stage = load.landing_stage(landing, load.latest_run(landing))
    n = load.write_stage(stage, f"{workdir}/stage").count()
    assert load.write_stage(stage, f"{workdir}/stage").count() == n
    assert load.drop_stage(spark, f"{workdir}/stage", {f"{workdir}/stage"})
    assert not workspace.exists(spark, f"{workdir}/stage")


def test_landed_responses_are_not_refetched(spark, workdir):
    from barkeep.sources.http import fetch_and_land

    calls = spark.sparkContext.accumulator(0)

    def transport(req):
        calls.add(1)
        return 200, "{}", None

    reqs = spark.createDataFrame([("AAA", "monthly"), ("BBB", "weekly")], "symbol string, series string")
    out = fetch_and_land(reqs, transport, run_id=3, location=f"{workdir}/landed")
    assert out.count() == 2 and out.count() == 2
    assert calls.value == 2
