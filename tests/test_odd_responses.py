"""Responses that are not quite JSON, and runs that a backfill has to catch up. All rows are made up for the tests."""

import pytest

from barkeep.operators.payloads import explode_series, screen_payloads
from barkeep.plans import load
from barkeep.plans.history_table import HistoryTable
from barkeep.schemas import PAYLOAD_SCHEMA

BAR = '"1. open": "%s", "2. high": "3", "3. low": "1", "4. close": "2", "5. volume": "9"'


def body(entries):
    return '{"Monthly Time Series": {' + ", ".join(f'"{label}": {entry}' for label, entry in entries.items()) + "}}"


def responses(spark, rows):
    """Monthly responses from (run, symbol, body)."""
    columns = [f.name for f in PAYLOAD_SCHEMA.fields]
    known = [{"request_id": i, "run_id": run, "symbol": symbol, "series": "monthly", "status": 200, "body": text} for i, (run, symbol, text) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in known], PAYLOAD_SCHEMA)


def bar(open_price):
    return "{" + BAR % open_price + "}"


@pytest.mark.parametrize(
    "text",
    [
        "{'Monthly Time Series': {'2024-01-31': {'1. open': '1'}}}",
        body({"2024-01-31": bar(1)}) + " <html></html>",
        body({"2024-01-31": bar(1)}) * 2,
        body({"2024-01-31": bar(1)}) + "," + body({"2024-01-31": bar(1)}),
        "[" + body({"2024-01-31": bar(1)}) + "]",
        body({"2024-01-31": bar(1)}) + "]",
        "",
    ],
)
def test_only_a_single_json_object_is_usable(spark, text):
    assert [r.reason for r in screen_payloads(responses(spark, [(1, "A", text)])).collect()] == ["malformed_json"]


def test_an_odd_entry_keeps_the_other_bars_and_fails_the_batch(spark, workdir):
    rows = responses(spark, [(1, "A", body({"2024-01-31": '"x"', "2024-02-29": bar(2)}))])
    bars = {r.week_from: r.open for r in explode_series(screen_payloads(rows)).collect()}
    assert bars == {"2024-01-31": None, "2024-02-29": "2"}
    history = HistoryTable(spark, f"{workdir}/history")
    history.create_if_absent()
    assert load.daily_history_load(spark, rows, history, 1, workdir).outcome == "rejected"
    assert history.read().count() == 0


def test_backfill_catches_up_runs_before_the_latest_applied_one(spark, workdir):
    rows = responses(
        spark,
        [
            (1, "A", body({"2024-01-31": bar(1), "2024-02-29": bar(1)})),
            (2, "B", "not json"),
            (3, "A", body({"2024-02-29": bar(3)})),
        ],
    )
    history = HistoryTable(spark, f"{workdir}/history")
    history.create_if_absent()
    assert load.daily_history_load(spark, rows, history, 3, workdir).outcome == "applied"
    for _ in range(2):  # the second call finds nothing new and keeps the log
        load.payload_backfill(spark, rows, history, f"{workdir}/backfill")
        assert {r.pk: r.open for r in history.read().collect()} == {"A2024-01-31": 1.0, "A2024-02-29": 3.0}
        log = load.read_run_log(spark, f"{workdir}/backfill").collect()
        assert {r.run_id: r.outcome for r in log} == {1: "applied", 2: "skipped"}
