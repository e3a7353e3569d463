"""A history that several sessions build on, and upserts that leave untouched years alone. All bars are made up for the tests."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from barkeep import workspace
from barkeep.jobs import history_jobs
from barkeep.operators.upsert import upsert
from barkeep.plans import load
from barkeep.plans.history_table import ConcurrentCommit, HistoryTable
from barkeep.schemas import HISTORY_SCHEMA, PAYLOAD_SCHEMA


def bars(spark, rows):
    """Bars from (symbol, date label, close), with a NULL key where either is missing."""
    full = [(label or "", 1.0, "2", "1", close, "9", symbol or "", 1.0, symbol + label if symbol and label else None) for symbol, label, close in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def closes(df):
    return sorted((r.pk or "", r.close) for r in df.collect())


def files(spark, table, part):
    """Data files of one part of the current version."""
    return {row[0] for row in table.read().select(F.input_file_name()).distinct().collect() if f"part={part}/" in row[0]}


@pytest.fixture()
def table(spark, workdir):
    t = HistoryTable(spark, f"{workdir}/history", name=f"history_{uuid.uuid4().hex[:8]}")
    t.create_if_absent()
    t.upsert(bars(spark, [("A", "2022-12-30", 1.0), ("A", "2023-12-29", 2.0), ("B", "2023-12-29", 3.0), ("A", "2024-12-31", 4.0), (None, "2024-12-31", 5.0), ("A", "soon", 6.0)]))
    yield t
    spark.sql(f"DROP VIEW IF EXISTS {t.name}")


def test_upsert_of_one_year_leaves_the_others_in_place(spark, table):
    before = {year: files(spark, table, year) for year in ("2022", "2023", "2024", "other")}
    assert all(before.values())
    changes = bars(spark, [("A", "2023-12-29", 7.0), ("A", "2023-12-29", 8.0), ("C", "2023-11-30", 9.0)])
    expected = closes(upsert(table.read(), changes))
    assert closes(table.upsert(changes)) == expected
    assert {year for year in before if files(spark, table, year) == before[year]} == {"2022", "2024", "other"}
    assert table.current()["rows_kept"] == 5 and len(expected) == 8


def test_upsert_of_known_rows_rewrites_nothing(spark, table):
    before = table.current()["folders"]
    table.upsert(bars(spark, [("A", "2022-12-30", 1.0), ("B", "2023-12-29", 3.0)]), runs=[5])
    assert table.current()["folders"] == before and table.applied_runs() == {5}
    # Rows with a missing key match nothing, so they are inserted again.
    table.upsert(bars(spark, [(None, "2024-12-31", 5.0)]))
    assert closes(table.read()).count(("", 5.0)) == 2


def test_another_session_finds_the_table_and_builds_on_it(spark, table):
    other = spark.newSession()
    assert closes(other.table(table.name)) == closes(table.read())
    same = HistoryTable.named(other, table.name)
    same.upsert(bars(other, [("D", "2024-12-31", 1.5)]), note="later", runs=[9])
    assert closes(spark.table(table.name)) == closes(table.read()) == closes(same.read())
    assert [tuple(r) for r in table.log().orderBy("version").select("version", "runs", "rows_kept", "rows_after", "note").collect()] == [
        (0, [], 0, 0, "create"),
        (1, [], 0, 6, "upsert"),
        (2, [9], 6, 7, "later"),
    ]
    assert len(closes(table.read(version=1))) == 6
    with pytest.raises(LookupError):
        spark.sql("CREATE OR REPLACE VIEW no_history AS SELECT 1 AS x")
        HistoryTable.named(spark, "no_history")


def test_unfinished_records_do_not_disturb_readers_or_writers(spark, table):
    log = f"{table.location}/_commits"
    # As if a writer had died while writing its record.
    workspace.publish_text(spark, f"{log}/.000000002.json-left-over", '{"version": 2, "fol')
    fresh = HistoryTable(spark, table.location, name=None)
    assert closes(fresh.read()) == closes(table.read())
    fresh.upsert(bars(spark, [("E", "2024-12-31", 1.0)]))
    assert fresh.current()["version"] == 2
    assert not workspace.publish_text(spark, f"{log}/000000002.json", "{}")
    assert json.loads(workspace.read_text(spark, f"{log}/000000002.json"))["version"] == 2
    assert [n for n in workspace.list_names(spark, log) if n.startswith(".0")] == [".000000002.json-left-over"]


def test_change_computed_from_an_older_version_is_refused(spark, table):
    mine = HistoryTable(spark, table.location, name=None)
    base = mine.read()
    table.append(bars(spark, [("F", "2024-12-31", 1.0)]))
    with pytest.raises(ConcurrentCommit):
        mine.commit(base)
    with pytest.raises(ConcurrentCommit):
        mine.upsert(base, base=1)
    assert mine.upsert(bars(spark, [("G", "2024-12-31", 1.0)])).count() == 8


def test_table_in_buckets_is_upserted_and_can_change_their_number(spark, workdir):
    t = HistoryTable(spark, f"{workdir}/b", name=None, buckets=3)
    t.commit(bars(spark, [("A", "2022-12-30", 1.0), ("B", "2023-12-29", 2.0)]))
    t.upsert(bars(spark, [("B", "2023-12-29", 3.0)]))
    assert closes(t.read()) == [("A2022-12-30", 1.0), ("B2023-12-29", 3.0)]
    wider = HistoryTable(spark, f"{workdir}/b", name=None, buckets=5)
    wider.compact()
    assert wider.current()["folders"][0]["buckets"] == 5
    split = HistoryTable(spark, f"{workdir}/b", name=None)
    split.compact()
    assert set(split.current()["folders"][0]["parts"]) == {"2022", "2023"}
    assert closes(split.read()) == [("A2022-12-30", 1.0), ("B2023-12-29", 3.0)]


def test_load_that_fails_leaves_a_status_row(spark, table, workdir):
    body = json.dumps({"Monthly Time Series": {"2024-01-31": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "9"}}})
    payloads = spark.createDataFrame([(1, 7, "Z", "monthly", None, 200, body, None)], PAYLOAD_SCHEMA)

    def broken(raw_bars):
        raise ZeroDivisionError

    sent = []
    with pytest.raises(ZeroDivisionError):
        load.daily_history_load(spark, payloads, table, 7, f"{workdir}/run", notify=sent.append, transform=broken)
    assert [(s["outcome"], s["reason"], s["status"]) for s in sent] == [("failed", "ZeroDivisionError", "ok")]
    assert spark.read.parquet(f"{workdir}/run/status").count() == 1
    assert 7 not in table.applied_runs()


def test_withdrawn_run_leaves_no_trace_and_does_not_come_back(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.001")
    landing = spark.read.parquet(f"{folder}/bar_landing.parquet")
    runs = sorted(r.run_id for r in landing.select("run_id").distinct().collect())
    faulty = runs[-2]
    histories = []
    for name, landed in (("with", landing), ("without", landing.where(F.col("run_id") != faulty))):
        t = HistoryTable(spark, f"{workdir}/{name}", name=None)
        t.adopt(f"{folder}/bar_history.parquet")
        load.apply_landed_runs(t, landed, "all runs")
        histories.append(t)
    t, without = histories
    report = load.withdraw_run(t, landing, faulty, f"{workdir}/first").collect()
    expected = sorted(map(str, without.read().collect()))
    assert sorted(map(str, t.read().collect())) == expected
    assert report and spark.read.parquet(f"{workdir}/first/quarantine").count() == sum(r.rows_before for r in report)
    version = t.current()["version"]
    assert load.withdraw_run(t, landing, faulty, f"{workdir}/again").count() == 0
    assert t.current()["version"] == version and sorted(map(str, t.read().collect())) == expected
    assert faulty in t.applied_runs()


def test_jobs_share_the_history_that_the_session_names(spark, data_dir, workdir):
    folder, name = str(data_dir / "sf0.001"), f"history_{uuid.uuid4().hex[:8]}"
    runs = sorted(r.run_id for r in spark.read.parquet(f"{folder}/bar_landing.parquet").select("run_id").distinct().collect())
    settings = {"spark.barkeep.history.location": f"{workdir}/shared", "spark.barkeep.history.name": name}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        history_jobs.upsert_history(spark, folder, runs[0])
        last = history_jobs.upsert_history(spark, folder, runs[-1])
        assert HistoryTable.named(spark, name).current()["version"] == 2
        assert closes(spark.table(name)) == closes(last)
    finally:
        for key in settings:
            spark.conf.unset(key)
        spark.sql(f"DROP VIEW IF EXISTS {name}")
