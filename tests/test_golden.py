"""Small hand-written cases for the loader's rules (all values made up)."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from barkeep.operators import bars, payloads, quality, upsert
from barkeep.schemas import HISTORY_SCHEMA, PAYLOAD_SCHEMA

GOOD = {
    "Meta Data": {"symbol": "AAA"},
    "Monthly Time Series": {
        "2024-02-29": {"1. open": "110.0000", "2. high": "115.0000", "3. low": "105.0000", "4. close": "108.5000", "5. volume": "900"},
        "2024-01-31": {"1. open": "100.0000", "2. high": "112.0000", "3. low": "99.0000", "4. close": "110.0000", "5. volume": "1200"},
    },
}
T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def payload_rows(spark, rows):
    full = [(i, 1, sym, series, T0, status, body, err) for i, (sym, series, status, body, err) in enumerate(rows)]
    return spark.createDataFrame(full, PAYLOAD_SCHEMA)


def test_screen_reasons(spark):
    rows = [
        ("AAA", "monthly", 200, json.dumps(GOOD), None),
        ("BBB", "monthly", None, None, "ConnectTimeout"),
        ("CCC", "monthly", 500, "oops", None),
        ("DDD", "monthly", 200, "<html>", None),
        ("EEE", "monthly", 200, '{"Note": "limit"}', None),
        ("FFF", "monthly", 200, '{"Monthly Time Series": {}}', None),
        ("GGG", "monthly", 200, '{"Monthly Time Series": {"2024-01-31": {"1. open": "1"}', None),  # truncated
        ("HHH", "monthly", 200, '{"Monthly Time Series": "text"}', None),
        ("III", "weekly", 200, json.dumps(GOOD), None),  # monthly member only
        ("JJJ", "monthly", 200, "[1, 2]", None),
        ("KKK", "monthly", 200, "", None),
    ]
    got = {r["symbol"]: r["reason"] for r in payloads.screen_payloads(payload_rows(spark, rows)).collect()}
    assert got == {
        "AAA": None,
        "BBB": "transport_error",
        "CCC": "http_error",
        "DDD": "malformed_json",
        "EEE": "missing_series",
        "FFF": "empty_series",
        "GGG": "malformed_json",
        "HHH": "missing_series",
        "III": "missing_series",
        "JJJ": "malformed_json",
        "KKK": "malformed_json",
    }


def test_explode_by_name_last_label_wins(spark):
    dup = (
        '{"Monthly Time Series": {"2024-01-31": {"1. open": "1", "4. close": "2"},'
        ' "2024-02-29": {"5. volume": "7", "4. close": "6", "3. low": "5", "2. high": "4", "1. open": "3", "6. note": "x"},'
        ' "2024-01-31": {"1. open": "9", "4. close": "10"}}}'
    )
    rows = [("AAA", "monthly", 200, dup, None), ("BBB", "monthly", 200, json.dumps(GOOD), None)]
    screened = payloads.screen_payloads(payload_rows(spark, rows))
    out = {(r["symbol"], r["week_from"]): r for r in payloads.explode_series(screened).collect()}
    assert len(out) == 4
    jan = out[("AAA", "2024-01-31")]
    assert (jan["open"], jan["close"], jan["high"]) == ("9", "10", None)
    feb = out[("AAA", "2024-02-29")]
    assert (feb["open"], feb["high"], feb["low"], feb["close"], feb["volume"]) == ("3", "4", "5", "6", "7")
    parsed = payloads.parse_series(payload_rows(spark, rows)).where(F.col("symbol") == "AAA").first()
    assert parsed["n_entries"] == 2
    assert parsed["entries"]["2024-02-29"]["6. note"] == "x"


def test_midpoint_rounding(spark):
    cases = [
        ("100.0000", "110.0000", Decimal("105.0000")),
        ("100.0001", "100.0002", Decimal("100.0002")),
        ("-10.0000", "-10.0001", Decimal("-10.0001")),
        ("219.4871", "775.4878", Decimal("497.4874")),
        ("274.3560", "995.0893", Decimal("634.7226")),
        ("1e2", "0", Decimal("50.0000")),
        (" 12.5 ", "7.5", Decimal("10.0000")),
        ("n/a", "1", None),
        ("", "1", None),
        ("NaN", "1", None),
        ("Infinity", "1", None),
        ("-", "1", None),
        ("None", "1", None),
        ("1d", "1", None),
        ("1,000", "1", None),
        (None, "1", None),
        ("1e14", "1e14", None),
        ("1e400", "1", None),
    ]
    df = spark.createDataFrame([(o, c) for o, c, _ in cases], "open string, close string")
    got = [r["avg"] for r in bars.add_midpoint(df).collect()]
    assert got == [e for _, _, e in cases]


def test_key_and_constraints(spark):
    rows = [
        ("2024-01-31", "AAA", "1", "2", "1", "2", "10"),
        ("2024-01-31", None, "1", "2", "1", "2", "10"),
        ("2024-02-29", "AAA", "1", "x" * 256, "1", "2", "10"),
        ("2024-03-29", "AAA", "1", "x" * 257, "1", "2", "10"),
        ("2024-04-30", "AAA", "1", "n/a", "1", "2", "10"),
    ]
    raw = spark.createDataFrame(rows, "week_from string, symbol string, open string, high string, low string, close string, volume string")
    stage = bars.derive_stage(raw)
    assert [r["pk"] for r in stage.collect()] == ["AAA2024-01-31", None, "AAA2024-02-29", "AAA2024-03-29", "AAA2024-04-30"]
    conformed = bars.conform_to_target(stage).withColumn("run_id", F.lit(1))
    checks = {(r["column_name"], r["rule"]): r["violations"] for r in bars.check_constraints(conformed).collect()}
    assert checks[("symbol", "not_null")] == 1
    assert checks[("high", "max_length_256")] == 1
    assert sum(checks.values()) == 2
    assert conformed.agg(bars.violation_count()).first()[0] == 2


def test_upsert_delete_then_insert(spark):
    target = [("k1", "old"), ("k2", "old"), ("k2", "old"), (None, "old")]
    stage = [("k2", "new"), ("k3", "new"), ("k3", "new"), (None, "new")]

    def frame(rows):
        data = [("2024-01-31", 1.0, "1", "1", 1.0, m, "S", 1.0, pk) for pk, m in rows]
        return spark.createDataFrame(data, HISTORY_SCHEMA)

    out = upsert.upsert(frame(target), frame(stage))
    got = sorted((r["pk"] or "", r["volume"]) for r in out.collect())
    assert got == sorted([("k1", "old"), ("", "old"), ("k2", "new"), ("k3", "new"), ("k3", "new"), ("", "new")])
    # Keys never match NULL, so reapplying a stage is idempotent for its
    # non-NULL keys; the load plans skip an already applied run instead.
    keyed = frame([r for r in stage if r[0] is not None])
    once = upsert.upsert(frame(target), keyed)
    twice = upsert.upsert(once, keyed)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
    counts = upsert.upsert_change_counts(frame(target), frame(stage)).first().asDict()
    assert counts == {"deleted": 2, "kept": 2, "inserted": 4, "matched_keys": 1, "new_keys": 1, "rows_after": 6}


def test_audit_and_status(spark):
    cases = [
        (["a", "b"], (2, 2, 0, 1, "ok")),
        (["a", "a", "b"], (3, 2, 0, 1, "duplicates")),
        (["a", "a", "b", "b"], (4, 2, 0, 2, "duplicates")),
        (["a", None, None], (1, 1, 2, 1, "ok")),
        ([], (0, 0, 0, None, "error")),
    ]
    for keys, (n_keys, n_distinct, n_null, unq, status) in cases:
        df = spark.createDataFrame([(k,) for k in keys], "pk string")
        a = quality.audit_uniqueness(df)
        row = a.first()
        assert (row["n_keys"], row["n_distinct"], row["n_null"], row["unq"]) == (n_keys, n_distinct, n_null, unq)
        assert quality.run_status(a).first()["status"] == status


def test_status_without_audit_row_is_error(spark):
    empty = spark.createDataFrame([], "unq bigint, n_duplicates bigint")
    assert quality.run_status(empty).first()["status"] == "error"


def test_rename_ignores_absent_names(spark):
    df = spark.createDataFrame([(1, "a")], "`1. open` int, other string")
    out = payloads.normalize_columns(df)
    assert out.columns == ["open", "other"]


def test_empty_series_with_blanks(spark):
    rows = [
        ("AAA", "monthly", 200, '{"Monthly Time Series": {   }, "Meta Data": {}}', None),
        ("BBB", "weekly", 200, '{"Weekly Time Series" : { "2024-01-05" : { } } }', None),
    ]
    got = {r["symbol"]: r["reason"] for r in payloads.screen_payloads(payload_rows(spark, rows)).collect()}
    assert got == {"AAA": "empty_series", "BBB": None}
