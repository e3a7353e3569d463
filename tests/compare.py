"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

PROJECT_TABLES = ("watchlist", "api_payloads", "bar_landing", "bar_history")


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        if not Path(f"{folder}/{t}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def diff(spark_df, folder: str, sql: str, digits: int = 9):
    """Return (column names match, rows only in Spark, rows only in DuckDB)."""
    cols, drows = duck_rows(folder, sql)
    srows = spark_df.collect()
    s = Counter(tuple(norm(x, digits) for x in r) for r in srows)
    d = Counter(tuple(norm(x, digits) for x in r) for r in drows)
    return cols == spark_df.columns, s - d, d - s
