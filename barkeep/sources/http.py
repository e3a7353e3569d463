"""Fetching price series from the external service on the executors.

Requests are rows of a DataFrame; ``mapInPandas`` runs them in tasks, so the
work spreads over the cluster and no response passes through the driver.
A caller respects the service's rate limit by two numbers: how many tasks the
requests are dealt to, and how many of them each task has open at once; their
product is the most that the service ever sees. A transport is any callable taking
the request row (a dict) and returning ``(status, body, error)``; the default
one does an HTTP GET with a timeout. A failure becomes a row with ``error``
set, never an exception, and the service key never appears in the output.

Task retries repeat requests, so callers persist the result once (write it)
before parsing.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.schemas import PAYLOAD_SCHEMA

Transport = Callable[[dict], tuple]

# Service function name per requested series.
SERIES_FUNCTIONS = {"monthly": "TIME_SERIES_MONTHLY", "weekly": "TIME_SERIES_WEEKLY"}


def http_transport(base_url: str, api_key: str | None = None, timeout: float = 30.0) -> Transport:
    """GET ``base_url`` with function, symbol and key as query parameters."""

    def fetch(request: dict) -> tuple:
        params = {
            "function": SERIES_FUNCTIONS.get(str(request.get("series")).lower(), "TIME_SERIES_MONTHLY"),
            "symbol": request["symbol"],
        }
        if api_key:
            params["apikey"] = api_key
        url = f"{base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, None
        except Exception as exc:
            return None, None, type(exc).__name__

    return fetch


def fetch_payloads(requests: DataFrame, transport: Transport, run_id: int, parallelism: int | None = None, at_once: int = 4) -> DataFrame:
    """One response row per request row (``symbol``, ``series``, extras).

    Requests are dealt evenly to ``parallelism`` tasks (default: one per core of
    the cluster), and each task has up to ``at_once`` of them open, as most of
    the time is spent waiting for the service. ``request_id`` is a hash of run,
    symbol and series, so a retried task produces the same ids.
    """
    cols = requests.columns
    requests = requests.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)

    def answer(request: dict) -> dict:
        started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        status, body, error = transport(request)
        return {"symbol": request["symbol"], "series": request["series"], "requested_at": started, "status": status, "body": body, "error": error}

    def run_batches(batches):
        import pandas as pd

        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                out = list(pool.map(answer, pdf.to_dict("records")))
                yield pd.DataFrame(out, columns=["symbol", "series", "requested_at", "status", "body", "error"]).astype({"status": "Int32"})

    schema = "symbol string, series string, requested_at timestamp_ntz, status int, body string, error string"
    fetched = requests.select(*cols).mapInPandas(run_batches, schema)
    return fetched.select(
        F.xxhash64(F.lit(run_id), "symbol", "series").alias("request_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "symbol",
        "series",
        "requested_at",
        "status",
        "body",
        "error",
    ).select(*PAYLOAD_SCHEMA.fieldNames())


def fetch_and_land(
    requests: DataFrame, transport: Transport, run_id: int, location: str, parallelism: int | None = None, at_once: int = 4
) -> DataFrame:
    """Fetch once and land the responses at ``location`` (one folder per run).

    The returned frame reads the landed files, so later actions and recomputed
    tasks never call the service again.
    """
    target = f"{location.rstrip('/')}/run_id={run_id}"
    fetch_payloads(requests, transport, run_id, parallelism, at_once).write.mode("overwrite").parquet(target)
    return requests.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(target)
