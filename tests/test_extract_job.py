"""The extract job, from requests to the stage. The service and its answers are made up for the tests."""

import json
import threading
import time

import pytest

from barkeep.plans.load import NoSurvivor, fetch_stage
from barkeep.sources.http import fetch_payloads


def body(close):
    return json.dumps({"Monthly Time Series": {"2024-01-31": {"1. open": "1.0", "2. high": "9", "3. low": "1", "4. close": close, "5. volume": "7"}}})


def requests(spark, *symbols):
    return spark.createDataFrame([(s, "monthly") for s in symbols], "symbol string, series string")


def test_one_failing_symbol_does_not_stop_the_others(spark, workdir):
    answers = {"A": (200, body("2.0"), None), "B": (503, "busy", None), "C": (None, None, "Timeout"), "D": (200, "{}", None), "E": (200, body("n/a"), None)}
    stage = fetch_stage(requests(spark, *answers), lambda request: answers[request["symbol"]], 4, workdir)
    assert sorted((r.pk, r.close, r.avg and float(r.avg)) for r in stage.collect()) == [("A2024-01-31", "2.0", 1.5), ("E2024-01-31", "n/a", None)]
    assert spark.read.parquet(f"{workdir}/responses").count() == 5
    dropped = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert {r.symbol: r.reason for r in dropped} == {"B": "http_error", "C": "transport_error", "D": "missing_series"}


def test_nothing_is_staged_if_no_symbol_survives(spark, workdir):
    assert fetch_stage(requests(spark, "A"), lambda request: (200, body("2"), None), 4, workdir).count() == 1
    with pytest.raises(NoSurvivor):
        fetch_stage(requests(spark, "A", "B"), lambda request: (500, None, None), 4, workdir)
    # The stage of the last good run is still there, and the failed answers are on record.
    assert spark.read.parquet(f"{workdir}/stage").count() == 1
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 2


def test_each_task_keeps_to_its_number_of_open_requests(spark):
    def transport(request):
        # Runs in a worker process, where all requests of a task share this counter.
        lock = threading.__dict__.setdefault("open_lock", threading.Lock())
        with lock:
            threading.open_now = getattr(threading, "open_now", 0) + 1
            now = threading.open_now
        time.sleep(0.05)
        with lock:
            threading.open_now -= 1
        return 200, str(now), None

    found = fetch_payloads(requests(spark, *map(str, range(24))), transport, run_id=1, parallelism=1, at_once=3).collect()
    assert len(found) == 24 and max(int(r.body) for r in found) == 3
