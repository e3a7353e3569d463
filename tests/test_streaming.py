"""Streaming jobs: restarts, several micro-batches and late files."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from barkeep.jobs import history_jobs
from barkeep.plans.history_table import HistoryTable
from barkeep.streaming import landing
from tests.compare import diff


def land_runs(src, dest, runs, suffix=""):
    """Write the given runs of a landing table as one file per run."""
    table = pq.read_table(f"{src}/bar_landing.parquet")
    for r in runs:
        part = table.filter(pc.equal(table["run_id"], r))
        pq.write_table(part, f"{dest}/run-{r}{suffix}.parquet")


@pytest.fixture()
def sf(data_dir):
    return str(data_dir / "sf0.01")


def run_ids(folder):
    t = pq.read_table(f"{folder}/bar_landing.parquet", columns=["run_id"])
    return sorted(set(t["run_id"].to_pylist()))


def test_replay_resumes_and_applies_late_files(spark, sf, tmp_path, workdir):
    runs = run_ids(sf)
    half = len(runs) // 2
    landed = tmp_path / "landing"
    landed.mkdir()
    # Later runs first, so the early runs arrive late.
    land_runs(sf, landed, runs[half:])
    target = HistoryTable(spark, f"{workdir}/history", schema=landing.REPLAY_SCHEMA)
    target.adopt(f"{sf}/bar_history.parquet")
    landing.replay_landing(spark, str(landed), target, workdir, max_files=3)
    commits_before = len(target.commits())
    land_runs(sf, landed, runs[:half])
    out = landing.replay_landing(spark, str(landed), target, workdir, max_files=3)
    assert len(target.commits()) > commits_before
    expected = history_jobs.history_as_of_run(spark, sf)
    assert sorted(map(str, out.collect())) == sorted(map(str, expected.collect()))
    n = len(target.commits())
    landing.replay_landing(spark, str(landed), target, workdir)
    assert len(target.commits()) == n


def test_second_stream_is_applied_and_a_replayed_batch_is_not(spark, sf, tmp_path, workdir):
    runs = run_ids(sf)
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir(), second.mkdir()
    land_runs(sf, first, runs[:-1])
    land_runs(sf, second, runs[-1:])
    target = HistoryTable(spark, f"{workdir}/history", schema=landing.REPLAY_SCHEMA)
    target.adopt(f"{sf}/bar_history.parquet")
    landing.replay_landing(spark, str(first), target, f"{workdir}/a")
    # A new checkpoint starts at batch 0 again.
    out = landing.replay_landing(spark, str(second), target, f"{workdir}/b")
    expected = history_jobs.history_as_of_run(spark, sf)
    assert sorted(map(str, out.collect())) == sorted(map(str, expected.collect()))
    commits = len(target.commits())
    # As after a crash: the same checkpoint, but the batch is not marked as done.
    root = workdir.removeprefix("file:")
    shutil.copytree(f"{root}/b", f"{root}/crashed", ignore=shutil.ignore_patterns("commits"))
    landing.replay_landing(spark, str(second), target, f"{workdir}/crashed")
    assert len(target.commits()) == commits


def test_dedup_restart_emits_each_row_once(spark, sf, tmp_path, workdir):
    runs = run_ids(sf)
    landed = tmp_path / "landing"
    landed.mkdir()
    land_runs(sf, landed, runs[:3])
    landing.dedup_landing(spark, str(landed), workdir)
    land_runs(sf, landed, runs[1:], suffix="-again")  # runs 1 and 2 land twice
    out = landing.dedup_landing(spark, str(landed), workdir)
    assert out.count() == out.distinct().count()
    assert out.count() == spark.read.parquet(f"{sf}/bar_landing.parquet").distinct().count()
