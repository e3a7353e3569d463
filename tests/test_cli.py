"""The command-line runner finds every job by name."""

from barkeep.__main__ import find_job, job_names, main


def test_runner_lists_jobs():
    names = job_names()
    assert "daily_history_load" in names and "symbol_volatility" in names
    assert len(names) == len(set(names)) >= 60
    assert all(callable(find_job(n)) for n in names)


def test_runner_writes_a_result(spark, data_dir, tmp_path):
    out = tmp_path / "audit"
    assert main(["audit_key_uniqueness", str(data_dir / "sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 1
