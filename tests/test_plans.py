"""Physical plans: pruning, pushdown, no Python, shuffle-free bucketed joins."""


from barkeep.jobs import analytics_jobs, history_jobs
from barkeep.operators.quality import audit_uniqueness
from barkeep.operators.upsert import delete_matching
from barkeep.plans.history_table import HistoryTable
from barkeep.plans.load import landing_stage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_reads_only_the_key(spark, data_dir):
    df = audit_uniqueness(spark.read.parquet(str(data_dir / "sf0.001" / "bar_history.parquet")))
    p = plan(df)
    assert "ReadSchema: struct<pk:string>" in p


def test_stage_filter_reaches_the_scan(spark, data_dir):
    landing = spark.read.parquet(str(data_dir / "sf0.001" / "bar_landing.parquet"))
    p = plan(landing_stage(landing, 20240720000))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,20240720000)]" in p


def test_bucketed_anti_join_has_no_shuffle(spark, data_dir, workdir):
    folder = str(data_dir / "sf0.01")
    hist = HistoryTable(spark, f"{workdir}/history", buckets=8)
    hist.commit(spark.read.parquet(f"{folder}/bar_history.parquet"))
    stage = HistoryTable(spark, f"{workdir}/stage", buckets=8)
    stage.commit(history_jobs._stage(spark, folder))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = delete_matching(hist.read(), stage.read())
        p = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in p or "ShuffledHashJoin" in p
        assert "Exchange hashpartitioning" not in p
        assert out.count() == history_jobs.delete_staged_keys(spark, folder).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_top_movers_limits_before_shuffle(spark, data_dir):
    p = plan(analytics_jobs.top_movers_by_month(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in p


def test_restatement_chain_shuffles_once(spark, data_dir):
    from barkeep.operators.landing import bar_revisions, bar_versions_scd

    landing = spark.read.parquet(str(data_dir / "sf0.001" / "bar_landing.parquet"))
    for df in (bar_revisions(landing), bar_versions_scd(landing)):
        assert plan(df).count("Exchange hashpartitioning") == 1


def test_snapshot_diff_shuffles_at_most_six_times(spark, data_dir):
    from barkeep.operators.landing import landing_snapshot_diff

    landing = spark.read.parquet(str(data_dir / "sf0.001" / "bar_landing.parquet"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(landing_snapshot_diff(landing)).count("Exchange hashpartitioning") <= 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_open_month_bars_shuffles_once(spark, data_dir):
    from barkeep.operators.landing import open_month_bars

    landing = spark.read.parquet(str(data_dir / "sf0.001" / "bar_landing.parquet"))
    assert plan(open_month_bars(landing)).count("Exchange hashpartitioning") == 1
