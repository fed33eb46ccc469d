"""Plan shapes that matter at scale."""

from __future__ import annotations

from keyflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_pipelines_stay_in_the_jvm(spark, data_root):
    base = f"{data_root}/sf0.001"
    for fn in (batch.account_balances, batch.current_counts, batch.count_changelog, batch.balance_changelog):
        plan = _plan(fn(spark, base))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def _window_inputs(plan):
    """The exchange each window reads from (the first exchange below it)."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1 :] if "Exchange" in x), "")
            yield below


def test_no_single_partition_windows(spark, data_root):
    base = f"{data_root}/sf0.001"
    for fn in (batch.count_changelog, batch.balance_changelog, batch.regroup_deltas, batch.late_transactions):
        inputs = list(_window_inputs(_plan(fn(spark, base))))
        assert inputs and not any("SinglePartition" in x for x in inputs)


def test_commit_position_reaches_the_scan(spark, data_root):
    plan = _plan(batch.log_scan(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(seq), GreaterThan(seq," in plan


def test_counts_read_the_log_once_and_aggregate_before_the_shuffle(spark, data_root):
    for fn in (batch.current_counts, batch.choice_topic_counts):
        plan = _plan(fn(spark, f"{data_root}/sf0.001"))
        assert "partial_max(seq" in plan and plan.count("FileScan") == 1


def test_lag_reads_logs_from_the_lowest_commit_on(spark, data_root):
    scans = [x for x in _plan(batch.consumer_lag(spark, f"{data_root}/sf0.001")).split("\n") if "FileScan" in x and "ts#" in x]
    logs = [x for x in scans if "committed" not in x]
    assert logs and all("seq" in x and "subquery" in x for x in logs)
