"""Publishing jobs over small made-up logs: every side table they promise."""

from __future__ import annotations

import json
from decimal import Decimal

from keyflow.plans import jobs
from keyflow.sources import sinks

from .test_preferences import LINES
from .test_transactions import TXNS


def _write(make_log, rows, path):
    make_log(rows).write.parquet(path)
    return path


def test_balance_job_publishes_every_table(spark, make_log, scratch):
    log = _write(make_log, TXNS, f"{scratch}/transaction_log.parquet")
    out = f"{scratch}/job"
    result = {r["key"]: (r["count"], r["amount"]) for r in jobs.run_balance_job(spark, log, out).collect()}
    assert result == {"a": (3, Decimal("82.75")), "b": (4, Decimal("-80.00")), "c": (2, Decimal("124.46"))}
    reasons = {r["seq"]: r["reason"] for r in jobs.read_rejects(spark, out).collect()}
    assert len(reasons) == 11 and reasons[11] == "null_value" and reasons[9] == "unknown_field"
    published = {r["key"]: json.loads(r["value"]) for r in jobs.read_published(spark, out).collect()}
    assert published["b"] == {"count": 4, "amount": -80.0, "time": "2024-01-03T09:00:00Z"}
    assert spark.read.parquet(f"{out}/changelog").count() == 9


def test_preference_job_publishes_every_table(spark, make_log, scratch):
    log = _write(make_log, LINES, f"{scratch}/preference_log.parquet")
    out = f"{scratch}/job"
    counts = {r["colour"]: r["count"] for r in jobs.run_preference_count_job(spark, log, out).collect()}
    assert counts == {"blue": 1, "green": 3, "red": 0}
    assert jobs.read_rejects(spark, out).count() == 5
    assert sinks.read_batches(spark, f"{out}/choices", jobs.KEYED_SCHEMA).count() == 7
    assert spark.read.parquet(f"{out}/count_changelog").count() == 10


def test_log_sink_rerun_leaves_each_seq_once(spark, make_log, scratch):
    log = _write(make_log, LINES, f"{scratch}/preference_log.parquet")
    out = f"{scratch}/choices"
    jobs.run_log_sink(spark, log, out)
    again = jobs.run_log_sink(spark, log, out)
    assert again.count() == 7 and again.select("seq").distinct().count() == 7
