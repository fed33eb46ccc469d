"""Laws that hold on any log: conservation, non-negative counts, partitioning independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators import ledger, preferences
from keyflow.plans import batch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_counts_never_negative_and_end_at_current_counts(spark, base):
    changelog = batch.count_changelog(spark, base)
    assert changelog.filter(F.col("count") < 0).count() == 0
    last = changelog.groupBy("colour").agg(F.max_by("count", F.struct("seq", "delta")).alias("count"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, batch.current_counts(spark, base).collect()))


def test_counts_sum_to_live_users(spark, base):
    total = batch.current_counts(spark, base).agg(F.sum("count")).first()[0]
    assert total == batch.current_choice_by_user(spark, base).count()


def test_outcomes_add_up_to_distinct_records(spark, base):
    for audit, log in ((batch.transaction_audit, "transaction_log"), (batch.preference_line_audit, "preference_log")):
        records = spark.read.parquet(f"{base}/{log}.parquet").select("seq").distinct().count()
        assert audit(spark, base).agg(F.sum("records")).first()[0] == records


def test_last_changelog_row_is_the_balance(spark, base):
    changelog = batch.balance_changelog(spark, base)
    last = changelog.groupBy("key").agg(F.max_by(F.struct("count", "amount", "time"), "seq").alias("b"))
    got = sorted((r["key"], *r["b"]) for r in last.collect())
    assert got == sorted(map(tuple, batch.account_balances(spark, base).collect()))


def test_repartitioning_changes_nothing(spark, base):
    log = batch.transactions(spark, base)
    plain = ledger.balances(ledger.accepted(ledger.parsed_records(log)))
    shuffled = ledger.balances(ledger.accepted(ledger.parsed_records(log.repartition(7, "value"))))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, shuffled.collect()))
    prefs = batch.preference_log(spark, base)
    a = preferences.colour_counts(preferences.accepted_choices(prefs.repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, batch.current_counts(spark, base).collect()))
