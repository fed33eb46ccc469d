"""State of streams: seen positions, saved starts, named stores and consumer lag. All records are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflow.sources.logs import COMMITS_SCHEMA, LOG_SCHEMA
from keyflow.sources import sinks
from keyflow.streaming import jobs as S
from keyflow.streaming import lag
from keyflow.streaming.seen import RANGE, _pack, _unpack, drop_replays

DAY = datetime.datetime(2026, 3, 1)


def _feed(spark, landing, rows):
    full = [(s, k, v, DAY + datetime.timedelta(minutes=s % 1000)) for s, k, v in rows]
    spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _txn(amount, day=1):
    return f'{{"name":"n","amount":{amount},"time":"2024-01-{day:02d}T00:00:00Z"}}'


def test_seen_positions_take_one_state_row_per_range(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    high = [(i, None, None if i % 7 == 0 else f"v{i}") for i in range(RANGE - 500, RANGE + 500)]
    low = [(i, "k", "w") for i in range(500)]
    for rows in (high, low + high[::3] + low[:5], low + high):
        _feed(spark, landing, rows)
        stream = S.read_log_stream(spark, landing)
        query = drop_replays(stream).writeStream.format("parquet").option("checkpointLocation", ck)
        S.await_done(query.trigger(availableNow=True).start(out))
    got = sorted((r.seq, r.key, r.value, r.ts) for r in S.read_appended(spark, out).collect())
    assert got == sorted((s, k, v, DAY + datetime.timedelta(minutes=s % 1000)) for s, k, v in low + high)
    assert spark.read.format("statestore").load(ck).count() == 2


def test_positions_with_gaps_share_few_state_rows(spark, scratch):
    rows = [(i, "k", "v") for i in range(0, 1_000_000, 1000)]
    _feed(spark, f"{scratch}/in", rows + rows[:9])
    S.await_done(S.start_transaction_rejects(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r.seq for r in S.read_appended(spark, f"{scratch}/out").collect()) == [s for s, _, _ in rows]
    assert spark.read.format("statestore").load(f"{scratch}/ck").count() == 2


def test_records_of_a_range_are_packed_into_one_row():
    rows = pa.record_batch({"seq": [5, RANGE + 1, 6, 5], "value": ["a", "b", None, "a"]})
    packs = list(_pack(iter([rows])))
    assert [p.column("range").to_pylist() for p in packs] == [[0, 1]]
    back = [r for b in _unpack(iter([packs[0].select(["records"])])) for r in b.to_pylist()]
    assert [(r["seq"], r["value"]) for r in back] == [(5, "a"), (6, None), (5, "a"), (RANGE + 1, "b")]


def test_a_stream_starts_from_a_saved_store_once(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    schema = "key string, count long, amount decimal(28,2), time timestamp"
    saved = spark.createDataFrame([("a", 3, Decimal("1.50"), DAY), ("b", 1, Decimal("-2.00"), DAY)], schema)
    _feed(spark, landing, [(4, "a", _txn(100)), (5, "a", _txn(100)), (6, "a", _txn(2)), (7, "c", _txn(5))])
    S.await_done(S.start_balances_from_store(spark, landing, saved, 5, out, ck))
    _feed(spark, landing, [(8, "b", _txn(1)), (6, "a", _txn(2))])
    later = saved.selectExpr("key", "count + 10 as count", "amount", "time")
    S.await_done(S.start_balances_from_store(spark, landing, later, 7, out, ck))
    got = {(r["key"], r["count"], r["amount"]) for r in S.read_balances(spark, out).collect()}
    assert got == {("a", 4, Decimal("3.50")), ("b", 2, Decimal("-1.00")), ("c", 1, Decimal("5.00"))}


def test_saved_balances_as_of_a_batch(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for rows in ([(1, "a", _txn(10, 5))], [(2, "a", _txn(-4, 2)), (3, "b", _txn(1, 3))]):
        _feed(spark, landing, rows)
        S.await_done(S.start_balances(spark, landing, out, ck))
    first, second = datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 3)
    assert [tuple(r) for r in S.read_saved_balances(spark, ck, 0).collect()] == [("a", 1, Decimal("10.00"), first)]
    latest = {tuple(r) for r in S.read_saved_balances(spark, ck).collect()}
    assert latest == {("a", 2, Decimal("6.00"), first), ("b", 1, Decimal("1.00"), second)}


@pytest.mark.parametrize("commits_first", [True, False])
def test_lag_does_not_depend_on_the_order_of_arrival(spark, scratch, commits_first):
    far = 3 * lag.RANGE
    records = [(5, None, "x"), (9, None, "x"), (far + 1, None, "x"), (far + 2, "k", None), (9, None, "x")]
    commits = [
        ("app", "log", 5, DAY, 2), ("app", "log", far + 1, DAY + datetime.timedelta(days=1), 1),
        ("done", "log", far + 2, DAY, 1), ("gap", "log", lag.RANGE + 7, DAY, 1), ("app", "other", 0, DAY, 1),
    ]
    steps = [("commits", commits), ("log", records[:3]), ("log", records[3:])]
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{scratch}/log")
    spark.createDataFrame([], COMMITS_SCHEMA).write.parquet(f"{scratch}/commits")
    for name, rows in steps if commits_first else steps[::-1]:
        if name == "log":
            _feed(spark, f"{scratch}/log", rows)
        else:
            spark.createDataFrame(rows, COMMITS_SCHEMA).write.mode("append").parquet(f"{scratch}/commits")
        stream = spark.readStream.schema(COMMITS_SCHEMA).parquet(f"{scratch}/commits")
        logs = {"log": S.read_log_stream(spark, f"{scratch}/log")}
        S.await_done(lag.start_consumer_lag(logs, stream, f"{scratch}/out", f"{scratch}/ck", S.CATCH_UP))
    at = {s: DAY + datetime.timedelta(minutes=s % 1000) for s, _, _ in records}
    assert {tuple(r) for r in lag.read_lag(spark, f"{scratch}/out").collect()} == {
        ("app", "log", 3, min(at[9], at[far + 1], at[far + 2])), ("done", "log", 0, None),
        ("gap", "log", 2, min(at[far + 1], at[far + 2])), ("app", "other", 0, None),
    }


def test_resent_payments_count_once(spark, scratch):
    from keyflow.streaming import payments

    parts = [
        [(1, "a", _txn(10), 7), (2, "a", _txn(10), 7), (3, "b", _txn(5), None), (4, "b", "broken", 8), (5, "a", _txn(10), 9)],
        [(6, "b", _txn(11), 7), (7, "a", _txn(10), 7), (8, "b", _txn(1), 8), (9, "b", _txn(5), None), (1, "a", _txn(10), 7), (2, "a", _txn(10), 7)],
    ]
    for rows in parts:
        full = [(s, k, v, DAY, t) for s, k, v, t in rows]
        spark.createDataFrame(full, payments.PAYMENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        log = spark.readStream.schema(payments.PAYMENT_LOG_SCHEMA).parquet(f"{scratch}/in")
        S.await_done(payments.start_settlement(log, f"{scratch}/out", f"{scratch}/ck", S.CATCH_UP))
    got = {(r["key"], r["count"], r["amount"], r["resends"]) for r in payments.read_accounts(spark, f"{scratch}/out").collect()}
    assert got == {("a", 2, Decimal("20.00"), 3), ("b", 3, Decimal("11.00"), 0)}
    assert [(r["seq"], r["payment_seq"]) for r in payments.read_contradictions(spark, f"{scratch}/out").collect()] == [(6, 1)]


def _in_parts(spark, scratch, start, parts):
    """Feed the parts one after another to a query, which must keep no state entry for each record."""
    for rows in parts:
        _feed(spark, f"{scratch}/in", rows)
        query = start(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        S.await_done(query)
        assert not query.lastProgress["stateOperators"]


TRANSACTIONS = [
    [(1, "a", _txn(0.1, 5)), (2, "b", _txn(7, 2)), (3, "a", _txn(0.2, 3))],
    [(4, "a", _txn(16777216, 4)), (5, "a", _txn(1, 9)), (3, "a", _txn(0.2, 3)), (5, "a", _txn(1, 9))],
    [(1, "a", _txn(0.1, 5)), (6, "c", _txn(-3, 1))],
]


def test_float_fold_goes_on_from_stored_totals(spark, scratch):
    _in_parts(spark, scratch, S.start_float_fold, TRANSACTIONS)
    total = np.float32(0)
    for amount in (0.1, 0.2, 16777216, 1):
        total = total + np.float32(amount)
    day = lambda n: datetime.datetime(2024, 1, n)
    got = {tuple(r) for r in S.read_float_balances(spark, f"{scratch}/out").collect()}
    assert got == {("a", 5, 4, float(total), day(9)), ("b", 2, 1, 7.0, day(2)), ("c", 6, 1, -3.0, day(1))}


def test_balance_changelog_goes_on_from_stored_balances(spark, scratch):
    _in_parts(spark, scratch, S.start_balance_changelog, TRANSACTIONS)
    rows = S.read_appended(spark, f"{scratch}/out").select("seq", "key", "count", "amount", F.dayofmonth("time")).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "a", 1, Decimal("0.10"), 5), (2, "b", 1, Decimal("7.00"), 2), (3, "a", 2, Decimal("0.30"), 5),
        (4, "a", 3, Decimal("16777216.30"), 5), (5, "a", 4, Decimal("16777217.30"), 9), (6, "c", 1, Decimal("-3.00"), 1),
    ]


CHOICES = [
    [(1, "a", "red"), (2, "b", None), (3, "a", None), (4, "a", "red")],
    [(5, "a", None), (6, "b", "blue"), (4, "a", "red")],
    [(7, "a", "green"), (8, "b", "blue"), (1, "a", "red")],
]
STEPS = [
    (1, "a", "red", 1), (3, "a", "red", -1), (4, "a", "red", 1), (5, "a", "red", -1), (6, "b", "blue", 1),
    (7, "a", "green", 1), (8, "b", "blue", -1), (8, "b", "blue", 1),
]


def test_choice_deltas_go_on_from_stored_values(spark, scratch):
    _in_parts(spark, scratch, S.start_choice_deltas, CHOICES)
    assert sorted(tuple(r) for r in S.read_appended(spark, f"{scratch}/out").select("seq", "key", "group", "delta").collect()) == STEPS


def test_second_stage_regroups_the_choice_log(spark, scratch):
    spark.createDataFrame([r for part in CHOICES for r in part], S.CHOICE_LOG_SCHEMA).write.parquet(f"{scratch}/choices")
    query = S.start_choice_log_deltas(spark, f"{scratch}/choices", f"{scratch}/out", f"{scratch}/ck")
    S.await_done(query)
    assert not query.lastProgress["stateOperators"]
    assert sorted(tuple(r) for r in S.read_appended(spark, f"{scratch}/out").select("seq", "key", "group", "delta").collect()) == STEPS


def test_count_changelog_takes_a_batch_once_although_it_is_written_again(spark, scratch):
    _in_parts(spark, scratch, S.start_choice_deltas, CHOICES[:1])
    for _ in range(2):
        S.await_done(S.start_count_changelog(spark, f"{scratch}/out", f"{scratch}/counts", f"{scratch}/cck"))
        rows = S.read_appended(spark, f"{scratch}/out").drop("batch_id")
        sinks.append_batch(rows.localCheckpoint(), f"{scratch}/out", 0)
    got = sorted(tuple(r) for r in S.read_count_changelog(spark, f"{scratch}/counts").collect())
    assert got == [(1, 1, "red", 1), (3, -1, "red", 0), (4, 1, "red", 1)]
