"""Streaming jobs: micro-batches, replays, a crash between write and commit, restarts.

The logs are made up for the test and fed as files, one per micro-batch.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from keyflow.sources.logs import LOG_SCHEMA
from keyflow.streaming import jobs as S
from keyflow.streaming import stored


def _feed(spark, landing, rows):
    base = datetime.datetime(2026, 3, 1)
    full = [(s, k, v, base + datetime.timedelta(minutes=s)) for s, k, v in rows]
    spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _txn(amount, day):
    return f'{{"name":"n","amount":{amount},"time":"2024-01-{day:02d}T00:00:00Z"}}'


class Boom(RuntimeError):
    pass


def test_balances_survive_a_crash_and_ignore_replays(spark, scratch):
    landing, out, ck, rej, rck = (f"{scratch}/{n}" for n in ("in", "out", "ck", "rej", "rck"))
    _feed(spark, landing, [(0, "a", _txn(10, 2)), (1, "b", _txn(5, 1)), (2, "a", "junk")])
    _feed(spark, landing, [(3, "a", _txn(-4, 1)), (4, "b", _txn(1, 3)), (1, "b", _txn(5, 1))])
    fired = []

    def crash(batch_id):
        if batch_id == 1 and not fired:
            fired.append(batch_id)
            raise Boom("injected after writing batch 1")

    with pytest.raises(Exception):
        S.await_done(S.start_balances(spark, landing, out, ck, max_files=1, on_batch=crash))
    S.await_done(S.start_balances(spark, landing, out, ck, max_files=1))
    _feed(spark, landing, [(2, "a", "junk"), (5, "a", _txn(1, 9))])
    S.await_done(S.start_balances(spark, landing, out, ck, max_files=1))
    S.await_done(S.start_transaction_rejects(spark, landing, rej, rck, max_files=1))
    got = {r["key"]: (r["count"], r["amount"], r["seq"]) for r in S.read_balances(spark, out).collect()}
    assert got == {"a": (3, Decimal("7.00"), 5), "b": (2, Decimal("6.00"), 4)}
    assert [(r["seq"], r["reason"]) for r in S.read_appended(spark, rej).collect()] == [(2, "malformed_json")]


def test_count_changelog_across_batches(spark, scratch):
    landing, deltas, dck, out, ck = (f"{scratch}/{n}" for n in ("in", "d", "dck", "out", "ck"))
    _feed(spark, landing, [(0, None, "ana,red"), (1, None, "bo,blue")])
    _feed(spark, landing, [(2, None, "ana,green"), (3, None, "bo,blue"), (0, None, "ana,red")])
    S.await_done(S.start_preference_deltas(spark, landing, deltas, dck, max_files=1))
    S.await_done(S.start_count_changelog(spark, deltas, out, ck))
    rows = sorted((r["seq"], r["delta"], r["colour"], r["count"]) for r in S.read_count_changelog(spark, out).collect())
    assert rows == [(0, 1, "red", 1), (1, 1, "blue", 1), (2, -1, "red", 0), (2, 1, "green", 1), (3, -1, "blue", 0), (3, 1, "blue", 1)]


def test_choice_table_and_counts(spark, scratch):
    landing = f"{scratch}/in"
    _feed(spark, landing, [(0, "x", "red"), (1, "y", "red")])
    _feed(spark, landing, [(2, "x", None), (3, None, "blue"), (1, "y", "red")])
    S.await_done(S.start_choice_table(spark, landing, f"{scratch}/t", f"{scratch}/tck", max_files=1))
    S.await_done(S.start_choice_counts(spark, landing, f"{scratch}/c", f"{scratch}/cck", max_files=1))
    assert [(r["key"], r["value"]) for r in S.read_choice_table(spark, f"{scratch}/t").collect()] == [("y", "red")]
    assert [(r["value"], r["count"]) for r in S.read_value_counts(spark, f"{scratch}/c").collect()] == [("red", 1)]


def test_count_changelog_over_many_batches_with_folds(spark, scratch, make_log):
    from keyflow.operators import preferences as P

    landing, deltas, dck, out, ck = (f"{scratch}/{n}" for n in ("in", "d", "dck", "out", "ck"))
    users, colours = ["ana", "bo", "cy", "di"], ["red", "blue", "green", "purple"]
    rows = [(i, None, f"{users[i % 4]},{colours[(i * 7) % 4]}") for i in range(40)]
    for start in range(0, 40, 8):
        _feed(spark, landing, rows[start : start + 8])
        S.await_done(S.start_preference_deltas(spark, landing, deltas, dck, max_files=1))
        S.await_done(S.start_count_changelog(spark, deltas, out, ck, fold_every=2))
    got = sorted(tuple(r) for r in S.read_count_changelog(spark, out).collect())
    choices = P.accepted_choices(make_log(rows))
    want = sorted(tuple(r) for r in P.count_changelog(P.choice_deltas(choices, 5), 5).collect())
    assert got == want


def test_a_running_query_keeps_later_records_with_lower_positions(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(spark, landing, [(5, "a", _txn(10, 2))])
    log = S.read_log_stream(spark, landing)
    query = S.start_balances(spark, log, out, ck, trigger={"processingTime": "0 seconds"}, replays=False)
    query.processAllAvailable()
    _feed(spark, landing, [(3, "b", _txn(4, 1)), (4, "a", _txn(1, 1))])
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    got = {r["key"]: (r["count"], r["amount"]) for r in S.read_balances(spark, out).collect()}
    assert got == {"a": (2, Decimal("11.00")), "b": (1, Decimal("4.00"))}


def test_many_unordered_files_lose_nothing(spark, scratch):
    # More files than two batches take by default; the later ones hold the lower positions.
    landing = f"{scratch}/in"
    for start in (200, 100, 0):
        rows = [(start + i, f"k{i % 3}", _txn(1, 1) if i % 10 else "broken") for i in range(50)]
        base = datetime.datetime(2026, 3, 1)
        table = spark.createDataFrame([(*r, base) for r in rows], LOG_SCHEMA)
        table.repartitionByRange(50, "seq").write.mode("append").parquet(landing)
    _feed(spark, landing, [(7, "k1", _txn(1, 1)), (100, "k0", "broken")])
    S.await_done(S.start_balances(spark, landing, f"{scratch}/b", f"{scratch}/bck"))
    S.await_done(S.start_transaction_rejects(spark, landing, f"{scratch}/r", f"{scratch}/rck"))
    assert sum(r["count"] for r in S.read_balances(spark, f"{scratch}/b").collect()) == 135
    assert S.read_appended(spark, f"{scratch}/r").count() == 15


def test_changelog_stops_at_a_record_that_comes_too_late(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(spark, landing, [(5, "a", _txn(10, 2))])
    S.await_done(S.start_balance_changelog(spark, landing, out, ck))
    _feed(spark, landing, [(5, "a", _txn(10, 2)), (3, "b", _txn(1, 1))])
    S.await_done(S.start_balance_changelog(spark, landing, out, ck))
    assert S.read_appended(spark, out).count() == 2
    _feed(spark, landing, [(4, "a", _txn(1, 1))])
    with pytest.raises(Exception, match="arrived after position 5"):
        S.await_done(S.start_balance_changelog(spark, landing, out, ck))


def test_preference_streams_keep_partitions_that_share_offsets(spark, scratch):
    landing = f"{scratch}/in"
    for user in ("ann", "bob"):
        _feed(spark, landing, [(0, None, f"{user},red"), (1, None, user), (2, None, f"{user},blue")])
        S.await_done(S.start_preference_rejects(spark, landing, f"{scratch}/r", f"{scratch}/rck", replays=False))
        S.await_done(S.start_choice_log(spark, landing, f"{scratch}/c", f"{scratch}/cck", replays=False))
    assert sorted((r["seq"], r["value"]) for r in S.read_appended(spark, f"{scratch}/r").collect()) == [(1, "ann"), (1, "bob")]
    choices = sorted((r["key"], r["seq"], r["value"]) for r in S.read_appended(spark, f"{scratch}/c").collect())
    assert choices == [("ann", 0, "red"), ("ann", 2, "blue"), ("bob", 0, "red"), ("bob", 2, "blue")]


def test_strict_counts_stop_at_the_first_unusable_line(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _feed(spark, landing, [(0, None, "ann,red"), (1, None, "bob,blue"), (2, None, "cat,mauve")])
    S.await_done(S.start_strict_counts(spark, landing, out, ck))
    assert {tuple(r) for r in S.read_strict_counts(spark, out).collect()} == {("red", 1, None), ("blue", 1, None)}
    _feed(spark, landing, [(6, None, None), (5, None, "ann"), (4, None, "bob,red"), (7, None, "ann,green"), (0, None, "ann,red")])
    for _ in range(2):
        with pytest.raises(Exception, match="missing_colour at seq 5"):
            S.await_done(S.start_strict_counts(spark, landing, out, ck))
        assert {tuple(r) for r in S.read_strict_counts(spark, out).collect()} == {("red", 2, 5), ("blue", 0, 5)}


def test_counts_ignore_late_records_and_keep_every_batch(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for rows in ([(5, None, "ann,red"), (6, None, "bob,red")], [(3, None, "ann,green"), (5, None, "ann,red")], [(8, None, "bob,blue"), (7, None, "bob,green")]):
        _feed(spark, landing, rows)
        S.await_done(S.start_preference_counts(spark, landing, out, ck, name="colours"))
    assert {tuple(r) for r in S.read_counts(spark, out).collect()} == {("red", 1), ("green", 0), ("blue", 1)}
    earlier = stored.read_groups(spark, f"{ck}/stores", "colours", upto=0)
    assert [tuple(r) for r in earlier.collect()] == [("red", 2)]
