"""Ordered folds and account controls against plain loops. All records are made up."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from keyflow.operators import controls, folds, ledger, preferences


def transactions(make_log, seed=1, n=400):
    rng = random.Random(seed)
    rows = [
        (i, rng.choice(["busy", "busy", "busy", "a", "b", ""]),
         f'{{"amount": {rng.randrange(-3000, 2500) / 100}, "time": "2026-03-{rng.randrange(1, 29):02d}T00:00:00Z"}}')
        for i in range(n)
    ]
    return ledger.accepted(ledger.parsed_records(make_log(rows), ledger.BALANCE_COLUMNS))


@pytest.mark.parametrize("cuts", [[], [50, 51, 300, 399]])
def test_withdrawals_without_cover_are_refused(make_log, scratch, cuts):
    txns = transactions(make_log)
    want, refused = {}, set()
    for r in sorted(txns.collect(), key=lambda r: r["seq"]):
        booked, denied, balance, denied_amount, time = want.get(r["key"], (0, 0, Decimal(0), Decimal(0), None))
        if r["amount"] < 0 and balance + r["amount"] < 0:
            refused.add((r["seq"], r["key"], r["amount"], balance))
            want[r["key"]] = (booked, denied + 1, balance, denied_amount + r["amount"], time)
        else:
            latest = max(time or r["instant"], r["instant"])
            want[r["key"]] = (booked + 1, denied, balance + r["amount"], denied_amount, latest)
    kept, denied = controls.no_overdraft_ledger(txns, scratch, cuts)
    assert {r["key"]: tuple(r)[1:] for r in kept.collect()} == want
    assert {tuple(r) for r in denied.collect()} == refused and refused


def test_the_balance_rule_runs_through_the_fold(make_log, scratch):
    txns = transactions(make_log, 2)
    state = T.StructType().add("count", T.LongType()).add("amount", T.DecimalType(28, 2)).add("time", T.TimestampType())

    def add(state, record):
        count, amount, time = state
        return (count + 1, amount + record[1], max(time or record[2], record[2])), None

    rule = folds.Rule(state, (0, Decimal(0), None), add, T.StructType().add("none", T.LongType()))
    got, _ = folds.fold_by_key(txns.select("key", "seq", "amount", "instant"), rule, scratch, [100, 200])
    columns = ["key", "count", "amount"]
    assert set(map(tuple, got.select(*columns).collect())) == set(map(tuple, ledger.balances(txns).select(*columns).collect()))


def test_segments_have_the_size_asked_for(make_log):
    txns = transactions(make_log)
    assert folds.segment_cuts(txns, 1000) == []
    cuts = folds.segment_cuts(txns, 100)
    assert len(cuts) == 3 and all(abs(c - want) < 20 for c, want in zip(cuts, (100, 200, 300)))


def test_equal_sizes_are_never_unusual(make_log):
    def rows(last):
        return [(i, "k", f'{{"amount": {0.1 if i % 2 else -0.1}, "time": "2026-03-01T00:00:00Z"}}') for i in range(40)] + [
            (40, "k", f'{{"amount": {last}, "time": "2026-03-01T00:00:00Z"}}')
        ]

    for last, found in (("0.1", 0), ("-0.11", 1), ("0.09", 0)):
        txns = ledger.accepted(ledger.parsed_records(make_log(rows(last)), ledger.BALANCE_COLUMNS))
        assert controls.unusual_transactions(txns, 7).count() == found


def test_lines_of_deleted_users_go(make_log):
    choices = make_log([(1, "ann", "red"), (2, "ann", None), (3, "bob", None), (4, "bob", "red"), (5, None, None), (6, "a b", None)])
    lines = [(1, "x", "ann,red"), (1, "x", "ann,red"), (2, None, "ann"), (3, None, None), (4, None, "Ann,red"), (5, None, "bob,red"), (6, None, "a b,,")]
    assert sorted(r["seq"] for r in preferences.without_deleted_users(make_log(lines), choices).collect()) == [3, 4, 5]
