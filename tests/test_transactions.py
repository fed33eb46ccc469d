"""Transaction payloads: validation, balances, history and the float fold.

Every payload below is made up for the test.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from keyflow.functions.payloads import parsed_transactions
from keyflow.functions.times import instant_from_text, iso_utc_text
from keyflow.functions.wire import balance_json, big_endian_long
from keyflow.operators import ledger as L

TXNS = [
    (0, "a", '{"name":"Ana","amount":100.50,"time":"2024-01-01T10:00:00Z"}'),
    (1, "b", '{"name":"Bo","amount":20,"time":"2024-01-01T10:00:00.5-06:00"}'),
    (2, "a", '{"name":"Ana","amount":-30.25,"time":"2024-01-01T09:00Z"}'),
    (3, "a", '{"name":"Bo","amount":"12.5","time":"2024-01-02T10:00:00.123456789Z"}'),
    (4, "b", '{"name":"Bo","time":"2024-01-03T10:00:00+01:00[Europe/Paris]"}'),
    (5, "b", '{"name":"Bo","amount":-50,"time":"2024-01-01T00:00:00Z"}'),
    (6, "b", '{"name":"Bo","amount":-50,"time":"2024-01-01T00:00:00Z"}'),
    (7, None, '{"name":"Ana","amount":1,"time":"2024-01-01T00:00:00Z"}'),
    (8, "a", "junk"),
    (9, "a", '{"name":"Ana","amount":1,"time":"2024-01-01T00:00:00Z","x":1}'),
    (10, "a", '{"name":"Ana","amount":1,"time":"2024-01-01T00:00:00"}'),
    (11, "a", None),
    (12, "c", '{"amount":1.005,"time":"2024-01-01T00:00:00Z"}{"amount":9}'),
    (13, "c", "{'amount':1,'time':'2024-01-01T00:00:00Z'}"),
    (14, "c", '{"amount":1,"time":"2024-01-01T00:00:00Z",}'),
    (15, "c", '[{"amount":1,"time":"2024-01-01T00:00:00Z"}]'),
    (16, "c", ""),
    (17, "c", '{"amount":"abc","time":"2024-01-01T00:00:00Z"}'),
    (18, "c", '{"amount":null,"time":"2024-02-30T00:00:00Z"}'),
    (19, "c", '{\n  "time": "2024-01-05T00:00:00.000+05:30",\n  "amount": 1.2345E+02\n}'),
    (3, "a", '{"name":"Bo","amount":"12.5","time":"2024-01-02T10:00:00.123456789Z"}'),  # a replayed copy
]


def _ts(*a):
    return datetime.datetime(*a)


def test_reasons(make_log):
    parsed = L.parsed_records(make_log(TXNS), keep_value=True)
    reasons = {r["seq"]: r["reason"] for r in L.rejects(parsed).collect()}
    assert reasons == {
        7: "null_key",
        8: "malformed_json",
        9: "unknown_field",
        10: "bad_time",
        11: "null_value",
        13: "malformed_json",
        14: "malformed_json",
        15: "malformed_json",
        16: "malformed_json",
        17: "malformed_json",
        18: "bad_time",
    }
    audit = {r["outcome"]: r["records"] for r in L.audit(parsed).collect()}
    assert sum(audit.values()) == 20 and audit["accepted"] == 9


def test_balances(make_log):
    bal = {r["key"]: (r["count"], r["amount"], r["time"]) for r in L.balances(L.accepted(L.parsed_records(make_log(TXNS)))).collect()}
    assert bal["a"] == (3, Decimal("82.75"), _ts(2024, 1, 2, 10, 0, 0, 123000))
    assert bal["b"] == (4, Decimal("-80.00"), _ts(2024, 1, 3, 9, 0))
    # 1.005 rounds half away from zero; 1.2345E+02 is 123.45; later text after the first object is ignored.
    assert bal["c"] == (2, Decimal("124.46"), _ts(2024, 1, 4, 18, 30))


def test_changelog_and_late_and_overdraft(make_log):
    txns = L.accepted(L.parsed_records(make_log(TXNS)))
    for width in (1, 4, 100):
        log = {r["seq"]: (r["count"], r["amount"], r["time"]) for r in L.balance_changelog(txns, width).collect()}
        assert log[2] == (2, Decimal("70.25"), _ts(2024, 1, 1, 10))
        assert log[6] == (4, Decimal("-80.00"), _ts(2024, 1, 3, 9))
        late = {r["seq"]: r["latest_before"] for r in L.late_transactions(txns, width).collect()}
        assert late == {2: _ts(2024, 1, 1, 10), 5: _ts(2024, 1, 3, 9), 6: _ts(2024, 1, 3, 9)}
        over = [(r["seq"], r["amount_before"], r["amount_after"]) for r in L.overdraft_events(txns, width).collect()]
        assert over == [(5, Decimal("20.00"), Decimal("-30.00"))]


def test_times(spark):
    df = spark.createDataFrame(
        [("2024-01-01T10:00:00.5-06:00",), ("2024-01-02T10:00:00.123456789Z",), ("2024-01-01",), ("2024-01-01 10:00:00Z",), ("yesterday",)],
        "t string",
    )
    got = [r[0] for r in df.select(instant_from_text(F.col("t"))).collect()]
    assert got == [_ts(2024, 1, 1, 16, 0, 0, 500000), _ts(2024, 1, 2, 10, 0, 0, 123000), None, None, None]
    text = [r[0] for r in df.select(iso_utc_text(instant_from_text(F.col("t")))).collect()]
    assert text[:2] == ["2024-01-01T16:00:00.500Z", "2024-01-02T10:00:00.123Z"]


def test_wire_forms(spark):
    row = spark.range(1).select(
        balance_json(F.lit(3), F.lit(Decimal("100.50")).cast("decimal(28,2)"), F.lit("2024-01-01T10:00:00Z").cast("timestamp")).alias("j"),
        big_endian_long(F.lit(3)).alias("b"),
        big_endian_long(F.lit(-1)).alias("m"),
    ).first()
    assert row["j"] == '{"count":3,"amount":100.50,"time":"2024-01-01T10:00:00Z"}'
    assert bytes(row["b"]).hex() == "0000000000000003" and bytes(row["m"]).hex() == "ffffffffffffffff"


def test_float_fold_keeps_32_bit_rounding(make_log):
    rows = [(i, "f", f'{{"amount":{a},"time":"2024-01-01T00:00:0{i}Z"}}') for i, a in enumerate([16777216, 1, 1])]
    folded = L.keyed_fold_float(L.accepted(L.parsed_records(make_log(rows)))).collect()
    assert [(r["key"], r["count"], r["amount"]) for r in folded] == [("f", 3, 16777216.0)]
    exact = L.balances(L.accepted(L.parsed_records(make_log(rows)))).first()
    assert exact["amount"] == Decimal("16777218.00")


def test_time_floor(make_log):
    bal = L.with_time_floor(L.balances(L.accepted(L.parsed_records(make_log(TXNS)))), "2024-01-03T00:00:00Z")
    got = {r["key"]: r["time"] for r in bal.collect()}
    assert got["a"] == _ts(2024, 1, 3) and got["b"] == _ts(2024, 1, 3, 9)


def test_json_ingest_and_normalize(make_log):
    parsed = L.parsed_records(make_log(TXNS))
    ingest = {r["seq"]: (r["name"], r["amount"], r["time"]) for r in L.json_ingest(parsed).collect()}
    assert ingest[4] == ("Bo", Decimal("0.00"), "2024-01-03T10:00:00+01:00[Europe/Paris]")
    assert 9 not in ingest and 8 not in ingest and 10 in ingest and 7 in ingest
    times = {r["seq"]: r["time"] for r in L.normalize_times(parsed).collect()}
    assert times[10] is None and times[4] == _ts(2024, 1, 3, 9)


def test_decoding_once(make_log):
    plan = parsed_transactions(make_log(TXNS)).filter(F.col("outcome") == "accepted")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_fail_mode_stops_at_a_null_payload(make_log):
    import pytest

    log = make_log([(0, "a", '{"amount":1,"time":"2024-01-01T00:00:00Z"}'), (1, "a", None)])
    assert L.balances(L.accepted(L.parsed_records(log))).count() == 1
    with pytest.raises(Exception, match="null_value at seq 1"):
        L.balances(L.accepted(L.parsed_records(log, on_error="fail"))).collect()


def test_pretty_json_parses_to_the_same_balance(spark):
    import json

    args = (F.lit(3), F.lit(Decimal("-0.50")).cast("decimal(28,2)"), F.lit("2024-01-01T10:00:00.5Z").cast("timestamp"))
    row = spark.range(1).select(balance_json(*args).alias("c"), balance_json(*args, pretty=True).alias("p")).first()
    assert "\n" in row["p"] and json.loads(row["p"]) == json.loads(row["c"])
    assert json.loads(row["c"]) == {"count": 3, "amount": -0.5, "time": "2024-01-01T10:00:00.500Z"}


def test_ordered_fold_matches_a_record_at_a_time_fold(spark):
    import numpy as np

    # Made-up amounts: large and small values, so float32 rounding matters.
    amounts = [16777216.0, 1.0, 1.0, 0.1, -3.3, 1e-3, 7.0] * 40
    rows = spark.createDataFrame([("k", i, a) for i, a in enumerate(amounts)], "key string, seq long, v float")
    got = L.ordered_fold(rows.repartition(3), "v", "float").first()
    total = np.float32(0)
    for a in amounts:
        total = np.float32(total + np.float32(a))
    assert got["count"] == len(amounts) and got["folded"] == float(total)
    biggest = L.ordered_fold(rows, "v", "double", np.maximum, np.float64, -np.inf).first()["folded"]
    assert biggest == 16777216.0
