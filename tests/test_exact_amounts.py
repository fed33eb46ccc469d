"""Hand-written expectations for large amounts, odd times, far dates and empty logs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from keyflow.operators import ledger, logstats, preferences
from keyflow.plans import jobs

TIME = '"time": "2026-03-01T00:00:00Z"'


def payload(amount, time=TIME):
    return f'{{"name": "x", "amount": {amount}, {time}}}'


def accepted(log):
    return ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS))


def test_large_amounts_keep_every_digit(make_log):
    amounts = ["1234567890123456.78", "20000000000000000", '"20000000000000000.01"', "100000000000000000000", "-1.005",
               "100000000000000001.25", "2.00499999999999999999", "1.2345678901234567891E+17", '"1.00500000000000000001e0"']
    log = make_log([(i, f"A{i}", payload(a)) for i, a in enumerate(amounts)])
    got = {r["key"]: r["amount"] for r in ledger.balances(accepted(log)).collect()}
    expected = ["1234567890123456.78", "20000000000000000", "20000000000000000.01", "100000000000000000000", "-1.01",
                "100000000000000001.25", "2.00", "123456789012345678.91", "1.01"]
    assert got == {f"A{i}": Decimal(a) for i, a in enumerate(expected)}


def test_amount_beyond_any_total_stops_the_job(make_log):
    with pytest.raises(Exception, match="amount too large at seq 7"):
        ledger.balances(accepted(make_log([(7, "A", payload("9" * 30))]))).collect()


def test_line_break_after_a_time_and_numeric_times_are_bad(make_log):
    log = make_log([(1, "A", payload(1, '"time": "2026-03-01T00:00:00Z\\n"')), (2, "A", payload(1, '"time": 5'))])
    rows = ledger.parsed_records(log, ["seq", "time_text", "outcome"]).orderBy("seq").collect()
    assert [(r["outcome"], r["time_text"]) for r in rows] == [("bad_time", "2026-03-01T00:00:00Z\n"), ("bad_time", None)]


def test_float_fold_takes_far_dates(make_log):
    log = make_log([(1, "A", payload(1, '"time": "9999-12-31T00:00:00Z"'))])
    columns = ["seq", "key", "amount_f32", "instant"]
    (row,) = ledger.keyed_fold_float(ledger.accepted(ledger.parsed_records(log, columns))).collect()
    assert (row["count"], row["amount"], row["time"].year) == (1, 1.0, 9999)


def test_sketches_count_empty_keys(spark):
    choices = spark.createDataFrame([("", "red"), ("a", "red"), ("", "blue")], "user string, colour string")
    assert {r["colour"]: r["users"] for r in preferences.approx_colour_reach(choices).collect()} == {"red": 2, "blue": 1}
    assert logstats.approx_distinct_accounts(choices.select(choices["user"].alias("key"))).first()["accounts"] == 2


def test_publishing_jobs_take_an_empty_log(spark, make_log, scratch):
    make_log([]).write.parquet(f"{scratch}/log")
    assert jobs.run_balance_job(spark, f"{scratch}/log", f"{scratch}/balances").count() == 0
    assert jobs.run_preference_count_job(spark, f"{scratch}/log", f"{scratch}/counts").count() == 0


def test_stored_snapshot_has_one_row_per_account(spark, make_log, scratch):
    make_log([(i, f"A{i % 2}", payload(i)) for i in range(9)]).write.parquet(f"{scratch}/log")
    jobs.run_balance_job(spark, f"{scratch}/log", f"{scratch}/out")
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/out/snapshot")
    assert sorted(r["key"] for r in stored.collect()) == ["A0", "A1"]


def test_decoded_amounts_have_18_digits(make_log):
    log = make_log([(1, "A", payload("-9999999999999999.994"))])
    rows = ledger.json_ingest(ledger.parsed_records(log))
    assert rows.schema["amount"].dataType.simpleString() == "decimal(18,2)"
    assert rows.first()["amount"] == Decimal("-9999999999999999.99")
    with pytest.raises(Exception, match=r"decimal\(18,2\) at seq 4"):
        ledger.json_ingest(ledger.parsed_records(make_log([(4, "A", payload("10000000000000000"))]))).collect()
