"""Kafka rows shaped as logs and back; the rows are made up for the test."""

from __future__ import annotations

import datetime

from keyflow.sources import kafka


def test_kafka_rows_become_a_log_and_back(spark):
    ts = datetime.datetime(2026, 3, 1, 12, 0)
    rows = [(b"AC-1", b'{"amount":1}', "transaction", 0, 7, ts, 0), (None, None, "transaction", 0, 8, ts, 0)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    log = kafka.as_log(records)
    assert log.columns == ["seq", "key", "value", "ts"]
    assert [tuple(r) for r in log.collect()] == [(7, "AC-1", '{"amount":1}', ts), (8, None, None, ts)]
    back = kafka.as_records(log).collect()
    assert bytes(back[0]["key"]) == b"AC-1" and back[1]["value"] is None
