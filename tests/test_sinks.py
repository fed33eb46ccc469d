"""Batch-folder sinks: rewriting a batch, unfinished attempts and folding."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources import sinks

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("n", T.LongType())])


def test_rewriting_a_batch_changes_nothing(spark, scratch):
    root = f"{scratch}/sink"
    batch = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA)
    sinks.write_batch(batch, root, 0)
    sinks.write_batch(batch, root, 0)
    assert sinks.read_batches(spark, root, SCHEMA).count() == 2


def test_unfinished_attempt_is_invisible(spark, scratch):
    root = f"{scratch}/sink"
    sinks.write_batch(spark.createDataFrame([("a", 1, 1)], SCHEMA), root, 0)
    attempt = sinks.write_batch(spark.createDataFrame([("b", 2, 5)], SCHEMA), root, 1)
    os.remove(f"{attempt}/_SUCCESS")
    assert sorted(r["key"] for r in sinks.read_batches(spark, root, SCHEMA).collect()) == ["a"]


def test_snapshot_and_fold(spark, scratch):
    root = f"{scratch}/snap"
    sinks.write_batch(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA), root, 0)
    sinks.write_batch(spark.createDataFrame([("a", 3, 2)], SCHEMA), root, 1)
    assert sinks.fold_snapshot(spark, root, SCHEMA, ["key"], ["seq"]) == 1
    sinks.write_batch(spark.createDataFrame([("b", 4, 2), ("c", 5, 1)], SCHEMA), root, 2)
    snap = {r["key"]: (r["seq"], r["n"]) for r in sinks.read_snapshot(spark, root, SCHEMA, ["key"], ["seq"]).collect()}
    assert snap == {"a": (3, 2), "b": (4, 2), "c": (5, 1)}


def test_a_read_opens_only_what_follows_the_last_fold(spark, scratch, monkeypatch):
    root = f"{scratch}/snap"
    for n in range(6):
        sinks.write_batch(spark.createDataFrame([("a", n, n)], SCHEMA), root, n)
        if n in (1, 4):
            sinks.fold_snapshot(spark, root, SCHEMA, ["key"], ["seq"])
    opened = []
    look = sinks._attempt
    monkeypatch.setattr(sinks, "_attempt", lambda session, folder: opened.append(folder.split("/")[-1][-3:]) or look(session, folder))
    assert sinks.read_snapshot(spark, root, SCHEMA, ["key"], ["seq"]).first()["n"] == 5
    assert opened == ["004", "005"]


def test_a_join_with_a_table_without_batches_shuffles_nothing_by_key(spark, scratch):
    schema = T.StructType([T.StructField("colour", T.StringType()), T.StructField("count", T.LongType())])
    rows = spark.range(10).select(F.lit("red").alias("colour"), "id")
    joined = rows.join(sinks.read_batches(spark, f"{scratch}/none", schema), "colour", "left")
    assert "SortMergeJoin" not in joined._jdf.queryExecution().toString()
    assert joined.filter("count is null").count() == 10
