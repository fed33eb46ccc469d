"""Streams that keep their state in stored tables instead of one state entry per call.

Each micro-batch is a batch job: it joins the keys it brings with what is
stored for them, and writes the new rows. All work is done by Spark's own
operators. Tables are read as of the batch before, so a batch that runs again after a
crash starts from the same state and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import lines
from keyflow.operators.running import chunk_width, previous_value, running_aggregates
from keyflow.sources import sinks

# The newest value of every key, and the one it replaced.
VALUES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("previous", T.StringType()),
        T.StructField("seen", T.ArrayType(T.StringType())),
    ]
)
GROUPS_SCHEMA = T.StructType([T.StructField("group", T.StringType()), T.StructField("count", T.LongType())])
STOP_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType())])

# What a key's next record needs to know of the earlier ones.
CHOICE_STATE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())]
)
_POSITIONS = T.StructType([T.StructField("key", T.StringType()), T.StructField("seq", T.LongType())])

# Tables are folded after so many batches.
FOLD_EVERY = 16


def changed_values(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the newest value of each key in ``rows`` (``seq, key, value``) and return what changed.

    The result has ``previous``, the value that the key leaves, and ``seen``,
    all values that the batch brought. A record that is not newer than what is
    stored changes nothing, so replays and late records are harmless. A null
    value deletes the key.
    """
    spark = rows.sparkSession
    newest = rows.groupBy("key").agg(
        F.max_by(F.struct("value", "seq"), "seq").alias("new"), F.collect_set("value").alias("seen")
    )
    stored = sinks.read_snapshot(spark, root, VALUES_SCHEMA, ["key"], before=batch_id)
    stored = stored.select("key", F.struct("value", "seq").alias("old"))
    newer = F.coalesce(F.col("new.seq") > F.col("old.seq"), F.lit(True))
    merged = newest.join(stored, "key", "left").select(
        "key",
        F.when(newer, F.col("new.value")).otherwise(F.col("old.value")).alias("value"),
        F.greatest("new.seq", "old.seq").alias("seq"),
        F.col("old.value").alias("previous"),
        "seen",
    )
    return spark.read.schema(VALUES_SCHEMA).parquet(sinks.write_batch(merged, root, batch_id))


def regroup_batch(rows: DataFrame, stores: str, name: str, batch_id: int) -> DataFrame:
    """Apply a batch of ``seq, key, value`` and return the new ``group, count`` of every group it touches.

    The counts are stored under ``name``. A group that all keys have left stays, with 0.
    """
    spark = rows.sparkSession
    if batch_id and batch_id % FOLD_EVERY == 0:
        sinks.fold_snapshot(spark, f"{stores}/values", VALUES_SCHEMA, ["key"], upto=batch_id - 1)
        sinks.fold_snapshot(spark, f"{stores}/{name}", GROUPS_SCHEMA, ["group"], upto=batch_id - 1)
    changed = changed_values(rows, f"{stores}/values", batch_id)
    move = "struct<group:string,n:int>"
    moves = F.concat(
        F.array(F.struct("previous", F.lit(-1)).cast(move), F.struct("value", F.lit(1)).cast(move)),
        F.transform("seen", lambda value: F.struct(value, F.lit(0)).cast(move)),
    )
    moved = changed.select(F.inline(moves)).filter(F.col("group").isNotNull()).groupBy("group").agg(F.sum("n").alias("n"))
    before = sinks.read_snapshot(spark, f"{stores}/{name}", GROUPS_SCHEMA, ["group"], before=batch_id)
    counts = moved.join(before, "group", "left").select(
        "group", (F.coalesce("count", F.lit(0)) + F.col("n")).cast("bigint").alias("count")
    )
    return spark.read.schema(GROUPS_SCHEMA).parquet(sinks.write_batch(counts, f"{stores}/{name}", batch_id))


def read_groups(spark: SparkSession, stores: str, name: str, upto: int | None = None) -> DataFrame:
    """``group, count`` as stored after batch ``upto``, or after the last one."""
    return sinks.read_snapshot(spark, f"{stores}/{name}", GROUPS_SCHEMA, ["group"], before=None if upto is None else upto + 1)


def new_records(rows: DataFrame, stores: str, state: T.StructType, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch brought, with their key's state before the batch as ``old``.

    ``rows`` has ``key, seq`` and what the record says; ``state`` describes the
    table that ``store_state`` keeps. Positions are told apart by key, since
    partitions of a topic share positions but no keys. A new record that comes
    after a later one of its key was applied stops the stream.
    """
    spark = rows.sparkSession
    if batch_id and batch_id % FOLD_EVERY == 0:
        sinks.fold_snapshot(spark, f"{stores}/state", state, ["key"], upto=batch_id - 1)
    before = sinks.read_snapshot(spark, f"{stores}/state", state, ["key"], before=batch_id)
    before = before.select("key", F.struct(*[c for c in before.columns if c != "key"]).alias("old"))
    rows = rows.dropDuplicates(["key", "seq"]).join(before, "key", "left")
    taken = spark.read.parquet(sinks.write_batch(rows, f"{stores}/records", batch_id)).drop("batch_id")
    again = taken.filter(F.col("seq") <= F.col("old.seq")).select("key", "seq", F.col("old.seq").alias("last"))
    if not again.isEmpty():
        earlier = sinks.read_batches(spark, f"{stores}/records", _POSITIONS).filter(F.col("batch_id") < batch_id)
        late = again.join(earlier, ["key", "seq"], "left_anti").agg(F.min(F.struct("seq", "key", "last"))).first()[0]
        if late is not None:
            raise ValueError(
                f"position {late['seq']} of key {late['key']!r} arrived after position {late['last']} was applied;"
                " deliver the log in order, or take unordered files as one batch with a larger max_files"
            )
    return taken.filter(F.col("old").isNull() | (F.col("seq") > F.col("old.seq")))


def store_state(newest: DataFrame, stores: str, batch_id: int) -> None:
    """Keep the state of every key that a batch changed; ``newest`` has one row per key."""
    sinks.write_batch(newest, f"{stores}/state", batch_id)


def regroup_steps(rows: DataFrame, stores: str, out: str, batch_id: int) -> None:
    """Append ``seq, key, group, delta``: each of the records ``seq, key, value`` leaves its key's old group and enters its own.

    A null value deletes the key, which only leaves.
    """
    new = new_records(rows.select("key", "seq", "value"), stores, CHOICE_STATE, batch_id)
    # In a struct, a deleted value differs from a missing record.
    steps = previous_value(new.withColumn("held", F.struct("value")), ["key"], ["seq"], chunk_width(new), "held", "left")
    left = F.when(F.col("left").isNull(), F.col("old.value")).otherwise(F.col("left.value"))
    pair = F.array(
        F.struct(left.alias("group"), F.lit(-1).alias("delta")), F.struct(F.col("value").alias("group"), F.lit(1).alias("delta"))
    )
    sinks.append_batch(steps.select("seq", "key", F.inline(pair)).filter(F.col("group").isNotNull()), out, batch_id)
    store_state(sinks.newest_per_key(new.select("key", "seq", "value"), ["key"], ["seq"]), stores, batch_id)


def balance_steps(rows: DataFrame, stores: str, state: T.StructType, out: str, batch_id: int) -> None:
    """Append ``seq, key, count, amount, time``: the balance after each of the records ``seq, key, amount, time``."""
    new = new_records(rows, stores, state, batch_id)
    run = running_aggregates(
        new.withColumnsRenamed({"amount": "moved", "time": "at"}), ["key"], ["seq"], chunk_width(new),
        {"count": ("count", "seq"), "amount": ("sum", "moved"), "time": ("max", "at")}, stored=True,
    )
    steps = run.select(
        "seq", "key", (F.col("count") + F.coalesce("old.count", F.lit(0))).cast("long").alias("count"),
        (F.col("amount") + F.coalesce("old.amount", F.lit(0))).cast("decimal(28,2)").alias("amount"),
        F.greatest("time", "old.time").alias("time"),
    )
    written = rows.sparkSession.read.parquet(sinks.append_batch(steps, out, batch_id)).drop("batch_id")
    store_state(sinks.newest_per_key(written, ["key"], ["seq"]), stores, batch_id)


def _float_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold rows sorted by key and position; a key may go on in the next Arrow batch.

    Every addition is rounded to 32 bits, so a key's amounts are added one after another.
    """
    names = ["key", "seq", "count", "amount", "time"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.float32(), pa.int64()]
    key, total = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).dictionary_encode()
        codes, spelled = keys.indices.to_numpy(), keys.dictionary.to_pylist()
        seqs, amounts, times, counts, olds, latest = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        ends = np.append(starts[1:], len(codes))
        tops, done = np.maximum.reduceat(times, starts).tolist(), []
        for start, end, top in zip(starts.tolist(), ends.tolist(), tops):
            name = spelled[codes[start]]
            if name != key:
                if total is not None:
                    done.append((key, *total))
                key, total = name, (0, int(counts[start]), olds[start], int(latest[start]))
            amount = total[2]
            if end - start < 8:
                for value in amounts[start:end]:
                    amount = amount + value
            else:
                amount = np.add.accumulate(np.append(amount, amounts[start:end]), dtype=np.float32)[-1]
            total = (int(seqs[end - 1]), total[1] + end - start, amount, max(total[3], top))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((key, *total), types)], names=names)


def float_totals(rows: DataFrame, stores: str, state: T.StructType, out: str, batch_id: int) -> None:
    """Write ``key, seq, count, amount, time`` of every account in ``rows`` (``seq, key, amount, time``), added in 32-bit floats."""
    new = new_records(rows, stores, state, batch_id)
    never = F.lit(-(1 << 63)).cast("long")
    sent = new.select(
        "key", "seq", F.col("amount").cast("float").alias("amount"), F.unix_micros("time").alias("time"),
        F.coalesce("old.count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("old.amount", F.lit(0)).cast("float").alias("total"), F.coalesce(F.unix_micros("old.time"), never).alias("latest"),
    )
    ordered = sent.repartition("key").sortWithinPartitions("key", "seq")
    folded = ordered.mapInArrow(_float_totals, "key string, seq long, count long, amount float, time long")
    totals = folded.withColumn("time", F.timestamp_micros("time"))
    written = rows.sparkSession.read.parquet(sinks.write_batch(totals, out, batch_id)).drop("batch_id")
    store_state(written, stores, batch_id)


class UnusableLine(RuntimeError):
    """The stream has reached a line that cannot be split into user and colour."""


def lines_before_the_first_bad_one(batch: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, UnusableLine | None]:
    """The batch up to its first unusable line, and the error to raise once these records are counted.

    The line's position is stored in ``root``.
    """
    outcome = lines.line_outcome("value")
    bad = batch.filter(outcome.isin("null_value", "missing_colour")).agg(F.min(F.struct("seq", outcome.alias("reason"))).alias("r"))
    first = bad.select("r.*").first()
    if first["seq"] is None:
        return batch, None
    if not sinks.finished_batch(batch.sparkSession, root, batch_id):
        sinks.write_batch(batch.sparkSession.createDataFrame([first], STOP_SCHEMA), root, batch_id)
    return batch.filter(F.col("seq") < first["seq"]), UnusableLine(f"preference line cannot be split: {first['reason']} at seq {first['seq']}")
