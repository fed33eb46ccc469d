"""Structured Streaming jobs over keyed logs.

A source is a folder of log files, read with the log's explicit schema, or any
streaming DataFrame in the shape of a log, such as a Kafka topic from
``keyflow.sources.kafka.read_topic``. In a folder, a record replayed by an
at-least-once copy comes again with the same ``seq``. Positions that were seen
are remembered for good, in a bit each, so files may arrive in any order. The streams that write every step of a key (deltas,
per-record changelogs, the float fold) need the order within a key and stop
with an error where a new record comes too late for it.

Partitions of a topic share positions, and its saved offsets already give each
record once. Balances, rejects and the choice log read it with ``replays=False``,
which keeps every record whatever its position.

By default a query runs until it has caught up. With a trigger such as
``{"processingTime": "1 minute"}`` it keeps running until it is stopped.

Every query keeps its state and progress in its own checkpoint (one per
application), which is kept on restart, so a stopped or crashed query
resumes from its last committed batch. Two kinds of sink are used:

* append-only logs of single records (rejects, choice logs) use Spark's file
  sink, whose metadata log makes each batch visible exactly once, to batch
  readers and to a second streaming stage alike;
* logs of every step of a key (deltas, per-record changelogs) are batch
  folders, written by one batch job per micro-batch
  (``keyflow.streaming.stored``), and a second stage follows the numbers of
  finished batches;
* changing tables (counts, balances, the choice table) write each batch's
  updated rows through ``foreachBatch`` into the idempotent batch-folder
  sink, and are read as the newest row per key. Counts keep their state in
  such tables too (``keyflow.streaming.stored``).

``on_batch`` callbacks run after a batch's output is written and before
Spark commits the batch, so a failure there makes Spark run the same batch
again on restart; the batch-folder sink makes that rewrite harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import lines, wire
from keyflow.functions.payloads import parsed_transactions
from keyflow.operators.running import chunk_width, running_aggregates
from keyflow.sources import sinks
from keyflow.sources.logs import LOG_SCHEMA, after_position
from keyflow.streaming import stored
from keyflow.streaming.seen import drop_replays

BatchHook = Callable[[int], None]

# Files in one micro-batch at most, so that a first start does not take the whole backlog at once.
MAX_FILES = 64
# Deltas in one chunk of the count changelog; few groups exist, so chunks must be short to keep all cores busy.
CHANGELOG_CHUNK = 250_000
# The default trigger: process what is there, in several batches, then stop.
CATCH_UP = {"availableNow": True}

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("delta", T.IntegerType()),
    ]
)
COUNT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("colour", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
CHOICE_LOG_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
COUNTS_SCHEMA = T.StructType([T.StructField("colour", T.StringType()), T.StructField("count", T.LongType())])
VALUE_COUNTS_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("time", T.TimestampType()),
    ]
)
FLOAT_BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("time", T.TimestampType()),
    ]
)
CHOICE_TABLE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("seq", T.LongType())]
)


def read_log_stream(spark: SparkSession, source: str | DataFrame, max_files: int = MAX_FILES) -> DataFrame:
    """A log folder as a stream, with the log's explicit schema; a streaming DataFrame stays as it is."""
    if not isinstance(source, str):
        return source
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", str(max_files)).parquet(source)


def _append(df: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object]) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _to_batches(
    df: DataFrame,
    root: str,
    checkpoint: str,
    mode: str,
    trigger: Mapping[str, object],
    on_batch: BatchHook | None = None,
    fold: tuple[int, T.StructType, Sequence[str], Sequence[str]] | None = None,
) -> StreamingQuery:
    """Write every micro-batch into the batch-folder sink at ``root``.

    ``fold = (every, schema, keys, order)`` folds the snapshot after every
    ``every``-th batch so readers need not scan all batch folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, root, batch_id)
        if fold is not None and fold[0] > 0 and (batch_id + 1) % fold[0] == 0:
            sinks.fold_snapshot(batch.sparkSession, root, fold[1], fold[2], fold[3])
        if on_batch is not None:
            on_batch(batch_id)

    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Mapping[str, object]) -> StreamingQuery:
    """Run ``write`` for every micro-batch."""
    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _start_deltas(pairs: DataFrame, out: str, checkpoint: str, trigger: Mapping[str, object]) -> StreamingQuery:
    """Append ``seq, key, group, delta`` for ``seq, key, value``; no record may be missing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stored.regroup_steps(batch, f"{checkpoint}/stores", out, batch_id)

    return _start_batches(pairs, write, checkpoint, trigger)


def _choice_pairs(stream: DataFrame) -> DataFrame:
    """Accepted preference lines as ``seq, key = user, value = colour``."""
    return stream.select(
        "seq",
        lines.first_field("value").alias("key"),
        lines.second_field("value").alias("value"),
        lines.line_outcome("value").alias("outcome"),
    ).filter(F.col("outcome") == "accepted").drop("outcome")


# Preference streams


def start_preference_rejects(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES,
    trigger: Mapping[str, object] = CATCH_UP,
    replays: bool = True,
) -> StreamingQuery:
    """Quarantine preference lines that cannot be split, each position once."""
    rows = read_log_stream(spark, source, max_files).withColumn("reason", lines.line_outcome("value"))
    rejected = rows.filter(F.col("reason").isin("null_value", "missing_colour")).select("seq", "key", "value", "reason")
    return _append(drop_replays(rejected) if replays else rejected, out, checkpoint, trigger)


def start_choice_log(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES,
    trigger: Mapping[str, object] = CATCH_UP,
    replays: bool = True,
) -> StreamingQuery:
    """Append accepted (user, colour) records to an intermediate keyed log."""
    pairs = _choice_pairs(read_log_stream(spark, source, max_files))
    return _append(drop_replays(pairs) if replays else pairs, out, checkpoint, trigger)


def _start_counts(
    pairs: DataFrame, column: str, out: str, checkpoint: str, trigger: Mapping[str, object], on_batch: BatchHook | None, name: str
) -> StreamingQuery:
    """Keep the number of keys per current value, and publish the groups that a batch changes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = stored.regroup_batch(batch, f"{checkpoint}/stores", name, batch_id)
        sinks.write_batch(counts.select(F.col("group").alias(column), "count"), out, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    return _start_batches(pairs, write, checkpoint, trigger)


def start_preference_counts(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP,
    on_batch: BatchHook | None = None,
    name: str = "counts",
) -> StreamingQuery:
    """Users per current colour, updated counts written per batch.

    A colour that all users left stays at 0. The counts are also stored under
    ``name`` with the query's checkpoint, as of every batch.
    """
    pairs = _choice_pairs(read_log_stream(spark, source, max_files))
    return _start_counts(pairs, "colour", out, checkpoint, trigger, on_batch, name)


def start_strict_counts(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP,
) -> StreamingQuery:
    """Users per current colour, up to the first line that cannot be split.

    Batches must bring the log in order of ``seq``. All lines before the bad one
    are counted and published. Then the query fails with an error that names
    the position. Started again, it takes the same batch, changes nothing and
    fails at the same line.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, error = stored.lines_before_the_first_bad_one(batch, f"{out}/stopped", batch_id)
        if not sinks.finished_batch(spark, f"{out}/counts", batch_id):
            counts = stored.regroup_batch(_choice_pairs(rows), f"{checkpoint}/stores", "counts", batch_id)
            sinks.write_batch(counts.select(F.col("group").alias("colour"), "count"), f"{out}/counts", batch_id)
        if error is not None:
            raise error

    return _start_batches(read_log_stream(spark, source, max_files), write, checkpoint, trigger)


def start_preference_deltas(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Append each accepted choice's leave and enter deltas to a deltas log."""
    return _start_deltas(_choice_pairs(read_log_stream(spark, source, max_files)), out, checkpoint, trigger)


def start_choice_log_deltas(spark: SparkSession, choice_log: str, out: str, checkpoint: str, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Second stage: read the choice log as a stream and append its deltas."""
    pairs = spark.readStream.schema(CHOICE_LOG_SCHEMA).parquet(choice_log)
    return _start_deltas(pairs, out, checkpoint, trigger)


def start_count_changelog(
    spark: SparkSession, deltas_log: str, out: str, checkpoint: str, fold_every: int = 16, trigger: Mapping[str, object] = CATCH_UP
) -> StreamingQuery:
    """Second stage: read the deltas log as a stream and emit a count per delta.

    Only a handful of groups exist, so a per-group state function would put
    each group's whole micro-batch into one task. Each micro-batch is instead
    one batch job: the skew-safe running sum over the batch's deltas, offset
    by each group's count at the end of the previous batch, which is kept as
    a newest-per-group table next to the changelog. A batch run again after a
    failure starts from the same previous counts and rewrites the same rows.
    The deltas log holds every delta once, so none are collapsed here.
    """
    changelog_root, totals_root = f"{out}/changelog", f"{out}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = [sinks.finished_batch(session, deltas_log, r["number"]) for r in batch.collect()]
        if not arrived:
            return
        deltas = session.read.schema(DELTA_SCHEMA).parquet(*arrived)
        if fold_every and batch_id and batch_id % fold_every == 0:
            sinks.fold_snapshot(session, totals_root, COUNT_ROW_SCHEMA, ["colour"], ["seq", "delta"], upto=batch_id - 1)
        rows = deltas.select("seq", "delta", F.col("group").alias("colour"))
        prior = sinks.read_snapshot(
            session, totals_root, COUNT_ROW_SCHEMA, ["colour"], ["seq", "delta"], before=batch_id
        ).select("colour", F.col("count").alias("base"))
        width = chunk_width(rows, rows_per_chunk=CHANGELOG_CHUNK)
        run = running_aggregates(rows, ["colour"], ["seq", "delta"], width, {"in_batch": ("sum", "delta")}, stored=True)
        counts = run.join(prior, "colour", "left").select(
            "seq", "delta", "colour", (F.coalesce("base", F.lit(0)) + F.col("in_batch")).cast("bigint").alias("count")
        )
        written = sinks.write_batch(counts, changelog_root, batch_id)
        newest = session.read.parquet(written).drop("batch_id")
        sinks.write_batch(sinks.newest_per_key(newest, ["colour"], ["seq", "delta"]), totals_root, batch_id)

    return _start_batches(sinks.appended_batches(spark, deltas_log), write, checkpoint, trigger)


# Transaction streams


def _accepted(stream: DataFrame) -> DataFrame:
    return parsed_transactions(stream).filter(F.col("outcome") == "accepted")


def start_transaction_rejects(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES,
    trigger: Mapping[str, object] = CATCH_UP,
    replays: bool = True,
) -> StreamingQuery:
    """Quarantine transaction records that cannot be used, each position once."""
    rejected = parsed_transactions(read_log_stream(spark, source, max_files)).filter(F.col("outcome") != "accepted")
    rejected = rejected.select("seq", "key", "value", F.col("outcome").alias("reason"))
    return _append(drop_replays(rejected) if replays else rejected, out, checkpoint, trigger)


def _movements(stream: DataFrame, replays: bool) -> DataFrame:
    """What each accepted transaction adds to its account, in the columns of a balance."""
    rows = _accepted(stream).select("seq", "key", "amount", "instant")
    rows = drop_replays(rows) if replays else rows
    return rows.select("key", "seq", F.lit(1).cast("long").alias("count"), "amount", F.col("instant").alias("time"))


def _running_balances(movements: DataFrame) -> DataFrame:
    """``key, seq, count, amount, time`` of all accounts in a stream of movements.

    Count, exact sum, latest instant and last position are Spark's own
    aggregation state. Late transactions add to count and amount and never
    lower the time.
    """
    return movements.groupBy("key").agg(
        F.max("seq").alias("seq"),
        F.sum("count").alias("count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.max("time").alias("time"),
    )


def balance_updates(stream: DataFrame) -> DataFrame:
    """The new balance of every account that a batch changes: ``key`` and JSON ``value``.

    ``stream`` is a topic in the shape of a log, from which each record comes
    once. Write the result in update mode, for example with
    ``keyflow.sources.kafka.write_topic``.
    """
    value = wire.balance_json(F.col("count"), F.col("amount"), F.col("time"))
    return _running_balances(_movements(stream, replays=False)).select("key", value.alias("value"))


def start_balances(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP,
    on_batch: BatchHook | None = None,
    fold_every: int = 16,
    replays: bool = True,
) -> StreamingQuery:
    """Account balances kept by a streaming aggregation; touched accounts written per batch.

    Replays are dropped first. The table is folded after every
    ``fold_every``-th batch.
    """
    bal = _running_balances(_movements(read_log_stream(spark, source, max_files), replays))
    fold = (fold_every, BALANCE_SCHEMA, ["key"], ["batch_id"]) if fold_every else None
    return _to_batches(bal, out, checkpoint, "update", trigger, on_batch, fold)


def saved_start(spark: SparkSession, checkpoint: str, restored: DataFrame, position: int | None) -> tuple[str, int | None]:
    """The folder of the balances that a stream starts from, and the position after which it reads.

    The first call stores both with the checkpoint. Later calls return what is
    stored there, whatever ``restored`` and ``position`` say by then.
    """
    root = f"{checkpoint}/start"
    if not sinks.finished_batch(spark, f"{root}/position", 0):
        columns = ["key", F.lit(position).cast("long").alias("seq"), "count", "amount", "time"]
        sinks.write_batch(restored.select(*columns), f"{root}/balances", 0)
        sinks.write_batch(spark.range(1).select(F.lit(position).cast("long").alias("position")), f"{root}/position", 0)
    stored_position = spark.read.parquet(sinks.finished_batch(spark, f"{root}/position", 0)).first()["position"]
    return sinks.finished_batch(spark, f"{root}/balances", 0), stored_position


def start_balances_from_store(
    spark: SparkSession,
    source: str | DataFrame,
    restored: DataFrame,
    position: int | None,
    out: str,
    checkpoint: str,
    max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP,
    on_batch: BatchHook | None = None,
    fold_every: int = 16,
) -> StreamingQuery:
    """Account balances that start from a saved store instead of the whole log.

    ``restored`` has ``key, count, amount, time`` as of ``position``; only later
    records are read, or all if it is None. The saved balances enter the stream once, as one more
    source, so the checkpoint covers them like any record.
    """
    folder, position = saved_start(spark, checkpoint, restored, position)
    saved = spark.readStream.schema(BALANCE_SCHEMA).parquet(folder)
    log = after_position(read_log_stream(spark, source, max_files), position)
    balances = _running_balances(_movements(log, replays=True).union(saved.select("key", "seq", "count", "amount", "time")))
    fold = (fold_every, BALANCE_SCHEMA, ["key"], ["batch_id"]) if fold_every else None
    return _to_batches(balances, out, checkpoint, "update", trigger, on_batch, fold)


def read_saved_balances(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """``key, count, amount, time`` in the state of a balance stream, as saved after a batch or after the last one.

    The state itself is read, not what was published, and stays as it is.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.filter("operatorName = 'stateStoreSave'").select("operatorId").first()["operatorId"]
    reader = spark.read.format("statestore").option("operatorId", operator)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    # The buffers of the aggregates of ``_running_balances`` in their order; their own names repeat.
    buffers = "struct<seq:bigint,count:bigint,amount:decimal(38,2),no_amount:boolean,time:timestamp>"
    buffers = reader.load(checkpoint).select("key.key", F.col("value").cast(buffers).alias("b")).select("key", "b.*")
    return buffers.select("key", "count", F.col("amount").cast("decimal(28,2)").alias("amount"), "time")


def start_balance_changelog(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Emit an account's balance after every accepted transaction."""
    accepted = _accepted(read_log_stream(spark, source, max_files)).select("seq", "key", "amount", F.col("instant").alias("time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored.balance_steps(batch, f"{checkpoint}/stores", BALANCE_SCHEMA, out, batch_id)

    return _start_batches(accepted, write, checkpoint, trigger)


def start_float_fold(
    spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP
) -> StreamingQuery:
    """Keep the 32-bit float balance fold; touched accounts written per batch."""
    accepted = _accepted(read_log_stream(spark, source, max_files)).select(
        "seq", "key", F.col("amount_f32").alias("amount"), F.col("instant").alias("time")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        stored.float_totals(batch, f"{checkpoint}/stores", FLOAT_BALANCE_SCHEMA, out, batch_id)

    return _start_batches(accepted, write, checkpoint, trigger)


# Compacted choice topic streams


def _keyed(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("key").isNotNull()).select("seq", "key", "value")


def start_choice_table(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Keep the choice table: newest value per key, deletes passed on as null values.

    ``max_by`` state needs no replay handling: applying a record twice
    leaves the same newest record.
    """
    newest = _keyed(read_log_stream(spark, source, max_files)).groupBy("key").agg(
        F.max_by(F.struct("value", "seq"), F.col("seq")).alias("r")
    )
    rows = newest.select("key", F.col("r.value").alias("value"), F.col("r.seq").alias("seq"))
    return _to_batches(rows, out, checkpoint, "update", trigger)


def start_choice_deltas(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Append the leave and enter deltas of the changing choice table."""
    return _start_deltas(_keyed(read_log_stream(spark, source, max_files)), out, checkpoint, trigger)


def start_choice_counts(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, max_files: int = MAX_FILES, trigger: Mapping[str, object] = CATCH_UP) -> StreamingQuery:
    """Keys per current value; deletes retract; updated counts written per batch."""
    return _start_counts(_keyed(read_log_stream(spark, source, max_files)), "value", out, checkpoint, trigger, None, "counts")


# Readers of what the streams wrote


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an append-only log; what a query did not finish is ignored."""
    batches = sinks.finished_batches(spark, path)
    return spark.read.parquet(*batches.values()).drop("batch_id") if batches else spark.read.parquet(path)


def read_count_changelog(spark: SparkSession, out: str) -> DataFrame:
    """``seq, delta, colour, count`` rows the count changelog stage wrote."""
    return sinks.read_batches(spark, f"{out}/changelog", COUNT_ROW_SCHEMA).select("seq", "delta", "colour", "count")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """``colour, count`` from the newest batch that touched each colour."""
    return sinks.read_snapshot(spark, root, COUNTS_SCHEMA, ["colour"]).select("colour", "count")


def read_strict_counts(spark: SparkSession, out: str) -> DataFrame:
    """``colour, count, stopped_at``: counts up to the line that stopped the query, null if none did."""
    stop = sinks.read_batches(spark, f"{out}/stopped", stored.STOP_SCHEMA).agg(F.min("seq")).scalar()
    return read_counts(spark, f"{out}/counts").select("colour", "count", stop.alias("stopped_at"))


def read_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_snapshot(spark, root, VALUE_COUNTS_SCHEMA, ["value"]).select("value", "count")


def read_balances(spark: SparkSession, root: str) -> DataFrame:
    """``key, seq, count, amount, time`` per account, from the newest batch that touched it."""
    return sinks.read_snapshot(spark, root, BALANCE_SCHEMA, ["key"]).select(*BALANCE_SCHEMA.fieldNames())


def read_float_balances(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_snapshot(spark, root, FLOAT_BALANCE_SCHEMA, ["key"], ["seq"]).select(*FLOAT_BALANCE_SCHEMA.fieldNames())


def read_choice_table(spark: SparkSession, root: str) -> DataFrame:
    """``key, value, seq`` of live keys; a key whose newest record deletes it is absent."""
    newest = sinks.read_snapshot(spark, root, CHOICE_TABLE_SCHEMA, ["key"], ["seq"])
    return newest.filter(F.col("value").isNotNull()).select("key", "value", "seq")


def await_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
