"""Publishing jobs: each writes its tables, then returns its result read back.

Every job runs in a new run folder below ``spark.checkpoint.dir``. Stages
hand over through written tables, which cuts lineage: a lost executor only
re-runs the stage it was in, and each later stage reads compact Parquet
instead of re-parsing the raw log.

Batch outputs go through the idempotent batch-folder sink, so running a
batch again never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import wire
from keyflow.operators import controls, ledger, preferences, store, tables
from keyflow.operators.running import chunk_width
from keyflow.plans import batch as reports
from keyflow.sources import sinks
from keyflow.functions.payloads import parsed_transactions
from keyflow.sources.keyed import BUCKETS, write_by_key
from keyflow.sources.logs import (
    COMMITS_SCHEMA,
    after_position,
    committed_position,
    distinct_records,
    read_commits,
    read_log,
    spread,
    table_path,
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
KEYED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
BALANCE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("time", T.TimestampType()),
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


def _validated_transactions(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Parse, collapse copies and write every record once, split by outcome.

    The raw payload is kept only on rejected records, which the rejects
    table needs; accepted records carry their decoded columns.
    """
    parsed = parsed_transactions(spread(log)).withColumn(
        "value", F.when(F.col("outcome") != "accepted", F.col("value"))
    )
    records = distinct_records(parsed.select(*ledger.BALANCE_COLUMNS, "value"))
    path = f"{out}/records"
    records.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(records.schema).parquet(path)  # an empty log writes no file to take it from


def _publish_balances(snapshot: DataFrame, out: str) -> None:
    snapshot.select("key", wire.balance_json(F.col("count"), F.col("amount"), F.col("time")).alias("value")).write.parquet(
        f"{out}/published"
    )


def run_balance_job(spark: SparkSession, log_path: str, out: str, batch_id: int = 0) -> DataFrame:
    """Validate transactions, set rejects aside, keep balances and their history.

    Writes ``records`` (validated), the ``rejects`` sink, the ``changelog``,
    the newest-per-account ``snapshot`` sink and the ``published`` keyed JSON
    records. Returns ``key, count, amount, time`` read from the snapshot.
    """
    log = read_log(spark, log_path)
    width = chunk_width(log)
    records = _validated_transactions(spark, log, out)
    sinks.write_batch(ledger.rejects(records), f"{out}/rejects", batch_id)
    changelog = ledger.balance_changelog(ledger.accepted(records), width)
    changelog.write.parquet(f"{out}/changelog")
    written = spark.read.parquet(f"{out}/changelog")
    newest = sinks.newest_per_key(written.select(*BALANCE_ROW_SCHEMA.fieldNames()), ["key"], ["seq"])
    sinks.write_batch(newest, f"{out}/snapshot", batch_id)
    snapshot = sinks.read_snapshot(spark, f"{out}/snapshot", BALANCE_ROW_SCHEMA, ["key"], ["seq"])
    _publish_balances(snapshot, out)
    return snapshot.select("key", "count", "amount", "time")


def run_preference_count_job(spark: SparkSession, log_path: str, out: str, batch_id: int = 0) -> DataFrame:
    """Count users per current colour, publishing every stage on the way.

    Writes the ``rejects`` sink (lines that cannot be split), the ``choices``
    intermediate keyed log (user, colour), the ``count_changelog`` and the
    newest-per-colour ``snapshot`` sink. Returns ``colour, count``.
    """
    log = read_log(spark, log_path)
    width = chunk_width(log)
    # One pass over the log keeps what later stages need and nothing more:
    # user and colour of accepted lines, the raw line of rejected ones.
    # Filtered lines are dropped here.
    lines = preferences.classified_lines(log).filter(F.col("outcome") != "filtered")
    rejected = F.col("outcome") != "accepted"
    lines = lines.select(
        "seq",
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(~rejected, F.col("user")).alias("user"),
        F.when(~rejected, F.col("colour")).alias("colour"),
        "outcome",
    )
    lines = distinct_records(lines)
    lines.write.partitionBy("outcome").parquet(f"{out}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{out}/lines")
    rejects = lines.filter(F.col("outcome") != "accepted")
    sinks.write_batch(rejects.select("seq", "key", "value", F.col("outcome").alias("reason")), f"{out}/rejects", batch_id)
    accepted = lines.filter(F.col("outcome") == "accepted")
    sinks.write_batch(
        accepted.select("seq", F.col("user").alias("key"), F.col("colour").alias("value")), f"{out}/choices", batch_id
    )
    choices = sinks.read_batches(spark, f"{out}/choices", KEYED_SCHEMA).select(
        "seq", F.col("key").alias("user"), F.col("value").alias("colour")
    )
    changelog = preferences.count_changelog(preferences.choice_deltas(choices, width), width)
    changelog.write.parquet(f"{out}/count_changelog")
    written = spark.read.parquet(f"{out}/count_changelog")
    newest = sinks.newest_per_key(written.select(*COUNT_ROW_SCHEMA.fieldNames()), ["colour"], ["seq", "delta"])
    sinks.write_batch(newest, f"{out}/snapshot", batch_id)
    snapshot = sinks.read_snapshot(spark, f"{out}/snapshot", COUNT_ROW_SCHEMA, ["colour"], ["seq", "delta"])
    return snapshot.select("colour", "count")


def run_log_sink(spark: SparkSession, log_path: str, out: str, batch_id: int = 0) -> DataFrame:
    """Append accepted (user, colour) records to a keyed log; returns the log read back."""
    choices = preferences.project_key_value(read_log(spark, log_path))
    sinks.write_batch(choices, out, batch_id)
    return sinks.read_batches(spark, out, KEYED_SCHEMA).drop("batch_id")


def run_snapshot_sink(spark: SparkSession, log_path: str, out: str, batches: int = 1) -> DataFrame:
    """Write the balance changelog in ``batches`` position ranges; read the snapshot back."""
    log = read_log(spark, log_path)
    width = chunk_width(log)
    changelog = ledger.balance_changelog(ledger.accepted(ledger.parsed_records(log, ledger.BALANCE_COLUMNS)), width)
    changelog.write.parquet(f"{out}/changelog")
    written = spark.read.parquet(f"{out}/changelog").select(*BALANCE_ROW_SCHEMA.fieldNames())
    bounds = written.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        step = (hi - lo) // batches + 1
        for b in range(batches):
            part = written.filter((F.col("seq") >= lo + b * step) & (F.col("seq") < lo + (b + 1) * step))
            sinks.write_batch(sinks.newest_per_key(part, ["key"], ["seq"]), f"{out}/snapshot", b)
    return sinks.read_snapshot(spark, f"{out}/snapshot", BALANCE_ROW_SCHEMA, ["key"], ["seq"])


def run_compaction(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Write each key's newest record (tombstones kept) to ``out``; returns it read back."""
    tables.compact(read_log(spark, log_path)).write.parquet(out)
    return read_log(spark, out).select("seq", "key", "value", "ts")


def run_resume_from_store(
    spark: SparkSession, base: str, out: str, app_id: str = reports.BALANCE_APP, topic: str = "transaction_log"
) -> DataFrame:
    """Restore saved balances, apply only transactions past the commit, commit again.

    Writes ``balances``, the ``rejects`` of new records and, after the
    output, a new commit row in ``commits`` at the last position processed.
    """
    commits = read_commits(spark, table_path(base, "consumer_commits"))
    position = committed_position(commits, app_id, topic)
    restored = store.restore_balances(read_log(spark, table_path(base, "balance_store_log")))
    log = after_position(read_log(spark, table_path(base, topic)), position)
    records = _validated_transactions(spark, log, out)
    sinks.write_batch(ledger.rejects(records), f"{out}/rejects", 0)
    balances = store.resume_balances(restored, ledger.balances(ledger.accepted(records)))
    balances.write.parquet(f"{out}/balances")
    last = records.agg(F.max("seq").alias("s")).first()["s"]
    generation = commits.filter((F.col("app_id") == app_id) & (F.col("topic") == topic)).agg(F.max("generation")).first()[0]
    if last is not None:
        commit = spark.range(1).select(
            F.lit(app_id).alias("app_id"),
            F.lit(topic).alias("topic"),
            F.lit(int(last)).cast("long").alias("committed_seq"),
            F.current_timestamp().alias("committed_at"),
            F.lit(generation if generation is not None else 0).cast("int").alias("generation"),
        )
        commit.select(*COMMITS_SCHEMA.fieldNames()).write.parquet(f"{out}/commits")
    return spark.read.parquet(f"{out}/balances")


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """``seq, key, value, reason`` from a job's rejects sink."""
    return sinks.read_batches(spark, f"{out}/rejects", REJECTS_SCHEMA).drop("batch_id")


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """``key, value`` keyed JSON balances a balance job published."""
    return spark.read.parquet(f"{out}/published")


# Registered forms: (spark, folder of tables) -> result.


def balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the balance job in a new run folder; returns the balances it published."""
    return run_balance_job(spark, table_path(base, "transaction_log"), sinks.run_folder(spark, "balance_job"))


def preference_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the preference count job in a new run folder; returns the counts it published."""
    return run_preference_count_job(spark, table_path(base, "preference_log"), sinks.run_folder(spark, "preference_count_job"))


def log_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted choices to a keyed log in a new run folder; returns the log read back."""
    return run_log_sink(spark, table_path(base, "preference_log"), sinks.run_folder(spark, "choice_log"))


def keyed_choice_counts(spark: SparkSession, base: str, buckets: int = BUCKETS) -> DataFrame:
    """Users per current colour, counted from an intermediate log that is stored by user."""
    folder = sinks.run_folder(spark, "keyed_choices")
    choices = preferences.project_key_value(reports.preference_log(spark, base))
    log = write_by_key(choices, folder.rsplit("/", 1)[1].replace("-", "_"), folder, buckets)
    return preferences.colour_counts(log.select("seq", F.col("key").alias("user"), F.col("value").alias("colour")))


def snapshot_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write the balance changelog in three batches; returns the newest row per account."""
    return run_snapshot_sink(spark, table_path(base, "transaction_log"), sinks.run_folder(spark, "balance_snapshot"), 3)


def no_overdraft_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Keep every account's ledger without overdrafts; refused withdrawals are written beside it."""
    out = sinks.run_folder(spark, "ledger")
    txns = ledger.accepted(ledger.parsed_records(reports.transactions(spark, base), ledger.BALANCE_COLUMNS))
    txns.select("seq", "key", "amount", "instant").write.parquet(f"{out}/accepted")
    kept, refused = controls.no_overdraft_ledger(spark.read.parquet(f"{out}/accepted"), f"{out}/segments")
    refused.write.parquet(f"{out}/refused")
    return kept


def forget_deleted_users(spark: SparkSession, base: str) -> DataFrame:
    """Write the preference log anew without the lines of deleted users; returns it read back."""
    out = sinks.run_folder(spark, "preference_log")
    log = preferences.without_deleted_users(reports.preference_log(spark, base), reports.choice_updates(spark, base))
    log.write.parquet(out)
    return read_log(spark, out)


def compact_choice_topic(spark: SparkSession, base: str) -> DataFrame:
    """Write the compacted choice topic to a new folder; returns it read back."""
    return run_compaction(spark, table_path(base, "choice_updates"), sinks.run_folder(spark, "compacted_choices"))


def balance_resume_from_store(spark: SparkSession, base: str) -> DataFrame:
    """Resume balances from saved state and the committed position; returns them."""
    return run_resume_from_store(spark, base, sinks.run_folder(spark, "balance_resume"))


def balance_store_restore(spark: SparkSession, base: str) -> DataFrame:
    """The newest saved balance per account."""
    return store.restore_balances(read_log(spark, table_path(base, "balance_store_log")))


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """Final balances as keyed JSON records."""
    bal = reports.account_balances(spark, base)
    return bal.select("key", wire.balance_json(F.col("count"), F.col("amount"), F.col("time")).alias("value"))


def balance_changelog_export(spark: SparkSession, base: str) -> DataFrame:
    """Every balance update as a keyed JSON record."""
    log = reports.balance_changelog(spark, base)
    return log.select("seq", "key", wire.balance_json(F.col("count"), F.col("amount"), F.col("time")).alias("value"))


def count_wire_export(spark: SparkSession, base: str) -> DataFrame:
    """Current colour counts as UTF-8 keys and 8-byte big-endian counts."""
    counts = reports.current_counts(spark, base)
    return counts.select(wire.utf8(F.col("colour")).alias("key"), wire.big_endian_long(F.col("count")).alias("value"))
