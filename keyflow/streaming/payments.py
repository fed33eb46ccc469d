"""Settling payments from a log in which producers send payments again.

A producer gives each payment an id and may repeat it, soon or weeks later.
The first accepted record with an id is the payment. Later ones are resends: they move no money,
and those that contradict the payment are set aside. Payments and
account balances are stored tables, so a resend finds its payment however old it is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.payloads import parsed_transactions
from keyflow.sources import sinks
from keyflow.sources.logs import LOG_SCHEMA
from keyflow.streaming.seen import drop_replays

# A keyed log whose records carry the producer's id.
PAYMENT_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("txn_id", T.LongType())])

_PAYMENT = "struct<seq:bigint,key:string,amount:decimal(28,2),time:timestamp>"
_PAYMENTS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("time", T.TimestampType()),
    ]
)
_ACCOUNTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("time", T.TimestampType()),
        T.StructField("resends", T.LongType()),
    ]
)
FOLD_EVERY = 16


def start_settlement(log: DataFrame, out: str, checkpoint: str, trigger: Mapping[str, object]) -> StreamingQuery:
    """Apply each payment in a stream of ``seq, key, value, txn_id`` once.

    Batches must bring the log in order of ``seq``. A record without an id is
    a payment of its own. Every batch writes the accounts that it changes and the
    contradictions that it brings; read them with ``read_accounts`` and ``read_contradictions``.
    """
    accepted = parsed_transactions(log).filter(F.col("outcome") == "accepted")
    rows = drop_replays(accepted.select("seq", "key", "amount", F.col("instant").alias("time"), "txn_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _settle(batch, out, batch_id)
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _settle(batch: DataFrame, out: str, batch_id: int) -> None:
    spark = batch.sparkSession
    if batch_id and batch_id % FOLD_EVERY == 0:
        sinks.fold_snapshot(spark, f"{out}/payments", _PAYMENTS, ["txn_id"], upto=batch_id - 1)
        sinks.fold_snapshot(spark, f"{out}/accounts", _ACCOUNTS, ["key"], upto=batch_id - 1)
    record = F.struct("seq", "key", "amount", "time")
    named = batch.filter(F.col("txn_id").isNotNull())
    known = sinks.read_snapshot(spark, f"{out}/payments", _PAYMENTS, ["txn_id"], before=batch_id)
    first = named.groupBy("txn_id").agg(F.min_by(record, "seq").alias("first"))
    payments = first.join(known.select("txn_id", record.alias("known")), "txn_id", "left")
    new = payments.filter(F.col("known").isNull()).select("txn_id", "first.*")
    new = spark.read.schema(_PAYMENTS).parquet(sinks.write_batch(new, f"{out}/payments", batch_id))

    payment = F.coalesce("known", "first").cast(_PAYMENT).alias("payment")
    resends = named.join(payments.select("txn_id", payment), "txn_id").filter(F.col("seq") != F.col("payment.seq"))
    differs = ~F.struct("key", "amount", "time").eqNullSafe(F.struct("payment.key", "payment.amount", "payment.time"))
    contradictions = resends.filter(differs).select(
        "txn_id", "seq", "key", "amount", "time", F.col("payment.seq").alias("payment_seq")
    )
    sinks.write_batch(contradictions, f"{out}/contradictions", batch_id)

    none, no_time = F.lit(0), F.lit(None).cast("timestamp").alias("time")
    changes = (
        new.select("key", F.lit(1).alias("count"), "amount", "time", none.alias("resends"))
        .union(batch.filter(F.col("txn_id").isNull()).select("key", F.lit(1), "amount", "time", none))
        .union(resends.select("payment.key", none, none.cast("decimal(28,2)"), no_time, F.lit(1)))
        .groupBy("key").agg(*_totals())
    )
    touched = changes.select("key")
    before = sinks.read_snapshot(spark, f"{out}/accounts", _ACCOUNTS, ["key"], before=batch_id).join(touched, "key", "left_semi")
    accounts = changes.unionByName(before).groupBy("key").agg(*_totals())
    sinks.write_batch(accounts, f"{out}/accounts", batch_id)


def _totals() -> list[Column]:
    return [
        F.sum("count").cast("bigint").alias("count"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.max("time").alias("time"), F.sum("resends").cast("bigint").alias("resends"),
    ]


def read_accounts(spark: SparkSession, out: str) -> DataFrame:
    """``key, count, amount, time, resends`` of every account with a payment."""
    return sinks.read_snapshot(spark, f"{out}/accounts", _ACCOUNTS, ["key"])


def read_contradictions(spark: SparkSession, out: str) -> DataFrame:
    """Resends that differ from their payment in account, amount or time."""
    schema = T.StructType([*_PAYMENTS.fields, T.StructField("payment_seq", T.LongType())])
    return sinks.read_batches(spark, f"{out}/contradictions", schema).drop("batch_id")
