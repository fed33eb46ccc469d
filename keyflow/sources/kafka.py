"""Kafka topics as keyed logs, and keyed records back to Kafka.

A topic read through Spark's Kafka source has ``key`` and ``value`` as
bytes, plus ``topic``, ``partition``, ``offset`` and ``timestamp``. The log
shape used throughout keyflow is ``seq, key, value, ts``: the offset is the
position and the broker timestamp is the arrival time. Offsets order one
partition only. Balances do not depend on order, and streams that keep state
per record key need only the order within a key. A job that needs one order
over all records needs a topic with a single partition.

The Kafka connector jar must be on the classpath (``spark.jars.packages``);
the shaping functions below work on any DataFrame with the source's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_log(records: DataFrame) -> DataFrame:
    """Kafka source rows as a log: ``seq = offset``, UTF-8 key and value, ``ts = timestamp``."""
    return records.select(
        F.col("offset").cast("long").alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def read_topic(
    spark: SparkSession, servers: str, topic: str, stream: bool = True, max_records: int = 10_000_000
) -> DataFrame:
    """Read a topic from its earliest offset when the query has no saved position.

    A micro-batch takes at most ``max_records`` records.
    """
    reader = spark.readStream if stream else spark.read
    records = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if stream:
        records = records.option("maxOffsetsPerTrigger", str(max_records))
    return as_log(records.load())


def as_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keyed rows as Kafka records: UTF-8 bytes for key and value."""
    return df.select(F.encode(F.col(key), "UTF-8").alias("key"), F.encode(F.col(value), "UTF-8").alias("value"))


def write_topic(
    df: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "update", every: str = "0 seconds"
) -> StreamingQuery:
    """Write a stream of keyed rows to a topic until the query is stopped.

    Spark's Kafka sink delivers at least once: after a failure a batch can
    be written again. Records carry absolute values (a balance, a count) and
    are written in order per key, so a consumer that keeps the newest is unaffected.
    """
    return (
        as_records(df)
        .writeStream.format("kafka")
        .outputMode(mode)
        .trigger(processingTime=every)
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
