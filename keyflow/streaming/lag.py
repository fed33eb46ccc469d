"""Consumer lag kept current while logs and commits stream in, in any order.

Records are counted per range of positions. A batch stores its positions in
the folders of their ranges and counts the touched ranges anew, so copies and
late records are counted right. The lag of a commit is the sum over the ranges
above it and a look into the one range that it cuts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources import sinks
from keyflow.sources.logs import COMMITS_SCHEMA

# Positions counted together.
RANGE = 1 << 20
FOLD_EVERY = 16

_POSITIONS = T.StructType().add("seq", "long").add("ts", "timestamp").add("topic", "string").add("range", "long")
_RANGES = T.StructType().add("topic", "string").add("range", "long").add("n", "long").add("oldest", "timestamp")
_LAGS = T.StructType().add("app_id", "string").add("topic", "string").add("pending", "long").add("oldest_pending", "timestamp")
_NEWEST_COMMIT = ["generation", "committed_at", "committed_seq"]


def start_consumer_lag(
    logs: Mapping[str, DataFrame], commits: DataFrame, out: str, checkpoint: str, trigger: Mapping[str, object]
) -> StreamingQuery:
    """Publish the lag of every application after each batch; read it with ``read_lag``.

    ``logs`` maps a topic to its log as a stream, ``commits`` is a stream of
    commit rows. An application's current commit has the highest generation, then
    the latest time, then the largest position.
    """
    no_commit = [F.lit(None).cast(f.dataType).alias(f.name) for f in COMMITS_SCHEMA if f.name != "topic"]
    events = commits.select("topic", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"), *[
        f.name for f in COMMITS_SCHEMA if f.name != "topic"
    ])
    for topic, log in logs.items():
        events = events.union(log.select(F.lit(topic), "seq", "ts", *no_commit))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _count(batch.filter("seq is not null"), out, batch_id)
            _commit(batch.filter("seq is null"), out, batch_id)
        finally:
            batch.unpersist()
        if batch_id and batch_id % FOLD_EVERY == 0:
            sinks.fold_snapshot(batch.sparkSession, f"{out}/ranges", _RANGES, ["topic", "range"], upto=batch_id)
            sinks.fold_snapshot(batch.sparkSession, f"{out}/commits", COMMITS_SCHEMA, ["app_id", "topic"], _NEWEST_COMMIT, upto=batch_id)
        sinks.write_batch(_lags(batch.sparkSession, out, batch_id), f"{out}/lag", batch_id)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _in_ranges(spark: SparkSession, out: str, ranges: DataFrame) -> DataFrame:
    """The stored ``topic, range, seq, ts`` of the given ranges; only their folders are opened."""
    root = f"{out}/positions"
    folders = [f"{root}/topic={r.topic}/range={r.range}" for r in ranges.select("topic", "range").distinct().collect()]
    folders = [f for f in folders if sinks.exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], _POSITIONS)
    return spark.read.schema(_POSITIONS).option("basePath", root).parquet(*folders)


def _count(records: DataFrame, out: str, batch_id: int) -> None:
    spark = records.sparkSession
    placed = records.select("seq", "ts", "topic", F.floor(F.col("seq") / RANGE).alias("range"))
    # A batch that is written twice after a crash stores copies, which count once.
    placed.write.mode("append").partitionBy("topic", "range").parquet(f"{out}/positions")
    stored = _in_ranges(spark, out, placed).select("topic", "range", "seq", "ts").distinct()
    counts = stored.groupBy("topic", "range").agg(F.count("*").alias("n"), F.min("ts").alias("oldest"))
    sinks.write_batch(counts, f"{out}/ranges", batch_id)


def _commit(commits: DataFrame, out: str, batch_id: int) -> None:
    rows = commits.select(*COMMITS_SCHEMA.fieldNames())
    sinks.write_batch(sinks.newest_per_key(rows, ["app_id", "topic"], _NEWEST_COMMIT), f"{out}/commits", batch_id)


def _lags(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """``app_id, topic, pending, oldest_pending`` of all current commits."""
    commits = sinks.read_snapshot(spark, f"{out}/commits", COMMITS_SCHEMA, ["app_id", "topic"], _NEWEST_COMMIT, before=batch_id + 1)
    commits = commits.select("app_id", "topic", "committed_seq", F.floor(F.col("committed_seq") / RANGE).alias("range"))
    ranges = sinks.read_snapshot(spark, f"{out}/ranges", _RANGES, ["topic", "range"], before=batch_id + 1)

    # Ranges above each cut range, by one window over a row per range.
    cuts = commits.select("topic", "range", F.lit(0).alias("n"), F.lit(None).cast("timestamp").alias("oldest")).distinct()
    above = Window.partitionBy("topic").orderBy(F.desc("range")).rangeBetween(Window.unboundedPreceding, -1)
    per_range = ranges.union(cuts).groupBy("topic", "range").agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))
    whole = per_range.select("topic", "range", F.sum("n").over(above).alias("n"), F.min("oldest").over(above).alias("oldest"))

    inside = _in_ranges(spark, out, commits).select("topic", "range", "seq", "ts").distinct()
    part = commits.join(inside, ["topic", "range"]).filter(F.col("seq") > F.col("committed_seq"))
    part = part.groupBy("app_id", "topic").agg(F.count("*").alias("n_part"), F.min("ts").alias("oldest_part"))
    zero = F.lit(0)
    return commits.join(whole, ["topic", "range"]).join(part, ["app_id", "topic"], "left").select(
        "app_id", "topic", (F.coalesce("n", zero) + F.coalesce("n_part", zero)).cast("bigint").alias("pending"),
        F.least("oldest", "oldest_part").alias("oldest_pending"),
    )


def read_lag(spark: SparkSession, out: str) -> DataFrame:
    """``app_id, topic, pending, oldest_pending`` as of the last batch."""
    newest = sinks.newest_batch(spark, f"{out}/lag")
    return spark.read.schema(_LAGS).parquet(newest) if newest else spark.createDataFrame([], _LAGS)
