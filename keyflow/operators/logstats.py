"""Reports about logs themselves: key skew, arrival delay, retries, consumer lag,
and sketch-based estimates over accepted transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.times import utc_day
from keyflow.operators.running import chunk_width, running_aggregates
from keyflow.sources.logs import distinct_records


def key_skew_report(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``key, records, share`` for non-null keys holding at least ``min_share`` of records.

    The denominator counts every record, null keys included. It is a scalar
    subquery over the per-key counts, so it reuses their shuffle instead of
    counting the log again.
    """
    per_key = records.groupBy("key").agg(F.count("*").alias("records"))
    total = per_key.agg(F.sum("records")).scalar()
    share = F.col("records") / total
    return (
        per_key.filter(F.col("key").isNotNull())
        .withColumn("share", share.cast("double"))
        .filter(F.col("share") >= F.lit(min_share))
    )


def arrival_delay_stats(txns: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """``day, records, over_hour, max_delay_ms`` per UTC day of broker arrival.

    delay = broker time (cut to milliseconds) minus the transaction instant.
    """
    delay = F.unix_millis(F.col("ts")) - F.unix_millis(F.col("instant"))
    return (
        txns.withColumn("delay", delay)
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("delay") > hour_ms).cast("bigint").alias("over_hour"),
            F.max("delay").cast("bigint").alias("max_delay_ms"),
        )
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """``key, value, records, first_seq, last_seq`` for (key, payload) pairs seen twice or more.

    ``records`` must already hold one row per ``seq``; producer retries carry
    the same key and payload under a new ``seq``.
    """
    return (
        records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count("*").alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(F.col("records") >= 2)
    )


def approx_distinct_accounts(txns: DataFrame, lg_k: int = 16) -> DataFrame:
    """``accounts``: HyperLogLog sketch estimate of distinct accounts.

    A DataSketches HLL sketch with 2^``lg_k`` buckets (relative standard
    error about 1.04 / 2^(lg_k/2), 0.4% at 16) is built per task and merged,
    in fixed memory whatever the number of accounts. Spark keeps the sketch
    as one binary buffer, which stays fast at this precision; the
    ``approx_count_distinct`` buffer has one column per register word.
    """
    key = F.concat(F.lit("="), F.col("key"))  # sketches skip empty text, which is a key too
    return txns.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("accounts"))


def approx_amount_percentiles(
    txns: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``p, amount``: Greenwald-Khanna percentiles; rank error at most 1/``accuracy``."""
    est = txns.agg(F.percentile_approx("amount", list(ps), accuracy).alias("a"))
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("a").alias("amount"))
        )
    ).select(F.col("p").cast("double").alias("p"), F.col("amount").cast("decimal(28,2)").alias("amount"))


def heavy_accounts(txns: DataFrame, min_share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """``key, records`` for accounts holding at least about ``min_share`` of transactions.

    Counts per account aggregate partially on the map side, so the shuffle
    carries one row per account and task. The cut sits at
    ``min_share * (1 - slack / 2)`` of the total, so every account at or above
    ``min_share`` is kept and none below ``min_share * (1 - slack)``.
    """
    per_key = txns.groupBy("key").agg(F.count("*").alias("records"))
    total = per_key.agg(F.sum("records")).scalar()
    return per_key.filter(F.col("records") >= total * F.lit(min_share * (1 - slack / 2)))


def consumer_lag(commits: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """``app_id, topic, pending, oldest_pending`` for each current commit.

    ``logs`` maps a topic name to its log; copies of a record count once. Each
    log is read from its lowest committed position on. Commits take their
    place among the records, and one running count from the newest record
    down gives every commit the number of records after it. A record is
    handled once, however many applications read its log, and no task holds a
    whole log. A commit on an unknown topic has nothing pending.
    """
    marks = commits.select(
        "topic", (-F.col("committed_seq")).alias("place"), F.lit(0).alias("kind"), "app_id",
        F.lit(None).cast("int").alias("record"), F.lit(None).cast("timestamp").alias("ts"),
    )
    events, places = marks, marks.select("place")
    for topic, log in logs.items():
        lowest = commits.filter(F.col("topic") == topic).agg(F.min("committed_seq")).scalar()
        past = log.filter(F.col("seq") > lowest)
        places = places.union(past.select(-F.col("seq")))
        events = events.union(
            distinct_records(past.select("seq", "ts")).select(
                F.lit(topic), -F.col("seq"), F.lit(1), F.lit(None).cast("string"), F.lit(1), "ts"
            )
        )
    counted = running_aggregates(
        events,
        ["topic"],
        ["place", "kind"],
        chunk_width(places, "place"),
        {"pending": ("count", "record"), "oldest_pending": ("min", "ts")},
        seq="place",
    )
    return counted.filter("kind = 0").select("app_id", "topic", F.col("pending").cast("bigint").alias("pending"), "oldest_pending")
