"""Readers for keyed logs and consumer commit positions.

A log is an append-only table ``seq bigint, key string, value string, ts
timestamp``: ``seq`` is the record's position, ``ts`` the broker time. An
at-least-once copy may store a record twice; copies are wholly identical rows
with the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("committed_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("generation", T.IntegerType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of the parquet table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed log with its explicit schema; nothing is inferred."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read consumer commit positions with their explicit schema."""
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per log position: replayed copies (same ``seq``) collapse.

    Copies of a record are wholly identical rows, so whole-row ``distinct``
    removes exactly them and plans as a hash aggregate with a map-side
    pre-aggregation (``dropDuplicates`` on ``seq`` alone would keep ``first``
    of every other column and fall back to a sort-based aggregate). The row
    includes ``seq``, which is unique per record, so the shuffle spreads
    evenly whatever the key skew, and records with different ``seq`` are never
    merged, even when key and value repeat: a producer retry is a new record.
    Callers should project to the columns they need first, and parse before
    collapsing, so the shuffle carries compact typed columns.
    """
    return log.distinct()


def fail_on(df: DataFrame, outcomes: tuple[str, ...], what: str, column: str = "outcome") -> DataFrame:
    """Stop the job at the first record whose outcome is in ``outcomes``.

    For pipelines that must not run past bad input: the error names the
    outcome and the record's position. Every row passes through the check,
    so Catalyst cannot prune it.
    """
    bad = F.col(column).isin(*outcomes)
    message = F.concat(F.lit(f"{what}: "), F.col(column), F.lit(" at seq "), F.col("seq").cast("string"))
    return df.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def spread(log: DataFrame) -> DataFrame:
    """Spread a small log over every core before heavy per-record work.

    A log stored in few files yields fewer scan tasks than cores, and JSON
    decoding would run on those few. Large logs have far more splits than
    cores and pass through without a shuffle.
    """
    cores = log.sparkSession.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < cores:
        return log.repartition(cores)
    return log


def current_commits(commits: DataFrame) -> DataFrame:
    """The current commit of every (app_id, topic).

    The highest generation wins, then the latest ``committed_at``: a member of
    an old generation that commits later does not move the position back.
    Identical repeated rows collapse naturally.
    """
    order = F.struct("generation", "committed_at", "committed_seq")
    best = F.max_by(F.struct("committed_seq", "committed_at", "generation"), order)
    return (
        commits.groupBy("app_id", "topic")
        .agg(best.alias("c"))
        .select(
            "app_id",
            "topic",
            F.col("c.committed_seq").alias("committed_seq"),
            F.col("c.committed_at").alias("committed_at"),
            F.col("c.generation").alias("generation"),
        )
    )


def committed_position(commits: DataFrame, app_id: str, topic: str) -> int | None:
    """The committed ``seq`` of one application on one log, or None.

    The commits table holds a handful of rows per application, so this is a
    tiny aggregate; its result becomes a literal filter that Parquet can use
    to skip row groups of the log.
    """
    row = (
        current_commits(commits.filter((F.col("app_id") == app_id) & (F.col("topic") == topic)))
        .select("committed_seq")
        .first()
    )
    return None if row is None else int(row["committed_seq"])


def after_position(log: DataFrame, position: int | None) -> DataFrame:
    """Records past a committed position; the whole log when none is saved."""
    if position is None:
        return log
    return log.filter(F.col("seq") > F.lit(position))


def scan_from_commit(log: DataFrame, commits: DataFrame, app_id: str, topic: str) -> DataFrame:
    """Read a log from just after the application's committed position.

    With no saved position every record is read, as a consumer whose offset
    reset is ``earliest`` does. Replayed copies appear once.
    """
    position = committed_position(commits, app_id, topic)
    return distinct_records(after_position(log, position))
