"""Intermediate logs stored by key, so that later stages group by key without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Files that a log is spread over; each key lies in one of them.
BUCKETS = 200


def write_by_key(rows: DataFrame, table: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``rows`` (``key, seq`` and others) as a bucketed table below ``folder``; returns it read back.

    The rows are shuffled once, when they are written. Aggregates, windows and
    joins on ``key`` that read the table use its buckets as they are. ``table``
    names it in the session's catalog and must be new.
    """
    placed = rows.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key", "seq")
    placed.option("path", folder).mode("errorifexists").saveAsTable(table)
    return rows.sparkSession.table(table)
