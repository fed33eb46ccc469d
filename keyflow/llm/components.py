"""Connected components of a table of links, computed with joins and aggregates.

Alternating large-star and small-star steps rewrite the links until every
node points at the smallest node it can reach. Each step is a minimum per node
(combined before the shuffle) and a join, and each round is written to a
folder, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    inner = links.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inner.union(least.toDF("high", "low"))


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is the smallest node reachable.

    ``links`` has two columns of node ids in any order. Repeated links, links
    of a node to itself and nulls are ignored; without links the result is
    empty. ``folder`` receives the tables of each round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    current.distinct().write.parquet(f"{folder}/round-0")
    state, turn = None, 0
    while True:
        current = spark.read.parquet(f"{folder}/round-{turn}")
        found = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if tuple(found) == state or not found[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        state, turn = tuple(found), turn + 1
        _small_star(_large_star(current).distinct()).distinct().write.parquet(f"{folder}/round-{turn}")
