"""A manifest of hash trees over a table: one root for all rows, and a short proof for each.

Rows are the leaves of one tree per group, such as the source they came from.
Up to 16 neighbours form a node. Conditional aggregates spread the children of
each node into 16 columns: all columns together are hashed into the node, and
leaving out a child's own column gives its siblings. The roots of the groups
are the leaves of one more tree, whose root stands for the whole table.

A proof lists, from the leaf up, what stands left and right of the row's own
digest. ``folded`` computes the root from it, so a row can be checked without
the rest of the table.

No task holds a whole group. Leaves are sorted and numbered in range
partitions, and every level is grouped by node. Each level is written to the
run's folder, so a lost executor repeats one level at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflow.sources.sinks import run_folder

FANOUT = 16
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
PROOF = "array<struct<left:string,right:string>>"


def field_text(value: Column) -> Column:
    """A value with its length in bytes before it, so that fields cannot run into each other; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The SHA-256 of the given values in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda own, near: F.sha2(F.concat(near["left"], own, near["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda near: F.concat(near["left"], near["right"])), ""), 256)


def manifest(spark: SparkSession, leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has the column ``leaf``, a row's digest. Rows with the same
    ``group`` share a tree, in ascending ``order``; a null group is one too and
    comes first. Null values of ``order`` come first, and rows that tie in it
    follow their digests, so repeated rows have places of their own. Any other
    columns are kept. A group with one row has the row's digest as its subroot.
    An empty table gives an empty result.
    """
    folder = run_folder(spark, "manifest")
    # Groups as text that sorts by bytes and is never null.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(
        name.alias("tree"), F.col("leaf").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in order]).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
    )
    levels, subroots = _grown(rows, f"{folder}/groups")
    top = subroots.select(
        F.lit("").alias("tree"), "digest", F.col("tree").alias("key"), F.struct("tree", "level", "digest").alias("row")
    )
    top_levels, root = _grown(top, f"{folder}/top")
    start = root.select("tree", "level", F.struct(F.col("digest").alias("root")).alias("above"), F.array().cast(PROOF).alias("proof"))
    groups = _proofs(top_levels, start).select(
        "row.tree", "row.level", F.struct(F.col("row.digest").alias("subroot"), "above.root").alias("above"), "proof"
    )
    return _proofs(levels, groups).select("row.*", "above.subroot", "above.root", "proof")


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """``tree, place, nodes, child``: rows numbered from 0 within their tree, beside the tree's number of rows.

    The rows are written in sorted files. A row's place is its line in the
    file, moved by the rows that its tree has in earlier files.
    """
    order = ["tree", "key", "digest"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line")
    )
    parts = stored.groupBy("tree", "file").agg(
        F.count("*").alias("n"), F.min("line").alias("first"), F.min(F.struct("key", "digest")).alias("start")
    )
    tree = W.partitionBy("tree")  # one row per file
    earlier = F.sum("n").over(tree.orderBy("start").rowsBetween(W.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "file", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")
    )
    return stored.join(parts, ["tree", "file"]).select(
        "tree", (F.col("line") + F.col("shift")).alias("place"), "nodes", F.struct("digest", "row").alias("child")
    )


def _grown(rows: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and ``tree, level, digest`` of their roots."""
    spark = rows.sparkSession
    nodes = _placed(rows, f"{folder}/leaves")
    levels, roots = [], None
    left = None
    while left is None or left > 0:
        path = f"{folder}/{len(levels)}"
        spread = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.max("nodes").alias("nodes"),
            *[F.max(F.when(F.col("place") % FANOUT == i, F.col("child"))).alias(s) for i, s in enumerate(_SLOTS)],
        )
        whole = F.sha2(F.concat(*[F.coalesce(F.col(s)["digest"], F.lit("")) for s in _SLOTS]), 256)
        digest = F.when(F.col("nodes") == 1, F.col(_SLOTS[0])["digest"]).otherwise(whole)
        spread.withColumn("digest", digest).write.parquet(path)
        level = spark.read.schema(spread.withColumn("digest", digest).schema).parquet(path)
        found = level.filter(F.col("nodes") <= FANOUT).select("tree", F.lit(len(levels)).alias("level"), "digest")
        roots = found if roots is None else roots.union(found)
        levels.append(level)
        above = level.filter(F.col("nodes") > FANOUT)
        left = above.select("tree").limit(1).count()
        nodes = above.select(
            "tree", "place", F.ceil(F.col("nodes") / FANOUT).alias("nodes"), F.struct("digest").alias("child")
        )
    return levels, roots


def _proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``row, above, proof`` of every leaf, from ``tree, level, above, proof`` of the roots down."""
    below = None
    for number in reversed(range(len(levels))):
        known = roots.filter(F.col("level") == number).select("tree", F.lit(0).cast("long").alias("place"), "above", "proof")
        known = known if below is None else known.union(below)
        texts = [F.coalesce(F.col(s)["digest"], F.lit("")) for s in _SLOTS]
        children = F.array(*[
            F.struct(
                (F.col("place") * FANOUT + i).alias("place"), F.col(s).alias("child"),
                F.struct(
                    F.concat(F.lit(""), *texts[:i]).alias("left"), F.concat(F.lit(""), *texts[i + 1 :]).alias("right")
                ).alias("near"),
            )
            for i, s in enumerate(_SLOTS)
        ])
        each = levels[number].join(known, ["tree", "place"]).select("tree", "nodes", "above", "proof", F.inline(children))
        # A tree's only leaf is its root and has no siblings.
        proof = F.when(F.col("nodes") == 1, F.col("proof")).otherwise(F.concat(F.array("near"), "proof"))
        each = each.filter(F.col("child").isNotNull()).withColumn("proof", proof)
        below = each.select("tree", "place", "above", "proof") if number else each.select("child.row", "above", "proof")
    return below
