"""Exact set-similarity join on word shingles, with components of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join finds every link between components without comparing
all pairs:

1. Documents with equal sets form one class, and one representative stands
   for it. Thousands of copies cost one row each.
2. A hash of the shingle deals each set into parts, more of them than linked sets of
   its size can differ in. Each difference changes one part, so linked sets
   have equal parts. In a common order they share one of their first few, and
   only those are indexed. Large parts come first: several shingles together
   rarely agree by chance, where a single one often does.
3. Entries of a list are skipped when their places in that order, the sizes of
   the sets or a small sketch of them show that too much differs.
4. In each list, every set is compared with one leading set, and the answers of
   the others follow from that comparison: sets that link to the leader are in one
   component and need no comparison with each other. In long lists, the sets
   that do not link get a new leader. What is still apart then is compared directly.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.rows import append_columns
from keyflow.llm.shingles import mix, shingle_set
from keyflow.sources.sinks import run_folder

# Parts of a set for each one that linked sets can differ in. With more, smaller parts
# are left out of the index, but all are smaller.
SPARE_PARTS = 1.3
# Words of 64 bits in a sketch.
SKETCH_WORDS = 8
# Sets without a link to their leader get another one if a list has more than this many.
LONG_LIST = 64
# Leaders that a long list gets at most.
MAX_LEADERS = 6
# Bits per document in the filter that tells tasks whose sets are needed, and its largest size.
_MEMBER_BITS = 16
_MEMBER_BYTES = 32 << 20


def differences(n: int, percent: int) -> int:
    """How many shingles can be in only one of two linked sets, if one of them has ``n``."""
    return n * (100 - percent) // percent


def part_keys(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a set: keys of its first parts, and their places in the order of all parts.

    Sets of up to 2, 4, 8, ... shingles have the same number of parts each. A
    set that can link to one of the next size is dealt into parts for both.
    """
    n = len(hashes)
    differ = differences(n, percent) if n else 0
    if not differ:  # only equal sets link
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    values, keys = mix(hashes), []
    spread = mix(hashes + np.uint64(7)) >> np.uint64(32)
    for power in range((n - 1).bit_length(), (n * 100 // percent - 1).bit_length() + 1):
        parts = int(SPARE_PARTS * differences(1 << power, percent)) + 1
        part = (spread * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(parts, np.uint64)
        np.add.at(total, part, values)
        key = mix(total + mix(np.arange(parts, dtype=np.uint64) + np.uint64(power << 32)))
        keys.append(key[np.lexsort((key, -np.bincount(part, minlength=parts)))[: differ + 1]])
    return np.concatenate(keys), np.concatenate([np.arange(len(k), dtype=np.int32) for k in keys])


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips one of, so two sketches differ in no more bits than their sets in shingles."""
    bits = 64 * SKETCH_WORDS
    flips = np.bincount((mix(hashes + np.uint64(11)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _summaries(size: int):
    """Set size, a 128-bit signature and a sketch."""

    def prepare():
        def compute(texts: pa.Array) -> list:
            sizes, first, second, sketches = [], [], [], []
            for text in texts.to_pylist():
                hashes = shingle_set(text, size)
                n = len(hashes)
                sizes.append(n)
                first.append(int(np.bitwise_xor.reduce(mix(hashes + np.uint64(1))).view(np.int64)) if n else 0)
                second.append(int(mix(hashes).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                sketches.append(sketch(hashes))
            return [sizes, first, second, sketches]

        return compute

    return prepare


def _of_members(documents: DataFrame, members: DataFrame, size: int, make: Callable[[list, list], list], schema: str) -> DataFrame:
    """Rows that ``make`` gives for the ids and shingle sets of the documents in ``members`` (one column, ``id``).

    A small bit map of the members' ids goes to every task, so texts of other
    documents are not shuffled. A few others pass by chance; join with
    ``members`` to remove them.
    """
    bits = min(64 * (members.count() * _MEMBER_BITS // 64 + 16), 8 * _MEMBER_BYTES)
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    marked = members.select(slot(F.col("id")).alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
    rows = marked.agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("set")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("set").to_numpy().view(np.uint64)
    names = [field.split()[0] for field in schema.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy().astype(np.uint64)
            wanted = pa.array((words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool))
            batch = batch.filter(wanted)
            if batch.num_rows:
                sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(make(batch.column(0), sets), names=names)

    known = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text", slot(F.col("doc_id")).alias("slot"))
    return known.mapInArrow(build, schema)


def _index_entries(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``key, id, place`` for every indexed part of the members' sets."""

    def make(ids: pa.Array, sets: list) -> list:
        keys, places = zip(*[part_keys(s, percent) for s in sets])
        owners = np.repeat(ids.to_numpy(), [len(k) for k in keys])
        return [pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners), pa.array(np.concatenate(places))]

    return _of_members(documents, members, size, make, "key long, id long, place int")


def _compare(documents: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """``a, b, shared, joint``: the sizes of intersection and union of each pair of whole sets."""

    def make(ids: pa.Array, sets: list) -> list:
        return [ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _of_members(documents, members, size, make, "id long, hashes array<long>")
    sets = sets.join(members, "id", "left_semi").dropDuplicates(["id"])
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("hashes_a"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("hashes_b"))
    shared = F.size(F.array_intersect("hashes_a", "hashes_b")).cast("long")
    sizes = F.size("hashes_a").cast("long") + F.size("hashes_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), sizes.alias("sizes")).select(
        "a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("joint")
    )


def _may_link(x: str, y: str, percent: int) -> Column:
    """False when places, sizes or sketches of two list entries show that their sets differ in too many shingles."""
    of = lambda side, name: F.col(f"{side}.{name}")
    flipped = sum(F.bit_count(of(x, "sketch")[i].bitwiseXOR(of(y, "sketch")[i])) for i in range(SKETCH_WORDS))
    least = F.greatest(flipped, F.abs(of(x, "n") - of(y, "n")), of(x, "place"), of(y, "place"))
    return least * (100 + percent) <= (of(x, "n") + of(y, "n")) * (100 - percent)


def linked_documents(
    spark: SparkSession, documents: DataFrame, size: int = 3, percent: int = 90
) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Two documents link when ``100 * intersection >=
    percent * union`` for their sets of ``size``-word shingles. Null and empty
    texts have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` are one node; each row is returned. A null ``doc_id`` links
    with nothing and has a null component.
    """
    folder = run_folder(spark, "set-join")
    documents = documents.select("doc_id", "text")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    summaries = written(
        append_columns(
            documents, ["text"], "n_shingles long, sig_a long, sig_b long, sketch array<long>", _summaries(size)
        ).drop("text"),
        "summaries",
    )

    # One representative for each class of equal sets, which have equal sketches too.
    signature = ["n_shingles", "sig_a", "sig_b"]
    usable = summaries.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = written(usable.groupBy(*signature).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")

    # The index: lists of sets with an equal part.
    of_list = Window.partitionBy("key")
    entries = _index_entries(documents, classes.select("id"), size, percent)
    met = written(entries.withColumn("entries", F.count(F.lit(1)).over(of_list)).filter("entries > 1"), "met")
    # Sets that meet others in many lists are the best leaders.
    known = classes.select("id", F.col("n_shingles").alias("n"), "sketch").join(met.groupBy("id").agg(F.count(F.lit(1)).alias("lists")), "id")
    entry = F.struct("lists", "id", "n", "place", "sketch").alias("x")
    index = written(met.join(known, "id").select("key", "entries", entry), "index")

    # One leader after another; after the first, only in lists that stay long.
    links, rows = spark.createDataFrame([], "a long, b long"), index
    for turn in range(MAX_LEADERS):
        led = rows.withColumn("y", F.max("x").over(of_list)).filter("x.id <> y.id")
        pair = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
        pairs = written(led.filter(_may_link("x", "y", percent)).select(*pair).distinct(), f"pairs-{turn}")
        found = _compare(documents, pairs, size).filter(F.col("shared") * 100 >= F.col("joint") * percent)
        found = written(found.select("a", "b"), f"links-{turn}")
        links = links.union(found)
        if found.isEmpty():
            break
        apart = led.filter(F.col("entries") > LONG_LIST).select("key", "x", *pair).join(found, ["a", "b"], "left_anti")
        apart = apart.select("key", "x", F.count(F.lit(1)).over(of_list).alias("entries"))
        rows = written(apart.filter(F.col("entries") > LONG_LIST), f"apart-{turn}")
        if rows.isEmpty():
            break

    # Sets that are connected by now need no comparison with each other.
    so_far = components(spark, links, f"{folder}/connected")
    rest = index.filter("entries > 2").withColumn("node", F.col("x.id")).join(so_far, "node", "left")
    rest = rest.select("key", "x", F.coalesce("component", "node").alias("component"))
    one, two = rest, rest.withColumnsRenamed({"x": "y", "component": "other"})
    on = (F.col("x.id") > F.col("y.id")) & (F.col("component") != F.col("other")) & _may_link("x", "y", percent)
    left = one.alias("one").join(two.alias("two"), (F.col("one.key") == F.col("two.key")) & on)
    left = written(left.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "rest")
    found = _compare(documents, left, size).filter(F.col("shared") * 100 >= F.col("joint") * percent)
    links = links.union(found.select("a", "b"))

    # Members of a class join through its representative.
    reached = components(spark, links, f"{folder}/components").select(F.col("node").alias("id"), "component")
    by_class = classes.join(reached, "id", "left").select(*signature, F.coalesce("component", "id").alias("component_id"))
    return summaries.drop("sketch").join(by_class, signature, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
