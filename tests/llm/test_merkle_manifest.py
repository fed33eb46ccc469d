"""The manifest against trees that are built node by node in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from keyflow.llm import merkle_manifest as mm


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The root of the given digests, and each one's siblings level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        next_nodes, next_members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for i in members[at + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            next_nodes.append(sha(*run))
            next_members.append([i for m in members[at : at + 16] for i in m])
        nodes, members = next_nodes, next_members
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for doc_id, source, text in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, text), doc_id))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = [grow([t[2] for t in sorted(trees[s], key=lambda t: t[:3])]) for s in names]
    root, upper = grow([g[0] for g in grown])
    result = []
    for s, (subroot, proofs), above in zip(names, grown, upper):
        result += [(t[3], t[2], subroot, root, proof + above) for t, proof in zip(sorted(trees[s], key=lambda t: t[:3]), proofs)]
    return sorted(result, key=repr)


def rows_of_sizes(sizes):
    return [(i * 7, source, f"Text {i} ü") for source, (first, n) in sizes.items() for i in range(first, first + n)]


@pytest.mark.parametrize(
    "rows",
    [
        rows_of_sizes({"a": (0, 300), "b": (1000, 16), None: (2000, 17), "": (3000, 1), "é": (4000, 2)}),
        rows_of_sizes({f"s{k:02}": (k * 10, 1 + k % 3) for k in range(20)}),
        [(1, "a", None), (1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (2, "a", ""), (2, "b", "long " * 50_000)],
        [(5, None, "alone")],
    ],
)
def test_equals_a_tree_built_by_hand(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    df = df.withColumn("leaf", mm.row_digest(F.col("doc_id"), F.col("text"))).withColumn("tree", F.lit("kept"))
    got = mm.manifest(spark, df, "source", ["doc_id"])
    checked = got.withColumn("same", mm.folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert all(r.same and r.tree == "kept" for r in checked)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in checked]
    assert sorted(found, key=repr) == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "a", f"T{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    df = df.withColumn("leaf", mm.row_digest(F.col("doc_id"), F.col("text")))
    changed = mm.row_digest(F.col("doc_id"), F.lower("text"))
    got = mm.manifest(spark, df, "source", ["doc_id"]).withColumn("root_now", mm.folded(changed, F.col("proof")))
    assert got.filter("root_now = root").count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert mm.manifest(spark, df, "source", ["doc_id"]).count() == 0
