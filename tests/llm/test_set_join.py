"""The set join against a comparison of all pairs, on small generated texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from keyflow.llm.set_join import linked_documents, part_keys


def brute_force(rows, size=3, percent=90):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    parent = {d: d for d in sets}

    def find(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("percent", [90, 70])
def test_components_equal_those_of_all_pairs(spark, percent):
    rng = random.Random(percent)
    rows, doc_id = [], 0
    boilerplate = [f"b{i}" for i in range(12)]
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 30, 60, 150]))]
        for _ in range(rng.choice([1, 4, 15])):
            words = edited(rng, base, rng.choice([0, 0, 1, 1, 2, 5]))
            if rng.random() < 0.3:
                words += boilerplate
            if rng.random() < 0.2:
                words = words[: int(len(words) * 0.93)]
            rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
            doc_id += 1
    odd = [None, "", " \n\t", "One", "one", "one two", "ONE  two", "one two", "x " * 5000]
    rows += [(doc_id + i, t) for i, t in enumerate(odd)]
    rng.shuffle(rows)
    got = linked_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, percent=percent)
    assert len(got) == len(rows)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string, component_id string"
    assert linked_documents(spark, spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g"
    rows = [(5, text, "x"), (5, text, "x"), (3, text, "y"), (None, text, "z")]
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in linked_documents(spark, spark.createDataFrame(rows, schema)).collect())
    assert got == [("3", 5, 3), ("5", 5, 3), ("5", 5, 3), ("None", 5, None)]


def test_long_lists_with_near_copies_of_one_text(spark, monkeypatch):
    """Many copies with edits of their own, some too far from the text they share to link to it."""
    monkeypatch.setattr("keyflow.llm.set_join.LONG_LIST", 4)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(edited(rng, base, rng.choice([0, 1, 1, 2, 3, 4])))) for i in range(70)]
    rows += [(100 + i, " ".join(base[: 60 + i])) for i in range(15)]
    got = linked_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_index_keeps_linked_sets_together_and_others_apart():
    """All shingles are frequent here, so any two sets share many of them."""
    rng = np.random.default_rng(5)
    frequent = rng.integers(1, 1 << 63, 2000, dtype=np.uint64)
    sets = [np.sort(rng.choice(frequent, rng.integers(100, 400), replace=False)) for _ in range(100)]
    seen = [set(part_keys(s, 90)[0].tolist()) for s in sets]
    assert sum(bool(a & b) for i, a in enumerate(seen) for b in seen[:i]) < 10
    for whole, keys in zip(sets, seen):
        smaller = np.sort(rng.choice(whole, -(-len(whole) * 9 // 10), replace=False))
        assert keys & set(part_keys(smaller, 90)[0].tolist())
