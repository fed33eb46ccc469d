"""Collocations against a plain count of all phrases, on small generated texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import collocations as co


def by_counting(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    result = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        rows = []
        for p, a in found.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            around = [n for q, n in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * n >= 80 * a for n in around):
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "of", "The", "New", "York", "city", "ß", "naïve", "ÄB", "a", "x y"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\x0b", "?"]
    rows = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(60)):
            word = rng.choice(words[: rng.choice([4, 8, 41])])
            parts += ["new york city" if word == "York" else word, rng.choice(marks)]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(parts)))
    return rows


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_equals_plain_counting(spark, tasks):
    rows = texts(tasks, 400) + [("en", None), ("en", ""), (None, " . "), ("fr", "once only")] + [("en", "the the the the the the")] * 50
    rows += [("en", "Very long text the of " * 20_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        got = sorted(tuple(r) for r in co.collocations(spark, df, 10, 50).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == by_counting(rows, 10, 50)
    assert len(got) > 100


def test_sorting_finds_every_shared_prefix():
    rng = np.random.default_rng(3)
    codes = rng.zipf(1.5, 5000) % 50
    first = np.arange(len(codes) - 4)
    size = rng.integers(1, 5, len(first))
    want = Counter(tuple(codes[p : p + k]) for p, m in zip(first, size) for k in range(1, m + 1))
    for least in (1, 7):
        got = {}
        for where, n_words, counts in co.counted_prefixes(codes, first, size, least):
            got |= {tuple(codes[p : p + n_words]): int(n) for p, n in zip(where, counts)}
        assert got == {p: n for p, n in want.items() if n >= least}


def test_empty_table(spark):
    assert co.collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
