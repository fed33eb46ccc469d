"""Chunked running aggregates against a plain per-key scan.

The rows are made up: one hot key holds most of them, as a busy account or
a shared user would.
"""

from __future__ import annotations

import random
from itertools import accumulate

from keyflow.operators.running import chunk_width, previous_value, running_aggregates


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * 8 + ["k1", "k2", "k3"]
    seqs = rnd.sample(range(10 * n), n)
    return [(s, rnd.choice(keys), rnd.randint(-50, 50), rnd.choice(["r", "g", None])) for s in seqs]


def _brute(rows):
    out = {}
    by = {}
    for s, k, v, c in sorted(rows):
        by.setdefault(k, []).append((s, v, c))
    for k, items in by.items():
        sums = list(accumulate(v for _, v, _ in items))
        maxes = list(accumulate((v for _, v, _ in items), max))
        for i, (s, v, c) in enumerate(items):
            prev_max = maxes[i - 1] if i else None
            prev_c = items[i - 1][2] if i else None
            out[s] = (sums[i], i + 1, maxes[i], prev_max, prev_c)
    return out


def test_running_matches_scan_for_any_chunk_width(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long, c string")
    want = _brute(rows)
    for width in (1, 7, 50, 10_000):
        inc = running_aggregates(df, ["key"], ["seq"], width, {"s": ("sum", "v"), "n": ("count", "v"), "m": ("max", "v")})
        exc = running_aggregates(df, ["key"], ["seq"], width, {"pm": ("max", "v")}, inclusive=False)
        prev = previous_value(df, ["key"], ["seq"], width, "c", "pc")
        got_inc = {r["seq"]: (r["s"], r["n"], r["m"]) for r in inc.collect()}
        got_exc = {r["seq"]: r["pm"] for r in exc.collect()}
        got_prev = {r["seq"]: r["pc"] for r in prev.collect()}
        assert got_inc == {s: w[:3] for s, w in want.items()}
        assert got_exc == {s: w[3] for s, w in want.items()}
        assert got_prev == {s: w[4] for s, w in want.items()}


def test_chunk_width_bounds_rows_per_chunk(spark):
    df = spark.range(0, 100_000, 10).withColumnRenamed("id", "seq")
    width = spark.range(1).select(chunk_width(df, rows_per_chunk=1000)).first()[0]
    assert 9_000 <= width <= 11_000


def test_a_distant_position_does_not_widen_chunks(spark):
    rows = spark.range(99_999).union(spark.createDataFrame([(10**15,)], "id long")).withColumnRenamed("id", "seq")
    width = spark.range(1).select(chunk_width(rows, rows_per_chunk=1000)).first()[0]
    assert 900 <= width <= 1100
