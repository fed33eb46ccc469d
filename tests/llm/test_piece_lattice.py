"""Paths against a plain Viterbi search, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from keyflow.llm import piece_lattice as pl


@pytest.fixture(scope="module")
def pieces():
    return pl.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain_score(word, pieces):
    """The best sum of scores over all ways to cut a word."""
    worst = min(s for _, s in pieces.scored.values()) - pl.UNKNOWN_PENALTY
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            piece = word[start:end]
            score = pieces.scored[piece][1] if piece in pieces.scored else worst if end - start == 1 else float("-inf")
            best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_paths_have_the_best_score(spark, pieces):
    rng = random.Random(3)
    words = {"▁" + "".join(rng.choices("etaonirshdlu.,é日\n🙂", k=rng.randrange(1, 14))) for _ in range(300)} | {"▁", "▁▁▁x"}
    table = spark.createDataFrame([(0, i, w) for i, w in enumerate(sorted(words))], "group long, number int, word string")
    got = pl.best_paths(table, pieces).collect()
    worst = min(s for _, s in pieces.scored.values()) - pl.UNKNOWN_PENALTY
    scores = {i: s for i, s in pieces.scored.values()}
    found = {"".join(pieces.texts[i] if i >= 0 else chr(-i) for i in r.path): r.path for r in got}
    assert found.keys() == words
    for word, path in found.items():
        assert sum(scores.get(i, worst) for i in path) == pytest.approx(plain_score(word, pieces), abs=1e-3)


def test_long_words_are_solved_whole(spark, pieces):
    texts = ["information" * 40, "one\nword\na\nline\n" * 30, "日本語" * 90 + "international" * 20]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    worst = min(s for _, s in pieces.scored.values()) - pl.UNKNOWN_PENALTY
    scores = {i: s for i, s in pieces.scored.values()}
    encoded = pl.encode(spark, rows, pieces)
    assert {r.doc_id: r.text for r in pl.decode(encoded, pieces).collect()} == dict(enumerate(texts))
    for r in encoded.collect():
        # A character without a piece has one id for each of its bytes.
        spelled = [i for i in r.tokens if i not in scores]
        unknown = sum(c not in pieces.scored for c in texts[r.doc_id]) if spelled else 0
        got = sum(scores[i] for i in r.tokens if i in scores) + unknown * worst
        assert got == pytest.approx(plain_score("▁" + texts[r.doc_id], pieces), abs=0.02)


def test_both_searches_agree(spark, pieces):
    rng = random.Random(4)
    rows = [(i % 3, i, "".join(rng.choices("▁etaonirsh\n日", k=rng.randrange(1, 30)))) for i in range(300)]
    words = spark.createDataFrame(rows, "group long, number int, word string")
    costs, unknown = pl._costs(pieces)
    starts = pl.beginnings(pieces)
    assert {r.number: r.path for r in pl.best_paths(words, pieces).collect()} == {
        i: pl.long_path(word, costs, unknown, starts) for _, i, word in rows
    }


def test_words_are_cut_only_where_no_piece_reaches(spark, pieces):
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaonirsh.,$(\n1é日", k=rng.randrange(1, 60))) for _ in range(200)]
    costs, unknown = pl._costs(pieces)
    starts = pl.beginnings(pieces)
    encoded = pl.encode(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces)
    for r in encoded.collect():
        whole = pl.long_path("▁" + texts[r.doc_id], costs, unknown, starts)
        spelled = [[i] if i >= 0 else [pieces.bytes[b] for b in chr(-i).encode()] for i in whole]
        assert r.tokens == sum(spelled, [])


def test_paths_are_found_without_a_shuffle(spark, pieces):
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = pl.encode(spark, rows, pieces)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_round_trip(spark, pieces, monkeypatch):
    monkeypatch.setattr(pl, "GROUP_BYTES", 500)
    rng = random.Random(9)
    parts = ["the", "worder", " ", "  ", "\n", "É", "🙂", "\t", "x" * 450, "日本", "0", "..."]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(25))), "x") for i in range(120)]
    rows += [(900, None, "x"), (901, "", "x"), (902, " ", "x"), (903, "word " * 20_000, "x"), (5, rows[5][1], "x")]
    encoded = pl.encode(spark, spark.createDataFrame(rows, "doc_id long, text string, tokens string"), pieces)
    texts = {r.doc_id: r.text for r in pl.decode(encoded, pieces).collect()}
    assert texts == {i: t or "" for i, t, _ in rows}
    assert encoded.count() == len(rows)


def test_empty_table(spark, pieces):
    assert pl.encode(spark, spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0
