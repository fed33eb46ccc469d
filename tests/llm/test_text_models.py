"""Quality measures by hand-counted values, and models on small generated texts."""

from __future__ import annotations

import random

import numpy as np

from keyflow.llm import language_id, ngrams, quality_rules, quality_votes


def test_measures():
    assert quality_rules.measure(None) == (0, 0, 0, 0, 0, True)
    assert quality_rules.measure("a b é#\n \nx\nx") == (4, 7, 1, 1, 0, True)
    once = [f"w{i}" for i in range(30)]
    assert quality_rules.measure(" ".join(once + once[:8]))[4:] == (16, True)
    assert quality_rules.measure(" ".join(once + once[:7]))[4:] == (0, False)


def test_models_tell_generated_texts_apart(spark):
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !"), (1, text("abcde")), (2, text("vwxyz"))], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(odd, language_id.train(docs)).collect()}
    assert found == {900: "und", 901: "und", 902: "und", 1: "ab", 2: "vw"}
    scores = {r.doc_id: r.score for r in quality_votes.score(odd, quality_votes.train(docs, docs)).collect()}
    assert scores[1] > 0.9 > 0.1 > scores[2] and all(0 <= s <= 1 for s in scores.values())


def test_ngrams_between_blocks_are_counted(monkeypatch):
    text = "Some words, and -- others; " * 9
    whole = [ngrams.gram_counts(text, 3, 13, fold) for fold in (None, ngrams.letters_only)]
    assert whole[0].sum() == 3 * len(text) - 3
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(ngrams, "BLOCK", size)
        for fold, counts in zip((None, ngrams.letters_only), whole):
            assert np.array_equal(ngrams.gram_counts(text, 3, 13, fold), counts)
    assert not ngrams.gram_counts("", 3, 13, ngrams.letters_only).any()


def test_every_language_is_learned(spark):
    rows = [(i, chr(0x4E00 + i) * 9, f"l{i:03}") for i in range(520)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == [lang for _, _, lang in rows]
