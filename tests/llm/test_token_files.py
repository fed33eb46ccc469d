"""Token files hold exactly what the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflow.llm import token_files as tf


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(vocabulary):
    rng = random.Random(5)
    parts = ["a", "Word", "don't", " ", "  ", "\n", "\t", " \n", "é", "12", "...", " ", " ", "<|endoftext|>", "\x1c", "日本", "\r\n", "'s", " naïve,", " Übung", "×", "end!", "t.", ";"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in tf.Encoder(vocabulary).encode(texts)] == expected


def test_words_are_encoded_once_whatever_mark_follows(vocabulary):
    encoder = tf.Encoder(vocabulary)
    encoder.encode(["One two three four"])
    before = len(encoder.known)
    encoder.encode(["One, two, three, four,"])
    assert len(encoder.known) == before + 1


def test_forgetting_pieces_changes_no_ids(vocabulary, monkeypatch):
    texts = ["One, two. Three", "", "two four\n", "naïve One!"] * 2
    expected = tf.Encoder(vocabulary).encode(texts)
    monkeypatch.setattr(tf, "_REMEMBERED", 3)
    encoder = tf.Encoder(vocabulary)
    assert [encoder.encode([t])[0] for t in texts] == expected


def test_files_in_order_with_starts_and_checksums(spark, vocabulary, scratch):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("the of worder hat\n".split(" "), k=rng.randrange(60))), "x") for i in range(300)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 40_000, "x")]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = {r.doc_id: r for r in tf.written_and_checked(spark, documents, vocabulary, 2).collect()}
    assert len(got) == len(rows)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for doc_id, text, _ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    tf.write_tokens(documents, vocabulary, f"{scratch}/t", 2)
    plan = tf.read_tokens(spark, f"{scratch}/t").select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "tokens" not in plan.split("ReadSchema")[1].replace("n_tokens", "").split(">")[0]


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tf.written_and_checked(spark, empty, vocabulary, 2).count() == 0
