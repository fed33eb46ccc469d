"""Items planted in generated documents are found, and nothing else is."""

from __future__ import annotations

import random

from keyflow.llm import benchmark_overlap as bo

COLUMNS = "doc_id long, text string, matches string"


def words(rng, n):
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(4000)}" for _ in range(n)]


def test_planted_items(spark, monkeypatch):
    rng = random.Random(4)
    items = []
    for i in range(60):
        question, answer = " ".join(words(rng, rng.randrange(8, 40))), " ".join(words(rng, rng.randrange(3, 12)))
        items.append((i, f"{question.capitalize()}. {answer}."))
    items += [(100, None), (101, ""), (102, "one"), (103, items[0][1])]
    documents, planted = [], set()
    for d in range(300):
        text = words(rng, rng.randrange(0, 900))
        if d % 3 == 0:
            item = rng.randrange(60)
            at = rng.randrange(len(text) + 1)
            text[at:at] = items[item][1].upper().split() if d % 2 else items[item][1].split()
            planted.add((d, item))
        if d % 3 == 1:  # a question without its answer is no contamination
            text += items[rng.randrange(60)][1].split(". ")[0].split()
        documents.append((d, " ".join(text), "x"))
    documents += [(1000, None, "x"), (1001, "", "x")]
    planted |= {(d, 103) for d, i in planted if i == 0}
    docs = spark.createDataFrame(documents, COLUMNS)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in bo.contaminations(docs, tests).collect()} == planted
    clean = bo.clean_documents(docs, tests)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _, _ in documents} - {d for d, _ in planted}
    monkeypatch.setattr(bo, "INDEX_ITEMS", 25)  # a test too large for one index
    assert {(r.doc_id, r.item_id) for r in bo.contaminations(docs, tests).collect()} == planted


def test_block_maxima_open_every_block_above_the_threshold():
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, 25)) + ". " + " ".join(words(rng, 5))) for i in range(40)]
    index = bo.build_index(items)
    for _ in range(50):
        text = words(rng, 60) + items[rng.randrange(40)][1].split()[: rng.randrange(30)]
        passage = bo.terms(" ".join(text))[: index.window]
        numbers = bo.np.array([index.vocabulary.get(w, 0) for w in passage])
        opened = {b for _, b in index.open_blocks(numbers, bo.np.arange(len(passage)) // (index.window // 2)).tolist()}
        for item, weights in enumerate(index.weights):
            if sum(w for t, w in weights.items() if t in set(numbers.tolist())) >= bo.THRESHOLD:
                assert item // bo.BLOCK_ITEMS in opened


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], COLUMNS), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c", "x")], COLUMNS)
    assert bo.contaminations(no_docs, no_items).count() == 0
    assert bo.clean_documents(some, no_items).count() == 1
