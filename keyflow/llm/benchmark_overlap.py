"""Find training documents that contain test items, with an inverted index of the items.

Every document is cut into overlapping passages, long enough that a whole item
lies inside one of them, and every passage is a query. The index holds, for
each term, its BM25 weight in each item, as a share of the score that the item
gives itself. Items are grouped in blocks, and each term also has its largest
weight per block. A block is opened only for passages whose block maxima add
up to the threshold, so no item above the threshold is missed.

Retrieved items are then verified: of the five-word sequences of the item's
question, and of its answer, at least 80 percent must occur in the passage.
The answer is the last sentence of an item; an item of one sentence is cut in
the middle.

Null and empty documents and items match nothing. Repeated items are reported
each under its own id.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.rows import append_columns

# BM25 parameters: term saturation and length normalisation.
K1 = 1.2
B = 0.75
# Share of an item's own score from which it is retrieved.
THRESHOLD = 0.6
# Share of word sequences of question and answer that must occur.
OVERLAP = 0.8
# Words in such a sequence.
SEQUENCE = 5
# Items per block of the index, and items per index; larger tests use several.
BLOCK_ITEMS = 4
INDEX_ITEMS = 20_000
# Terms in more than this share of the items are common.
_COMMON = 0.05
# Words searched at once, and documents given to a task at once.
_GROUP_WORDS = 100_000

# Capital letters become small, ASCII punctuation and control characters become spaces.
_PLAIN = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in (ord(chr(c).lower()) if c < 128 else c for c in range(256))
)


def terms(text: str | None) -> list[bytes]:
    """The words of a text without case and ASCII punctuation, as UTF-8."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else []


def sequences(words: list) -> set[tuple]:
    """Distinct word sequences; the whole when it is shorter."""
    size = min(SEQUENCE, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The terms of an item before its last sentence, and those of that sentence."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    question, answer = terms(" ".join(parts[:-1])), terms(parts[-1])
    if not question or not answer:
        words = question + answer
        question, answer = words[: len(words) // 2], words[len(words) // 2 :]
    return question, answer


@dataclass
class Index:
    """Block-max inverted index over a bounded number of items.

    ``starts`` marks where each term's entries begin in ``blocks`` and
    ``maxima``. Common terms have no entries there; ``common`` holds the most
    that they can add to an item of each block.
    """

    items: list[int]
    window: int
    vocabulary: dict[bytes, int]
    weights: list[dict[int, float]]
    starts: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    common: np.ndarray
    parts: list[tuple[set, set]] = field(repr=False)

    def open_blocks(self, numbers: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Pairs of passage and block whose maxima reach the threshold.

        A cell is half a passage; passage ``k`` is made of cells ``k`` and ``k + 1``.
        """
        first = self.starts[numbers]
        entries = self.starts[numbers + 1] - first
        total = int(entries.sum())
        at = np.repeat(first - np.cumsum(entries) + entries, entries) + np.arange(total)
        n_cells, n_blocks = int(cells[-1]) + 2, len(self.common)
        place = np.repeat(cells, entries) * n_blocks + self.blocks[at]
        sums = np.bincount(place, self.maxima[at], n_cells * n_blocks).reshape(n_cells, n_blocks)
        return np.argwhere(sums[:-1] + sums[1:] + self.common >= THRESHOLD)

    def search(self, documents: list[list[bytes]]) -> list[dict[int, tuple[float, float, float]]]:
        """Per document: position of each verified item to score, question and answer overlap."""
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in documents]
        half = self.window // 2
        owner, offset, cells, at = [], [], [], 0
        for d, words in enumerate(documents):
            n = -(-len(words) // half)
            cells.append(np.arange(len(words)) // half + at)
            owner += [d] * (n + 1)  # one empty cell between documents
            offset += range(0, (n + 1) * half, half)
            at += n + 1
        number = self.vocabulary.get
        numbers = np.fromiter((number(w, 0) for words in documents for w in words), np.int64)
        if not len(numbers) or not self.items:
            return found
        last, bag = -1, set()
        for passage, block in self.open_blocks(numbers, np.concatenate(cells)).tolist():
            if passage != last:
                d, start = owner[passage], offset[passage]
                words = [number(w, 0) for w in documents[d][start : start + self.window]]
                last, bag, inside = passage, set(words), None
            for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                weights = self.weights[item]
                score = sum(weights[w] for w in weights.keys() & bag)
                if score < THRESHOLD or item in found[d] and found[d][item][0] >= score:
                    continue
                if inside is None:
                    inside = {n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} for n in range(1, SEQUENCE + 1)}
                overlaps = [sum(s in inside[len(s)] for s in part) / len(part) for part in self.parts[item]]
                if min(overlaps) >= OVERLAP:
                    found[d][item] = (score, *overlaps)
        return found


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index ``(item_id, text)`` pairs; items without two terms are left out."""
    kept = [(i, q, a) for i, text in items if text for q, a in [question_and_answer(text)] if q and a]
    counts = [Counter(q + a) for _, q, a in kept]
    lengths = [sum(c.values()) for c in counts]
    average = sum(lengths) / max(len(lengths), 1)
    frequency = Counter(t for c in counts for t in c)
    vocabulary = {t: n for n, t in enumerate(sorted(frequency), 1)}
    is_common = {vocabulary[t] for t, n in frequency.items() if n > max(_COMMON * len(kept), 1)}
    weights: list[dict[int, float]] = []
    maxima: dict[tuple[int, int], float] = defaultdict(float)
    common = np.zeros(-(-len(kept) // BLOCK_ITEMS) or 1)
    for item, (count, length) in enumerate(zip(counts, lengths)):
        own = {
            vocabulary[t]: math.log(1 + (len(kept) - frequency[t] + 0.5) / (frequency[t] + 0.5))
            * n * (K1 + 1) / (n + K1 * (1 - B + B * length / average))
            for t, n in count.items()
        }
        total, block = sum(own.values()), item // BLOCK_ITEMS
        weights.append({t: w / total for t, w in own.items()})
        common[block] = max(common[block], sum(w for t, w in weights[-1].items() if t in is_common))
        for t, w in weights[-1].items():
            if t not in is_common:
                maxima[t, block] = max(maxima[t, block], w)
    entries = sorted(maxima)
    starts = np.searchsorted([t for t, _ in entries], np.arange(len(vocabulary) + 2))
    numbered = [tuple(sequences([vocabulary[t] for t in part]) for part in (q, a)) for _, q, a in kept]
    return Index(
        [i for i, _, _ in kept],
        2 * max(lengths, default=1),
        vocabulary,
        weights,
        starts,
        np.array([b for _, b in entries], np.int64),
        np.array([maxima[e] for e in entries]),
        common,
        numbered,
    )


def _groups(texts: pa.Array):
    """Documents as term lists, in groups of bounded size."""
    group, size = [], 0
    for text in texts:
        group.append(terms(text.as_py()))
        size += len(group[-1])
        if size >= _GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _matches(documents: DataFrame, index: Index) -> DataFrame:
    def prepare():
        def compute(texts: pa.Array) -> list:
            keys = ("item_id", "score", "question", "answer")
            found = (matches for group in _groups(texts) for matches in index.search(group))
            return [[[dict(zip(keys, (index.items[i], *v))) for i, v in sorted(m.items())] for m in found]]

        return compute

    schema = "matches array<struct<item_id: long, score: double, question: double, answer: double>>"
    return append_columns(documents, ["text"], schema, prepare)


def _indexes(items: DataFrame):
    """Indexes over all items, each of a bounded number, in order of their ids."""
    rows = items.select("item_id", "text").filter("item_id is not null and text is not null").orderBy("item_id")
    part: list[tuple[int, str]] = []
    for row in rows.toLocalIterator():
        part.append((row["item_id"], row["text"]))
        if len(part) == INDEX_ITEMS:
            yield build_index(part)
            part = []
    yield build_index(part)


def contaminations(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each item found in a document."""
    found = None
    for index in _indexes(items):
        rows = _matches(documents.select("doc_id", "text"), index).select("doc_id", F.explode("matches").alias("m"))
        rows = rows.select("doc_id", "m.item_id", "m.score", F.col("m.question").alias("question_overlap"), F.col("m.answer").alias("answer_overlap"))
        found = rows if found is None else found.union(rows)
    return found


def clean_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, columns unchanged."""
    columns = documents.columns
    for index in _indexes(items):
        documents = _matches(documents.withColumnRenamed("matches", "__matches"), index).filter(F.size("matches") == 0).drop("matches")
        documents = documents.withColumnRenamed("__matches", "matches")
    return documents.select(*[F.col(f"`{c}`") for c in columns])
