"""Hashed character n-grams of whole texts, counted with NumPy.

N-grams are counted in blocks of their first characters, so a text needs little
memory beyond its characters, and none is lost between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters handled at once.
BLOCK = 1 << 20

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
_letters = np.zeros(0, np.uint32)


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letters_only(codes: np.ndarray) -> np.ndarray:
    """Code points with every run of other characters than letters replaced by one 0."""
    global _letters
    if not len(_letters):
        _letters = np.array([c if chr(c).isalpha() else 0 for c in range(0x10000)], np.uint32)
    folded = _letters[np.minimum(codes, 0xFFFF)]
    high = codes > 0xFFFF
    if high.any():
        rare, places = np.unique(codes[high], return_inverse=True)
        folded[high] = np.array([c if chr(c).isalpha() else 0 for c in rare.tolist()], np.uint32)[places]
    keep = folded != 0
    keep[1:] |= folded[:-1] != 0
    return folded[keep]


def gram_counts(
    text: str | None, longest: int, bits: int, fold: Callable[[np.ndarray], np.ndarray] | None = None
) -> np.ndarray:
    """Counts of the text's n-grams of 1 to ``longest`` characters in ``2 ** bits`` buckets."""
    counts = np.zeros(1 << bits, np.float32)
    text = characters(text or "")
    text = text if fold is None or not len(text) else fold(text)
    for at in range(0, len(text), BLOCK):
        codes = text[at : at + BLOCK + longest - 1]
        gram, buckets = np.zeros(len(codes), np.uint32), []
        for order in range(min(longest, len(codes))):
            gram = (gram[:-1] if order else gram) * _MULTIPLIERS[0] + codes[order:] * _MULTIPLIERS[order]
            gram ^= gram >> np.uint32(15)
            buckets.append((gram[:BLOCK] * _MULTIPLIERS[-1]) >> np.uint32(32 - bits))
        if buckets:
            counts += np.bincount(np.concatenate(buckets).astype(np.int64), minlength=1 << bits)
    return counts


def sparse(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filled buckets and their counts."""
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at]


def inverse_frequencies(texts: DataFrame, featurise: Callable[[str | None], np.ndarray]) -> np.ndarray:
    """Smoothed inverse document frequency of each bucket, over every row of a one-column table.

    Each task adds up its documents and sends one row per bucket, so the
    shuffle does not grow with the number of documents in a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = None, 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                filled = featurise(text) > 0
                total = filled.astype(np.int64) if total is None else total + filled
                rows += 1
        if total is not None:
            counts = np.append(total, rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["bucket", "n"])

    table = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    if not len(table):
        return np.ones(len(featurise(None)), np.float32)
    counts = table.sort_values("bucket")["n"].to_numpy()
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)
