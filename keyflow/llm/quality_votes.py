"""Quality scores by votes of the most similar labelled documents.

Texts are described by TF-IDF weights of their character n-grams and by the
share of their words that repeat. A truncated singular value decomposition
turns these into short latent-semantic vectors. The vectors of a bounded
number of labelled documents are sent to every task. Each task computes exact
cosine similarities between its documents and all labelled vectors, block by
block, and the nearest labelled documents vote with their similarity as
weight.

The score lies between 0 and 1 and is higher for better texts. A null or empty
text has no similar document and gets the share of good labels as its score.
Repeated rows score alike. Without labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.ngrams import gram_counts, inverse_frequencies
from keyflow.llm.quality_rules import repeated_words
from keyflow.llm.rows import append_columns, ascii_words

LONGEST = 3
BITS = 13
# Length of a latent-semantic vector, without the share of repeated words.
DIMENSIONS = 32
# Labelled documents that vote, at most (in expectation).
FIT_ROWS = 3000
# Neighbours that vote, and the power of the similarity that weighs a vote.
NEIGHBOURS = 30
SHARPNESS = 8
# Documents compared at once.
BLOCK = 256


@dataclass
class Model:
    """Projection and labelled vectors; about 2 MB at the default bounds."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def gram_features(text: str | None) -> np.ndarray:
    """Bucket counts of the text's character n-grams."""
    return gram_counts(text, LONGEST, BITS)


def repeated_share(text: str | None) -> float:
    """The share of words that lie in a repeated passage."""
    words = ascii_words(text)
    return repeated_words(words) / len(words) if words else 0.0


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.sqrt(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def latent_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration."""
    random = np.random.Generator(np.random.PCG64(3))
    basis = random.standard_normal((rows.shape[1], min(dimensions + 8, *rows.shape))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turns = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turns.T)[:, :dimensions]


def train(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Train on ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` of 0 or 1)."""
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = fit_rows / max(known.count(), 1)
    # At most about fit_rows ids, so every task can hold them.
    chosen = F.broadcast(known.filter(draw < share))
    idf = inverse_frequencies(documents.select("text"), gram_features)

    def featurise(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            grams = [gram_features(t).astype(np.float16).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(grams, pa.binary()), pa.array([repeated_share(t) for t in texts], pa.float64())],
                names=["quality", "grams", "repeated"],
            )

    rows = (
        documents.select("doc_id", "text").join(chosen, "doc_id")
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInArrow(featurise, "quality int, grams binary, repeated double")
        .toArrow()
    )
    if not rows.num_rows:
        return Model(idf, np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(g.as_buffer(), np.float16) for g in rows.column("grams")]).astype(np.float32)
    weighed = _weigh(np.minimum(counts, 60000), idf)
    projection = latent_directions(weighed, DIMENSIONS)
    vectors = _unit(np.column_stack([weighed @ projection, rows.column("repeated").to_numpy()]).astype(np.float32))
    return Model(idf, projection, vectors, rows.column("quality").to_numpy().astype(np.float64))


def vote(vectors: np.ndarray, model: Model) -> np.ndarray:
    """Scores of unit vectors by their nearest labelled vectors."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similar = vectors @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64) ** SHARPNESS
    total = weight.sum(axis=1)
    score = (weight * model.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
    return np.clip(np.where(total > 0, score, model.labels.mean()), 0, 1)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score`` appended."""

    def prepare():
        def compute(texts: pa.Array) -> list:
            found = []
            for at in range(0, len(texts), BLOCK):
                block = texts[at : at + BLOCK].to_pylist()
                weighed = _weigh(np.stack([gram_features(t) for t in block]), model.idf)
                repeated = [repeated_share(t) for t in block]
                found.append(vote(_unit(np.column_stack([weighed @ model.projection, repeated]).astype(np.float32)), model))
            return [np.concatenate(found) if found else []]

        return compute

    return append_columns(documents, ["text"], "score double", prepare)
