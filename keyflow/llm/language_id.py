"""Language identification with sparse multinomial logistic regression.

Features are character n-grams of the lower-cased letters of a text, hashed
into buckets and weighted by TF-IDF. The weights are trained with
follow-the-regularised-leader steps, whose L1 penalty sets most of them to
zero and whose L2 penalty keeps the rest small. A temperature fitted on
documents set aside from training turns the model's outputs into calibrated
probabilities.

Inverse document frequencies come from every training document. The weights
are fitted on a bounded sample (``fit_rows``), spread over the languages. Every
language is learned, from ``LANGUAGE_ROWS`` documents or all that it has.
Prediction reads whole texts and nothing else.

A text that is null or has no letter gets the language ``und`` and the score
0. Repeated rows are predicted alike. Without any labelled document every text
is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.ngrams import gram_counts, inverse_frequencies, letters_only, sparse
from keyflow.llm.rows import append_columns

# Longest character n-gram and the number of buckets (as a power of two).
LONGEST = 3
BITS = 13
# Documents on which the weights are fitted (in expectation), and the least for each language.
FIT_ROWS = 3000
LANGUAGE_ROWS = 6

UNKNOWN = "und"


@dataclass
class Model:
    """Everything a prediction needs; about 32 KB per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def features(text: str | None) -> np.ndarray:
    """Bucket counts of the text's letter n-grams."""
    return gram_counts((text or "").lower(), LONGEST, BITS, letters_only)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length; a row without letters stays zero."""
    rows = np.sqrt(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_weights(
    x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 8, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02
) -> np.ndarray:
    """Weights by follow-the-regularised-leader steps on batches of 32 rows."""
    z = np.zeros((x.shape[1], classes), np.float32)
    squares = np.zeros_like(z)
    weights = np.zeros_like(z)
    target = np.eye(classes, dtype=np.float32)[y]
    random = np.random.Generator(np.random.PCG64(1))
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), 32):
            rows = order[at : at + 32]
            gradient = x[rows].T @ (_softmax(x[rows] @ weights) - target[rows])
            grown = squares + gradient**2
            z += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)
    return weights


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss, from a fixed grid."""
    if not len(y):
        return 1.0
    grid = np.geomspace(0.02, 20, 80)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Train on a table with ``doc_id, text, lang``; rows with a null language are ignored."""
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return Model([], np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS, 0), np.float32), 1.0)
    idf = inverse_frequencies(labelled.select("text"), features)
    # Each language gets an equal part of the sample; a fixed hash picks the rows.
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, max(fit_rows / len(sizes), LANGUAGE_ROWS) / n)])
    schema = "lang string, buckets array<int>, counts array<float>"

    def featurise(batches):
        for batch in batches:
            rows = [sparse(features(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
                names=["lang", "buckets", "counts"],
            )

    sample = labelled.filter(draw < F.element_at(shares, F.col("lang"))).select("text", "lang").mapInArrow(featurise, schema).toArrow()
    rows = [i for i, b in enumerate(sample.column("buckets")) if len(b)]
    languages = sorted({sample.column("lang")[i].as_py() for i in rows})
    x = np.zeros((len(rows), 1 << BITS), np.float32)
    for place, i in enumerate(rows):
        x[place, sample.column("buckets")[i].values.to_numpy()] = sample.column("counts")[i].values.to_numpy()
    x = weigh(x, idf)
    y = np.array([languages.index(sample.column("lang")[i].as_py()) for i in rows], np.int64)
    aside = np.arange(len(y)) % 5 == 4
    weights = fit_weights(x[~aside], y[~aside], len(languages)) if len(rows) else np.zeros((1 << BITS, 0), np.float32)
    return Model(languages, idf, weights, fit_temperature(x[aside] @ weights, y[aside]))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` appended."""

    def prepare():
        def compute(texts: pa.Array) -> list:
            names, scores = [], []
            for text in texts.to_pylist():
                counts = features(text)
                if not model.languages or not counts.any():
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                p = _softmax(weigh(counts, model.idf)[None] @ model.weights / model.temperature)[0]
                names.append(model.languages[int(p.argmax())])
                scores.append(float(min(p.max(), 1.0)))
            return [names, scores]

        return compute

    return append_columns(documents, ["text"], "lang_pred string, score double", prepare)
