"""Quality rules with verdicts for whole hosts.

Every document is measured and checked by two base rules: it is too short, or
too many of its words repeat. Failures are then counted by host (the
document's ``source``). A host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves, so a host with
three documents is not condemned for one failure. Documents of a host whose
shrunk rate is above a limit are rejected too.

Null and empty texts have no words and fail the length rule. A document
without a source belongs to no host and is judged by the base rules alone.
Repeated rows are measured and counted like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import append_columns, ascii_words
from keyflow.sources.sinks import run_folder

# Words in a window that counts as a repeated passage.
WINDOW = 8
# A document with fewer words fails.
MIN_WORDS = 20
# A document fails when more than this percentage of its words repeats.
MAX_REPEAT_PERCENT = 30
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.6

# Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
_ASCII_SPACE = " \t\n\x0b\x0c\r"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
)

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a ``WINDOW``-word window found at least twice in the text."""
    n = len(words)
    m = n - WINDOW + 1
    if m < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = np.zeros(m, np.uint64)
    for k in range(WINDOW):
        windows += codes[k : k + m] * _POWERS[k]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    steps = np.zeros(n + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps[:n])))


def repeated_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) < 2:
        return 0
    seen: set[str] = set()
    count = 0
    for line in lines:
        if line.strip(_ASCII_SPACE):
            if line in seen:
                count += 1
            else:
                seen.add(line)
    return count


def measure(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = ascii_words(text)
    n_words = len(words)
    repeats = repeated_words(words)
    return (
        n_words,
        len(text) - sum(map(text.count, _ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeats,
        n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words,
    )


def _measure_batches():
    def compute(texts: pa.Array) -> list:
        rows = [measure(t) for t in texts.to_pylist()]
        return [list(column) for column in zip(*rows)] if rows else [[] for _ in range(6)]

    return compute


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns of ``MEASURES`` appended."""
    return append_columns(documents, [text], MEASURES, _measure_batches)


def host_rates(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host: ``n_docs, n_failed``, its shrunk failure ``rate`` and ``rejected``.

    The prior is a beta distribution with the mean and variance of the hosts'
    own rates (method of moments). When rates do not vary more than chance
    allows, every host gets the overall rate. Counts combine per task before
    the shuffle, so a host with a third of the documents sends one row per task.
    """
    counts = (
        judged.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    share = F.col("n_failed") / F.col("n_docs")
    moments = counts.agg(
        F.sum("n_failed").alias("failed"),
        F.sum("n_docs").alias("docs"),
        F.var_samp(share).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("inverse_size"),
    ).first()
    mean = (moments["failed"] or 0) / moments["docs"] if moments["docs"] else 0.0
    # Variance between hosts is what remains after the noise of finite hosts.
    noise = mean * (1 - mean) * (moments["inverse_size"] or 0.0)
    between = (moments["spread"] or 0.0) - noise
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e9) if between > 0 else 1e9
    rate = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return counts.withColumn("rate", rate).withColumn("rejected", F.col("rate") > F.lit(max_rate))


def judge(spark: SparkSession, documents: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict per document: ``doc_id``, the measures, ``host_rate`` and ``kept``.

    Texts are read once. Their measures are written to a run folder, and the
    host step reads only those.
    """
    folder = run_folder(spark, "quality-rules")
    measured(documents.select("doc_id", F.col(host).alias("host"), "text")).drop("text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    rates = host_rates(rows, "host").select("host", F.col("rate").alias("host_rate"), "rejected")
    return (
        rows.join(rates, "host", "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("rejected"), F.lit(False)))
        .drop("host", "rejected")
    )


def kept_documents(spark: SparkSession, documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass the base rules and whose host is not rejected, columns unchanged.

    The base rules run a second time over the texts, which costs less than
    joining every text to its verdict.
    """
    folder = run_folder(spark, "quality-hosts")
    rules = measured(documents.select(F.col(host).alias("host"), "text")).select("host", "base_failed")
    rules.write.parquet(folder)
    rejected = host_rates(spark.read.parquet(folder), "host").filter("rejected").select(F.col("host").alias("__host"))
    checked = append_columns(documents, ["text"], "__failed boolean", _failed_batches).filter(~F.col("__failed"))
    return checked.join(rejected, F.col(f"`{host}`") == F.col("__host"), "left_anti").select(
        *[F.col(f"`{c}`") for c in documents.columns]
    )


def _failed_batches():
    return lambda texts: [[measure(t)[-1] for t in texts.to_pylist()]]
