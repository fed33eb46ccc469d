"""Prepare a corpus for training: filter, remove near copies and test items, and encode.

Each stage takes ``(spark, docs, tables)``, the documents that its predecessor
kept and the folder of input tables. All but the last return documents with
their columns unchanged. ``run`` writes each stage's result as Parquet and
reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import benchmark_overlap, language_id, piece_lattice, quality_rules, set_join
from keyflow.llm.queries import piece_model
from keyflow.llm.rows import held_out
from keyflow.sources.logs import table_path
from keyflow.sources.sinks import run_folder

# Near copies share this percentage of their five-word shingles.
COPY_WORDS = 5
COPY_PERCENT = 80
# Below this probability, no language fits a text.
MIN_LANGUAGE_SCORE = 0.3


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly fail."""
    return quality_rules.kept_documents(spark, docs)


def language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    model = language_id.train(docs.filter(~held_out()))
    columns = docs.columns
    marked = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    # Without a labelled document nothing was learned, and nothing is dropped.
    known = known if model.languages else F.lit(True)
    return language_id.predict(marked, model).filter(known).select("document.*")


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id are one document. A document without an id cannot
    be compared and stays.
    """
    groups = set_join.linked_documents(spark, docs, COPY_WORDS, COPY_PERCENT)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    ).union(docs.filter("doc_id is null"))


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return benchmark_overlap.clean_documents(docs, spark.read.parquet(table_path(tables, "benchmark")))


def pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode what is left: ``doc_id, n_tokens, tokens``."""
    return piece_lattice.encode(spark, docs, piece_lattice.load_pieces(piece_model()))


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last result."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
