"""Corpus reports: each applies one operator to its whole table in a folder of tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    benchmark_overlap,
    collocations,
    host_terms,
    language_id,
    license_rules,
    merkle_manifest,
    personal_data,
    piece_lattice,
    quality_rules,
    quality_votes,
    set_join,
    token_files,
    url_cascade,
    web_archives,
)
from keyflow.llm.rows import held_out
from keyflow.sources.logs import table_path


# Host and path rules for web pages; the longest that fits decides.
URL_RULES = [
    url_cascade.Rule("net", "/", "block"),
    url_cascade.Rule("example.net", "/en/", "allow"),
    url_cascade.Rule("example.com", "/de/", "block"),
    url_cascade.Rule("org", "/fr/", "allow"),
]

# The id that ends each document in token files.
END_ID = 2


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every executor needs it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The SentencePiece model that documents are encoded with."""
    return _tokenizer("piece_bpe_32k.model")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    The model learns from labelled documents outside the held-out quarter.
    """
    documents = _table(spark, tables, "documents")
    model = language_id.train(documents.filter(~held_out()))
    rows = documents.select("doc_id", "text", held_out().alias("held_out"))
    return language_id.predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document: ``doc_id, held_out, score, predicted``.

    Labels of the held-out quarter are never used. ``predicted`` is 1 from a
    score of 0.7 on.
    """
    documents = _table(spark, tables, "documents")
    model = quality_votes.train(documents.filter(~held_out()), _table(spark, tables, "labels").filter(~held_out()))
    rows = documents.select("doc_id", "text", held_out().alias("held_out"))
    return quality_votes.score(rows, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule measures and the verdict of every document, with its host's failure rate."""
    return quality_rules.judge(spark, _table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90 percent: ``doc_id, n_shingles, component_id``."""
    return set_join.linked_documents(spark, _table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC packages and read back, with payload size, digest and record type."""
    return web_archives.archived(spark, _table(spark, tables, "pages"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document: ``doc_id, n_tokens, tokens``."""
    pieces = piece_lattice.load_pieces(piece_model())
    return piece_lattice.encode(spark, _table(spark, tables, "documents"), pieces)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and checksum in token files: ``doc_id, start, n_tokens, ids_crc32``."""
    documents = _table(spark, tables, "documents")
    return token_files.written_and_checked(spark, documents, _tokenizer("byte_bpe_50k.json"), END_ID)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Test items found in documents, with BM25 score and overlap of question and answer."""
    return benchmark_overlap.contaminations(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def page_verdicts(spark: SparkSession, tables: str, terms: DataFrame | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    Where no rule fits, hosts named after a term of the list are blocked.
    ``terms`` has the columns ``category, term``; by default it is the general
    list of ``host_terms``.
    """
    pages = _table(spark, tables, "pages")
    listed = host_terms.listed_hosts(pages, host_terms.general_terms(spark) if terms is None else terms)
    return url_cascade.judge(spark, pages, URL_RULES, listed.select("host").distinct())


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with licence sentences, and the licences recognised in them."""
    return license_rules.licensed_documents(_table(spark, tables, "documents"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The hash-tree manifest of all documents, and what a check of each against it finds.

    A fifth of the documents, chosen by id, is presented with its text in
    lower case. ``folded_root`` is the root that the presented document and the
    stored proof lead to; ``verified`` tells whether it is the true one.
    """
    documents = _table(spark, tables, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle_manifest.row_digest(*fields, F.col("text"))
    presented = F.when(altered, merkle_manifest.row_digest(*fields, lowered))
    leaves = documents.select("doc_id", "source", leaf.alias("leaf"), presented.alias("presented"))
    proof = F.col("proof")
    return (
        merkle_manifest.manifest(spark, leaves, "source", ["doc_id"])
        .select(
            "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(proof).alias("proof_sha256"),
            merkle_manifest.folded(F.coalesce("presented", "leaf"), proof).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, from phrases with 30 occurrences at least."""
    return collocations.collocations(spark, _table(spark, tables, "documents"))


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and checksum of what patterns find, and all spans.

    The spans that the model adds are in ``spans`` alone.
    """
    found = personal_data.personal_data(_table(spark, tables, "documents"), personal_data.train())
    certain = F.filter("spans", lambda s: s["pattern"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list(certain), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans")
    )
