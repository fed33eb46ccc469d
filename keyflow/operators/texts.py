"""Quality of web texts by host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running text has at least two of these words.
COMMON_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with")
# A host with few texts is judged mostly by the rate of all hosts, which counts like so many texts.
PRIOR_TEXTS = 10


def url_host(url: Column) -> Column:
    """The host of an address in lower case, without user name and port; null if there is none."""
    authority = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.lower(host), F.lit(""))


def fails_rules(text: Column) -> Column:
    """True for a text that is no running prose, or null.

    It has under 50 or over 100,000 words, very short or long words, many
    hash signs or ellipses, mostly list items, many broken-off lines, many words
    without letters, or hardly any common English word.
    """
    words = F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")
    lines = F.filter(F.transform(F.split(text, r"\R"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+\z", "")), lambda x: x != "")
    n, n_lines = F.size(words), F.size(lines)
    letters = F.length(F.array_join(words, ""))
    common = F.array_intersect(F.transform(words, F.lower), F.array(*map(F.lit, COMMON_WORDS)))

    def lines_with(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    bad = (
        ~n.between(50, 100_000)
        | (letters < 3 * n) | (letters > 10 * n)
        | (10 * F.regexp_count(text, F.lit("#")) > n) | (10 * F.regexp_count(text, F.lit("…")) > n)
        | (10 * lines_with("^[-•]") > 9 * n_lines)
        | (10 * lines_with(r"(?:…|\.\.\.)\z") > 3 * n_lines)
        | (10 * F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))) < 8 * n)
        | (F.size(common) < 2)
    )
    return text.isNull() | bad


def host_quality(texts: DataFrame) -> DataFrame:
    """``host, texts, failed, rate``: how often the texts (``url, text``) of a host fail the rules.

    The rate is drawn towards that of all texts, the more so the fewer texts
    a host has. Texts without a host are left out.
    """
    judged = texts.select(url_host(F.col("url")).alias("host"), fails_rules(F.col("text")).alias("fails"))
    hosts = judged.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("texts"), F.count_if("fails").cast("bigint").alias("failed")
    )
    overall = hosts.agg(F.sum("failed") / F.sum("texts")).scalar()
    rate = (F.col("failed") + PRIOR_TEXTS * overall) / (F.col("texts") + PRIOR_TEXTS)
    return hosts.select("host", "texts", "failed", rate.cast("double").alias("rate"))
