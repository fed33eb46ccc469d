"""Word sequences that belong together, found by sorting the places where words begin.

Every word of a text begins a suffix, of which the first words matter here.
All suffixes that begin alike are sent to one task. There, pointers to them are
sorted by a multikey three-way quicksort: a partition is split into smaller,
equal and greater at one word position, and the equal part goes on with the
next position. The size of an equal part is the count of its phrase. Parts
below the wanted count are given up at once, so most pointers are never sorted
to the end.

Suffixes are dealt by their first two words, or by more while all of them are
common, so no key holds more than one task's share of all words. Phrases of
common words only are spread over the tasks and their counts are added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflow.llm.word_arrays import Splitter, Words, blocks, numbered
from keyflow.sources.sinks import run_folder

# Phrases have 2 to this many words.
LONGEST = 4
# Suffixes that one task sorts at once, about 200 MB.
TASK_WORDS = 1_500_000
_BLANKS = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Each language is ranked in so many parts first, so that no task ranks all of its phrases.
_PARTS = 64


def _word_counts(documents: DataFrame) -> DataFrame:
    """``lang, word, n``; a null word stands for all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(_BLANKS, _BREAKS, lower=True)
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            for at, texts in blocks(batch.column(1)):
                words = splitter.words(texts)
                codes, known = numbered(words)
                keys, counts = np.unique(lang_of[at + words.row] * max(len(known), 1) + codes, return_counts=True)
                lang, code = np.divmod(keys, max(len(known), 1))
                totals = np.bincount(lang, counts, len(names)).astype(np.int64)
                rows = [[names[i] for i in lang] + names, [known[i].decode() for i in code] + [None] * len(names)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r, pa.string()) for r in rows] + [pa.array(np.append(counts, totals), pa.int64())], names=["lang", "word", "n"]
                )

    return documents.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _suffixes(words: Words, codes: np.ndarray, hashes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each suffix of two words at least: its first word, its last one, and the hash by which it is dealt."""
    n = len(codes)
    at = np.arange(n)
    last = at.copy()
    for step in range(1, LONGEST):
        near = at[: max(n - step, 0)]
        more = near[(words.piece[near] == words.piece[near + step])]
        last[more] = more + step
    first = np.flatnonzero(last > at)
    last = last[first]
    key = hashes[codes[first]] * np.uint64(0x9E3779B97F4A7C15)
    open_key = common[codes[first]]
    for step in range(1, LONGEST):
        more = (last >= first + step) & (open_key if step > 1 else True)
        nearby = codes[np.minimum(first + step, n - 1)]
        key = np.where(more, (key ^ hashes[nearby]) * np.uint64(0x9E3779B97F4A7C15), key)
        open_key = open_key & (common[nearby] | (last < first + step))
    # Suffixes of common words only may lie anywhere.
    key = np.where(open_key, first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), key)
    return first, last, (key >> np.uint64(32)).astype(np.uint32)


def _dealt(documents: DataFrame, common: dict[str, set[bytes]], tasks: int) -> DataFrame:
    """``lang, task, suffixes``: suffixes as lines of words, in blocks for each language and task."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(_BLANKS, _BREAKS, lower=True)
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            lang_of = langs.indices.to_numpy(zero_copy_only=False)
            for at, texts in blocks(batch.column(1)):
                words = splitter.words(texts)
                codes, known = numbered(words)
                hashes = np.fromiter(map(zlib.crc32, known), np.uint64, len(known))
                for number in np.unique(lang_of[at : at + len(texts)]):
                    lang = langs.dictionary[int(number)].as_py()
                    mine = np.flatnonzero(lang_of[at + words.row] == number)
                    own = Words(words.data, words.start[mine], words.end[mine], words.row[mine], words.piece[mine])
                    often = common.get(lang, ())
                    first, last, key = _suffixes(own, codes[mine], hashes, np.fromiter((w in often for w in known), bool, len(known)))
                    order = np.argsort(key)
                    task = (key[order].astype(np.uint64) * np.uint64(tasks)) >> np.uint64(32)
                    yield from _packed(own, first[order], last[order], task, lang)

    return documents.mapInArrow(deal, "lang string, task int, suffixes binary")


def _packed(words: Words, first: np.ndarray, last: np.ndarray, task: np.ndarray, lang: str) -> Iterator[pa.RecordBatch]:
    """One row per task with its suffixes, a line each."""
    cuts = np.append(np.flatnonzero(np.diff(task, prepend=-1)), len(task)) if len(task) else [0]
    start, size = words.start[first], words.end[last] - words.start[first] + 1
    ends = np.cumsum(size)
    if not len(ends):
        return
    place = np.repeat(start - (ends - size), size)
    place += np.arange(ends[-1])
    lines = words.data[np.minimum(place, len(words.data) - 1)]
    lines[ends - 1] = ord("\n")
    borders = np.append(0, ends)[cuts]
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(lines)]
    )
    yield pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(packed), pa.string()), pa.array(task[cuts[:-1]].astype(np.int32)), packed.cast(pa.binary())],
        names=["lang", "task", "suffixes"],
    )


def counted_prefixes(codes: np.ndarray, first: np.ndarray, size: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Prefixes that ``least`` suffixes share at least: where one begins, its number of words, its count.

    Suffix ``i`` is ``codes[first[i] : first[i] + size[i]]``. All partitions
    at hand are split in one step, each at a key of its own.
    """
    waiting = [(0, first, size, np.array([len(first)]))]
    while waiting:
        depth, pointer, length, parts = waiting.pop()
        kept = parts >= max(least, 1)
        inside = np.repeat(kept, parts) & (length > depth)
        part = np.repeat(np.arange(len(parts)), parts)[inside]
        pointer, length = pointer[inside], length[inside]
        parts = np.bincount(part, minlength=len(parts))
        equal_parts = []
        while len(pointer):
            parts = parts[parts > 0]
            part = np.repeat(np.arange(len(parts)), parts)
            key = codes[pointer + depth]
            pivot = key[np.cumsum(parts) - parts + parts // 2]
            side = np.sign(key - pivot[part])
            rest = []
            for way in (-1, 0, 1):
                chosen = side == way
                sizes = np.bincount(part[chosen], minlength=len(parts))
                enough = sizes >= least
                chosen &= enough[part]
                group = (pointer[chosen], length[chosen], sizes[enough & (sizes > 0)])
                (rest if way else equal_parts).append(group)
            pointer, length, parts = (np.concatenate(c) for c in zip(*rest))
        if equal_parts:
            pointer, length, parts = (np.concatenate(c) for c in zip(*equal_parts))
            if len(parts):
                yield pointer[np.cumsum(parts) - parts], depth + 1, parts
                if depth + 1 < LONGEST:
                    waiting.append((depth + 1, pointer, length, parts))


def _phrase_counts(dealt: DataFrame, common: dict[str, set[bytes]], least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases with ``least`` occurrences."""

    def sort(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        words = Splitter(_BLANKS, b"\n").words(pa.concat_arrays(group.column("suffixes").cast(pa.large_binary()).chunks))
        codes, known = numbered(words)
        often = common.get(lang, ())
        common_word = np.fromiter((w in often for w in known), bool, len(known))[codes]
        first = np.flatnonzero(np.diff(words.piece, prepend=-1))
        size = np.diff(np.append(first, len(codes)))
        # Length of the run of common words that a suffix begins with.
        run = np.zeros(len(first), np.int64)
        for step in range(LONGEST):
            goes_on = (run == step) & (size > step)
            run[goes_on] += common_word[first[goes_on] + step]
        found: dict[bytes, int] = {}
        for spread in (False, True):
            chosen = run > 1 if spread else slice(None)
            ends = run if spread else size
            for where, n_words, counts in counted_prefixes(codes, first[chosen], ends[chosen], 1 if spread else least):
                if n_words == 1:
                    continue
                whole = np.logical_and.reduce([common_word[where + i] for i in range(n_words)])
                for at, n in zip(where[whole == spread].tolist(), counts[whole == spread].tolist()):
                    found[b" ".join([known[c] for c in codes[at : at + n_words]])] = n
        return pa.table({
            "lang": pa.array([lang] * len(found), pa.string()), "phrase": pa.array([p.decode() for p in found], pa.string()),
            "n": pa.array(found.values(), pa.int64()),
        })

    counts = dealt.groupBy("lang", "task").applyInArrow(sort, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _words(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(spark: SparkSession, documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``lang`` and ``text``; a null language is ``und``, and a
    null text has no words. Texts are lower-cased (A to Z) and cut at
    punctuation and line ends; phrases lie within such a piece. A phrase of 2 to 4
    words counts with ``a >= least`` occurrences. It is cut in two where that
    gives the lowest score, a million times ``2 a / (l + r)`` rounded down, with ``l`` and ``r``
    the occurrences of the two parts. ``n`` is the language's number of words.

    A phrase is left out if a longer one around it has 80 percent of its
    occurrences at least. Phrases with equal scores are ranked by occurrences,
    then by their bytes. Repeated texts count each time. An empty table gives
    an empty result.
    """
    folder = run_folder(spark, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    _word_counts(texts).filter(F.col("word").isNull() | (F.col("n") >= least)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total = words.filter("word is null").agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_WORDS))
    # Fewer than ``tasks`` words can have more than a task's share.
    common: dict[str, set[bytes]] = {}
    for row in words.filter(F.col("word").isNotNull() & (F.col("n") > total // tasks)).collect():
        common.setdefault(row.lang, set()).add(row.word.encode())
    _phrase_counts(_dealt(texts, common, tasks), common, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases").withColumn("words", F.split("phrase", " "))

    counts = phrases.select("lang", "phrase", "n").union(words.filter("word is not null").select("lang", "word", "n"))
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    length = F.size("words")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("head"), _words(F.col("k") + 1, length).alias("tail"))
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))")
    scored = (
        cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1),"
        " i -> array_join(slice(words, i, m), ' '))))"
    )
    longer = phrases.filter(length > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * 80)
    )

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    kept = kept.withColumn("place", F.row_number().over(W.partitionBy("lang", part).orderBy(*best))).filter(F.col("place") <= top)
    kept = kept.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    sizes = words.filter("word is null").select("lang", "n")
    return kept.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
