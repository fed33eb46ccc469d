"""URL rules looked up in a cascade of Bloom filters instead of a join.

A URL is judged by its keys: every suffix of its host with every start of its
path that a rule could name. The keys of all pages form the key universe. The
first filter of the cascade holds the listed keys. The second holds the keys
of the universe that the first one wrongly reports, the third the listed keys
that the second wrongly reports, and so on until none is left. Within the
universe the answer is therefore exact, and the filters take a few bits per
listed key.

Filters are sent to every task, so their size is checked. A list that is too
long for that is matched with a join on keys instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import append_columns
from keyflow.sources.sinks import run_folder

# Bits per key and hash functions of each filter: about 2 percent false positives.
BITS_PER_KEY = 8
HASHES = 4
# Largest filter that is sent to tasks.
MAX_FILTER_BYTES = 64 << 20

_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    """Block or allow a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host with A to Z in lower case, and the path without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    host, rest = (rest[: end.start()], rest[end.start() :]) if end else (rest, "")
    return host.translate(_LOWER), _PATH_END.split(rest, maxsplit=1)[0]


def keys(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """Keys by which a URL can be listed: host suffixes with path starts of the given lengths."""
    if not host:
        return []
    labels = host.split(".")
    starts = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + start for i in range(len(labels)) for start in starts]


def _codes(names: list[str]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    digests = b"".join(xxhash.xxh3_128_digest(n.encode("utf-8", "surrogatepass")) for n in names)
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _places(codes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key in the filter of a level, one column per hash function."""
    steps = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(level * HASHES)
    mixed = codes[:, :1] + steps * (codes[:, 1:] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(16)) % np.uint64(bits)


@dataclass
class Cascade:
    """Filters in alternating order: listed keys, their false positives, and so on."""

    filters: list[np.ndarray]

    def passes(self, codes: np.ndarray, level: int) -> np.ndarray:
        words = self.filters[level]
        places = _places(codes, level, 64 * len(words))
        return ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def listed(self, names: list[str]) -> np.ndarray:
        """Whether each key of the universe is listed."""
        answer = np.zeros(len(names), bool)
        open_ = np.arange(len(names))
        codes = _codes(names)
        for level in range(len(self.filters)):
            # A key stopped by an even filter is not listed; by an odd one, it is.
            passed = self.passes(codes[open_], level)
            answer[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        answer[open_] = len(self.filters) % 2 == 1
        return answer


def _filter(names: DataFrame, level: int, n: int) -> np.ndarray:
    """A Bloom filter over a one-column table of ``n`` keys; tasks send the words they set."""
    size = max(1, -(-n * BITS_PER_KEY // 64))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(_codes(batch.column(0).to_pylist()), level, 64 * size))
            word, first = np.unique(places >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), first) if len(first) else places
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    rows = names.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return words


def build_cascade(spark: SparkSession, universe: DataFrame, folder: str) -> Cascade | None:
    """The cascade for a table of distinct keys ``name, listed``; None if its first filter is too large.

    Each level reads only what the level before it left open.
    """
    inside, outside = universe.filter("listed").select("name"), universe.filter("not listed").select("name")
    cascade = Cascade([])
    while True:
        n, level = inside.count(), len(cascade.filters)
        if n == 0 and level:
            return cascade
        if n * BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
            return None
        cascade.filters.append(_filter(inside, level, n))

        def wrong(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(cascade.passes(_codes(batch.column(0).to_pylist()), level)))

        outside.mapInArrow(wrong, "name string").write.parquet(f"{folder}/level-{level}")
        inside, outside = spark.read.parquet(f"{folder}/level-{level}"), inside


def _longest(names: list[str], listed: np.ndarray) -> str | None:
    found = [n for n, yes in zip(names, listed.tolist()) if yes]
    return max(found, key=lambda n: (len(n), n)) if found else None


def _split(pages: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """``pages`` with ``host, path`` and the URL's ``keys``."""

    def prepare():
        def compute(urls: pa.Array) -> list:
            parts = [host_and_path(u) for u in urls.to_pylist()]
            return [[p[0] for p in parts], [p[1] for p in parts], [keys(*p, lengths) for p in parts]]

        return compute

    return append_columns(pages, ["url"], "host string, path string, keys array<string>", prepare)


def judge(spark: SparkSession, pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    The longest rule that fits decides. Without one, the page is blocked if
    its host or a parent domain is among ``blocked_hosts`` (one column), else
    allowed. A null URL, or one without ``://``, has an empty host and path,
    fits nothing and is allowed. Repeated rows are judged alike.
    """
    folder = run_folder(spark, "url-rules")
    by_name = {r.name: r.verdict for r in rules}
    lengths = tuple(sorted({0, *(len(r.path) for r in rules)}))
    pages = pages.select("page_id", "url")
    names = _split(pages, lengths).select(F.explode("keys").alias("name")).distinct()
    ruled = spark.createDataFrame([(n,) for n in by_name], "name string")
    wanted = ruled.union(blocked_hosts.toDF("name").filter("name is not null")).distinct().withColumn("listed", F.lit(True))
    names.join(wanted, "name", "left").select("name", F.coalesce("listed", F.lit(False)).alias("listed")).write.parquet(
        f"{folder}/universe"
    )
    universe = spark.read.parquet(f"{folder}/universe")
    cascade = build_cascade(spark, universe, folder)
    if cascade is None:
        return _judge_by_join(pages, lengths, universe, by_name)

    def prepare():
        def compute(urls: pa.Array) -> list:
            parts = [host_and_path(u) for u in urls.to_pylist()]
            each = [keys(*p, lengths) for p in parts]
            listed = cascade.listed([n for names in each for n in names])
            ends = np.cumsum([len(names) for names in each])
            found, verdicts = [], []
            for names, end in zip(each, ends):
                hits = listed[end - len(names) : end]
                rule = _longest(names, hits & np.array([n in by_name for n in names], bool))
                found.append(rule)
                verdicts.append(by_name[rule] if rule else "block" if hits.any() else "allow")
            return [[p[0] for p in parts], [p[1] for p in parts], found, verdicts]

        return compute

    schema = "host string, path string, rule string, verdict string"
    return append_columns(pages, ["url"], schema, prepare).drop("url")


def _judge_by_join(pages: DataFrame, lengths: tuple[int, ...], universe: DataFrame, by_name: dict[str, str]) -> DataFrame:
    """The same verdicts for lists too long to send to tasks: keys meet the list in a join."""
    verdicts = F.create_map(*[F.lit(x) for item in by_name.items() for x in item]) if by_name else F.lit(None).cast("map<string,string>")
    keyed = _split(pages, lengths).withColumn("row", F.struct("page_id", "url", "host", "path", F.monotonically_increasing_id()))
    hits = keyed.select("row", F.explode_outer("keys").alias("name")).join(universe.filter("listed"), "name", "left")
    is_rule = F.col("listed") & F.element_at(verdicts, F.col("name")).isNotNull()
    best = F.max(F.when(is_rule, F.struct(F.length("name").alias("n"), F.col("name").alias("name"))))
    judged = hits.groupBy("row").agg(best["name"].alias("rule"), F.max(F.coalesce("listed", F.lit(False))).alias("hit"))
    verdict = F.coalesce(F.element_at(verdicts, F.col("rule")), F.when(F.col("hit"), "block").otherwise("allow"))
    return judged.select("row.page_id", "row.host", "row.path", "rule", verdict.alias("verdict"))
