"""SentencePiece encoding as a relational lattice, and decoding.

A word's lattice has an edge for each of its substrings that is a piece of the
vocabulary. Spark builds the lattices of all distinct words at once: it
explodes substrings of bounded length, joins them to the piece table, groups
the edges by word and folds each group into the best-scoring path (Viterbi)
with a higher-order aggregate.

Documents are handled in groups of bounded size. In each group, every distinct
word is solved once. Words are first cut between characters that no piece
contains side by side, since every path has a border there. That leaves fewer
and shorter words, and the same best paths.

Text is encoded as SentencePiece does without normalisation: a space becomes
``▁``, one more ``▁`` starts the text, and a character without a piece becomes
the pieces of its UTF-8 bytes. Decoding gives back the text exactly, save that
a literal ``▁`` becomes a space. Parts of words longer than ``LONGEST_WORD`` characters,
such as text without spaces, are searched whole from start to end instead, with
the same costs and the same choice between equal paths.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.word_arrays import blocks
from keyflow.sources.sinks import run_folder

SPACE = "▁"
# Longer words do not fit the lattice's numbers.
LONGEST_WORD = 200
# Bytes of text that share a list of words; a longer text has a list of its own.
GROUP_BYTES = 6 << 20
# Buckets for each group of this size, so that few groups meet in one task, and the most that Spark allows.
SPREAD = 4
MOST_BUCKETS = 100_000
# Pieces of at least so many characters are looked for only where their first characters stand.
PREFIX = 3
# The piece table is sent to every task; larger ones are refused.
MAX_PIECES = 1_000_000
# A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0

# Costs are negative scores in whole units of 1/65536.
COST_UNITS = 1 << 16


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: scores and ids of pieces, and the ids of the 256 byte pieces."""

    scored: dict[str, tuple[int, float]]
    bytes: tuple[int, ...]
    texts: dict[int, str]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file.

    Unigram models carry log-probabilities. Merge-based models carry merge
    ranks instead, which become log-probabilities by Zipf's law, so that
    paths of frequent, long pieces win.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if len(ids) > MAX_PIECES:
        raise ValueError(f"{path} has more than {MAX_PIECES} pieces")
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == int(s) for s in scores):
        scores = [-math.log(min(2 - s, len(plain) + 2)) for s in scores]
    return Pieces(
        {model.id_to_piece(i): (i, s) for i, s in zip(plain, scores)},
        tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
        {i: model.id_to_piece(i) for i in plain},
    )


def _costs(pieces: Pieces) -> tuple[dict[str, tuple[int, int]], int]:
    """Cost and id of each piece, and the cost of a character without a piece."""
    worst = min((s for _, s in pieces.scored.values()), default=0.0) - UNKNOWN_PENALTY
    cost = lambda score: min(max(round(-score * COST_UNITS), 0), (1 << 22) - 1)
    return {p: (cost(s), i) for p, (i, s) in pieces.scored.items()}, cost(worst)


def long_path(word: str, costs: dict[str, tuple[int, int]], unknown: int, starts: set[str]) -> list[int]:
    """The best path through one word, found in one pass over its characters.

    ``starts`` are the proper beginnings of pieces.
    """
    size = len(word)
    best, before, piece_ids = [0] + [None] * size, [0] * (size + 1), [0] * (size + 1)
    for start in range(size):
        end = start + 1
        while end <= size:
            piece = word[start:end]
            edge = costs.get(piece) or ((unknown, -ord(piece)) if end == start + 1 else None)
            if edge and (best[end] is None or best[start] + edge[0] < best[end]):
                best[end], before[end], piece_ids[end] = best[start] + edge[0], start, edge[1]
            if piece not in starts:
                break
            end += 1
    path, end = [], size
    while end:
        path.append(piece_ids[end])
        end = before[end]
    return path[::-1]


def beginnings(pieces: Pieces) -> set[str]:
    """The proper beginnings of all pieces."""
    return {p[:n] for p in pieces.scored for n in range(1, len(p))}


def best_paths(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``group, number, path``: the piece ids of the best path through each ``word``.

    A character without a piece is given as its negative code point. Words are
    known by their group and their number in it, and have ``LONGEST_WORD``
    characters at most. An edge is one number, made of its end, its cost, its
    start and its piece. Without the end, it is what the fold keeps for each
    position of a word: the least cost of reaching it, and the last edge on the way.
    """
    costs, worst = _costs(pieces)
    spark = words.sparkSession
    table = spark.createDataFrame([(p, (c << 30) + i) for p, (c, i) in costs.items()], "piece string, weight long")
    sizes: dict[str, set[int]] = {}
    for piece in costs:
        if len(piece) >= PREFIX:
            sizes.setdefault(piece[:PREFIX], set()).add(len(piece))
    begun = spark.createDataFrame([(p, sorted(n)) for p, n in sizes.items()], "prefix string, sizes array<int>")
    starts = words.select("group", "number", "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    starts = starts.withColumn("prefix", F.col("word").substr(F.col("start"), F.lit(PREFIX))).join(F.broadcast(begun), "prefix", "left")
    short = F.array(*[F.lit(n) for n in range(1, PREFIX)])
    spans = starts.select("group", "number", "word", "start", F.explode(F.concat(short, F.coalesce("sizes", F.array().cast("array<int>")))).alias("size"))
    end = F.col("start") + F.col("size") - 1
    spans = spans.filter(end <= F.length("word"))
    spans = spans.select("group", "number", end.alias("end"), "start", "size", F.col("word").substr(F.col("start"), F.col("size")).alias("piece"))
    edges = spans.join(F.broadcast(table), "piece", "left").filter("weight is not null or size = 1")
    unknown = F.lit((worst << 30) + (1 << 21)) + F.ascii("piece")
    # Of the edges with the same end, long pieces come first. They mostly win, and then nothing is replaced.
    order = F.shiftleft(F.col("end").cast("long"), 3) + F.greatest(F.lit(8) - F.col("size"), F.lit(0))
    place = F.shiftleft(order, 52) + F.shiftleft(F.col("start").cast("long"), 22)
    edge = place + F.coalesce("weight", unknown)
    lattice = edges.select("group", "number", edge.alias("edge")).groupBy("group", "number")
    lattice = lattice.agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def start_of(e):
        return F.shiftright(e, 22).bitwiseAND(255).cast("int")

    def step(best, e):
        """``best`` has the cheapest way to each position so far; edges come in order of their ends."""
        way = F.element_at(best, start_of(e)).bitwiseAND(-1 << 30) + e.bitwiseAND((1 << 52) - 1)
        end = F.shiftright(e, 55).cast("int")
        return (
            F.when(F.size(best) == end, F.concat(best, F.array(way)))
            .when(way < F.element_at(best, -1), F.concat(F.slice(best, F.lit(1), end), F.array(way)))
            .otherwise(best)
        )

    def back(walk, way):
        """Follow the last edges from the end of the word; ``at`` counts down to the position to take next."""
        code = way.bitwiseAND((1 << 22) - 1).cast("int")
        piece = F.when(code >= 1 << 21, F.lit(1 << 21) - code).otherwise(code)
        place = walk["place"] - 1
        taken = F.struct(place.alias("place"), start_of(way).alias("at"), F.concat(F.array(piece), walk["path"]).alias("path"))
        return F.when(walk["at"] == walk["place"], taken).otherwise(walk.withField("place", place))

    best = F.aggregate("edges", F.array(F.lit(0).cast("long")), step)
    lattice = lattice.select("group", "number", best.alias("best"))
    size = F.size("best")
    walk = F.struct(size.alias("place"), size.alias("at"), F.array().cast("array<int>").alias("path"))
    ways = F.reverse(F.slice("best", F.lit(2), size))
    path = F.aggregate(ways, walk, back, lambda walk: walk["path"])
    return lattice.select("group", "number", path.alias("path"))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^31, compressed; equal bytes of neighbours are put side by side first."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _chosen(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``picks`` of a column of lists, in a row, and their bounds."""
    sizes = np.diff(bounds)[picks]
    ends = np.append(0, np.cumsum(sizes))
    return values[np.repeat(bounds[picks] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _spaced_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, each with the spaces in front of it, and where each text's words begin.

    One more space starts each text that is not empty. No piece reaches over
    the border of a word.
    """
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(space, texts, none))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_space = data == ord(" ")
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = is_space[1:] & ~is_space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(cuts, offsets)


def _parts(words: pa.Array, neighbours: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words cut between characters that are no ``neighbours`` in any piece, and where each word's parts begin."""
    text = "".join(words.to_pylist()).replace(" ", SPACE)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    first = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)))
    cut = np.ones(len(codes) + 1, bool)
    if len(neighbours):
        pairs = (codes[:-1] << 21) + codes[1:]
        cut[1:-1] = neighbours[np.minimum(np.searchsorted(neighbours, pairs), len(neighbours) - 1)] != pairs
    cut[first] = True
    cuts = np.flatnonzero(cut)
    places = cuts.tolist()
    parts = pa.array([text[a:b] for a, b in zip(places, places[1:])], pa.string())
    return parts.dictionary_encode(), np.searchsorted(cuts, first)


def _group(ids: list[pa.Array], texts: list[pa.Array], neighbours: np.ndarray) -> pa.RecordBatch:
    """One row for a group of documents: numbers of their words, of the words' parts, and the distinct parts.

    Parts that are too long for a lattice are null in ``listed`` and stand in ``long``.
    """
    words, documents = _spaced_words(pa.concat_arrays(texts))
    parts, bounds = _parts(words.dictionary, neighbours)
    is_long = pc.greater(pc.utf8_length(parts.dictionary), LONGEST_WORD)
    row = {
        "group": uuid.uuid4().int >> 65,
        "doc_ids": pa.concat_arrays(ids).to_pylist(),
        "documents": np.diff(documents),
        "words": _packed(words.indices.to_numpy(zero_copy_only=False)),
        "sizes": _packed(np.diff(bounds)),
        "parts": _packed(parts.indices.to_numpy(zero_copy_only=False)),
        "long": parts.dictionary.filter(is_long),
        "listed": pc.if_else(is_long, pa.scalar(None, pa.string()), parts.dictionary),
    }
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), _GROUP_TYPES)], names=list(row))


_GROUP_SCHEMA = (
    "group long, doc_ids array<long>, documents array<int>, words binary, sizes binary, parts binary, long array<string>, listed array<string>"
)
_GROUP_TYPES = [
    pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string())
]


def encode(spark: SparkSession, documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, n_tokens, tokens`` per document; null and empty texts have no tokens.

    Repeated rows are encoded as often as they occur.
    """
    pairs = {(ord(a) << 21) + ord(b) for p in pieces.scored for a, b in zip(p, p[1:])}
    neighbours = np.array(sorted(pairs), np.int64)
    limit = GROUP_BYTES

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for at, part in blocks(batch.column(1), limit):
                ids.append(batch.column(0).slice(at, len(part)))
                texts.append(part)
                size += part.nbytes
                if size >= limit:
                    yield _group(ids, texts, neighbours)
                    ids, texts, size = [], [], 0
        if ids:
            yield _group(ids, texts, neighbours)

    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(SPREAD * (total // GROUP_BYTES + 1), MOST_BUCKETS)
    # Stored in buckets by group, neither documents nor words, edges and paths are shuffled.
    table = f"numbered_{uuid.uuid4().hex}"
    numbered = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, _GROUP_SCHEMA)
    placed = numbered.write.bucketBy(buckets, "group").option("path", f"{run_folder(spark, 'pieces')}/numbered")
    placed.mode("errorifexists").saveAsTable(table)
    listed = spark.table(table).select(F.col("group").alias("group"), F.posexplode("listed").alias("number", "word"))
    solved = best_paths(listed.filter("word is not null"), pieces)
    costs, unknown = _costs(pieces)
    byte_ids = pieces.bytes

    def spell(path: np.ndarray) -> list[int]:
        """Replace negative code points by the pieces of their bytes."""
        out: list[int] = []
        for i in path.tolist():
            out += [i] if i >= 0 else [byte_ids[b] for b in chr(-i).encode("utf-8", "surrogatepass")]
        return out

    def meet(groups: pa.Table, paths: pa.Table) -> pa.Table:
        """Put the paths of a group's parts in place of their numbers, first in words, then in documents."""
        group = {name: groups.column(name)[0] for name in groups.column_names}
        paths = paths.select(["number", "path"])
        if words := group["long"].as_py():
            starts = beginnings(pieces)
            missing = np.setdiff1d(np.arange(len(paths) + len(words)), paths.column("number").to_numpy())
            found = [missing, [long_path(w, costs, unknown, starts) for w in words]]
            paths = pa.concat_tables([paths, pa.table([pa.array(v, f.type) for v, f in zip(found, paths.schema)], schema=paths.schema)])
        order = paths.sort_by("number").column("path").combine_chunks()
        ids = order.flatten().to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(pc.list_value_length(order).to_numpy(zero_copy_only=False)))
        if (ids < 0).any():
            spelled = [spell(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            ids = np.array([i for s in spelled for i in s], np.int32)
            bounds = np.append(0, np.cumsum([len(s) for s in spelled]))
        in_documents = group["documents"].values.to_numpy()
        words = _unpacked(group["words"].as_py(), int(in_documents.sum()))
        in_words = _unpacked(group["sizes"].as_py(), int(words.max(initial=-1)) + 1)
        parts = _unpacked(group["parts"].as_py(), int(in_words.sum()))
        for numbers, sizes in ((parts, in_words), (words, in_documents)):
            ids, places = _chosen(ids, bounds.astype(np.int64), numbers)
            bounds = places[np.append(0, np.cumsum(sizes))]
        tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return pa.table({"doc_id": group["doc_ids"].values, "n_tokens": pa.array(np.diff(bounds), pa.int64()), "tokens": tokens})

    return (
        spark.table(table).drop("listed")
        .groupBy("group")
        .cogroup(solved.groupBy("group"))
        .applyInArrow(meet, "doc_id long, n_tokens long, tokens array<int>")
    )


def decode_ids(ids: list[int], pieces: Pieces) -> str:
    """The text of a sequence of piece ids."""
    values = {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
    data = b"".join(values[i] if i in values else pieces.texts[i].encode() for i in ids)
    return data.decode("utf-8", "surrogatepass").replace(SPACE, " ")[1:]


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text`` from ``doc_id, tokens``; no tokens give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(t or [], pieces) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")
