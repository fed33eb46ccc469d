"""Token ids of a corpus in Parquet files made for selective reads.

Documents are written in ascending order of their ids, one row each. Token ids
lie in a list column, which Parquet stores through a dictionary and packs to
the bits that the ids need. Beside it are small columns: ``doc_id``,
``n_tokens`` and ``file_start``, the number of ids before the document in its
file. These are delta-encoded. Row groups and pages have fixed sizes and every
page has an index entry. A reader can therefore fetch lengths without touching
tokens, or the tokens of a few documents without reading the rest.

Texts are cut where a space or a mark follows a word, which is always a token
boundary for byte-level vocabularies. Each Python worker encodes a distinct piece
once and finds it again with Arrow.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflow.llm.word_arrays import blocks
from keyflow.sources.sinks import run_folder

# Layout of the files.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
COLUMNS = ["doc_id", "n_tokens", "file_start", "tokens"]
# Starts of so many files are sent to every task; beyond, they are joined.
MAX_SENT_FILES = 100_000
SCHEMA = "doc_id long, n_tokens long, file_start long, tokens array<int>"

# Text encoded at once; larger blocks are a little faster and take more memory.
_BLOCK_BYTES = 2 << 20
# Pieces remembered by a Python worker, about 60 MB with the table that finds them.
_REMEMBERED = 1_000_000

# A word of common letters. The vocabulary's own splitting leaves it whole, so it
# can go straight to the merge step, which is three times as fast.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _byte_symbols() -> np.ndarray:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return np.array([b if b in printable else 256 + others.index(b) for b in range(256)], "<u4")


_BYTE_SYMBOLS = _byte_symbols()
_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
# First bytes of characters with two and with three bytes that are never white space.
_LETTER_2 = np.isin(np.arange(256), np.arange(0xC3, 0xE0))
_LETTER_3 = np.isin(np.arange(256), [0xE0, *range(0xE4, 0xF0)])


class Encoder:
    """Encodes texts with a byte-level vocabulary of the tokenizers library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self._forget()

    def _forget(self) -> None:
        """Start with no known pieces; the ids of piece ``i`` are ``ids[ends[i]:ends[i + 1]]``."""
        self.known, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        ids, counts = self.encode_column(pa.array(texts, pa.string()))
        return [part.astype("<u4").tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])] if len(texts) else []

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and the number of ids of each text; null texts have none.

        Arrow numbers the pieces of the column, each distinct piece is encoded
        once, and NumPy gathers the ids.
        """
        binary = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, bool)
        cut[_boundaries(data)] = cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        numbered = pieces.dictionary_encode()
        number = self._places(numbered.dictionary)[numbered.indices.to_numpy(zero_copy_only=False)]
        sizes = np.diff(self.ends)[number]
        ends = np.append(0, np.cumsum(sizes))
        place = np.repeat(self.ends[number] - ends[:-1], sizes)
        place += np.arange(ends[-1])
        return self.ids[place], np.diff(ends[np.searchsorted(cuts, offsets)])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where distinct pieces stand among the known ones; new ones are encoded and added."""
        found = pc.index_in(pieces, value_set=self.known)
        if len(self.known) + found.null_count > _REMEMBERED:
            self._forget()
            found = pc.index_in(pieces, value_set=self.known)
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.known) + np.arange(found.null_count)
        if found.null_count:
            missing = pieces.filter(found.is_null())
            ids = self._encoded(missing)
            self.known = pa.concat_arrays([self.known, missing])
            self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.int32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        return places

    def _encoded(self, pieces: pa.Array) -> list[list[int]]:
        """The ids of each piece."""
        plain = pc.match_substring_regex(pieces, _PLAIN_WORD)
        words = "\n".join(pieces.filter(plain).to_pylist())
        # All words are spelled in the vocabulary's characters at once; none holds a line feed.
        symbols = _BYTE_SYMBOLS[np.frombuffer(words.encode(), np.uint8)].tobytes().decode("utf-32-le").split(chr(_BYTE_SYMBOLS[10]))
        merge = self.tokenizer.model.tokenize
        merged = ([token.id for token in merge(spelled)] for spelled in symbols)
        others = pieces.filter(pc.invert(plain)).to_pylist()
        whole = (found.ids for found in self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(merged if is_plain else whole) for is_plain in plain.to_pylist()]


def _boundaries(data: np.ndarray) -> np.ndarray:
    """Places of spaces that follow another character than white space, and of marks that follow an ASCII letter.

    Characters that could be white space are taken as such, which only makes
    pieces longer.
    """
    space = np.flatnonzero(data == 0x20)
    space = space[space > 0]
    before = data[space - 1]
    letter = (before > 0x20) & (before < 0x7F)
    letter |= (before >= 0x80) & (_LETTER_2[data[space - 2]] | ((data[space - 2] >= 0x80) & _LETTER_3[data[space - 3]]))
    marks = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    return np.concatenate([space[letter], marks])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(path)


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode ``documents`` (``doc_id, text``) and write them to ``folder``.

    ``end_id`` follows the ids of each document. ``tokenizer`` is the path of
    a vocabulary file that every executor can read. Null texts count as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for at, texts in blocks(batch.column(1), _BLOCK_BYTES):
                ids, counts = encoder(tokenizer).encode_column(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.append(0, np.cumsum(counts + 1))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts + 1), pa.array(start + ends[:-1]), tokens], names=COLUMNS
                )
                start += int(ends[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document ``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before it.

    The starts of files are summed from the small columns alone. Spark reads
    the token column only if it is used.
    """
    rows = spark.read.schema(SCHEMA).parquet(folder).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = W.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Sent to every task while there are few files, so that token lists are not shuffled.
    starts = F.broadcast(starts) if files.count() <= MAX_SENT_FILES else starts
    return rows.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "tokens"
    )


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the CRC-32 of each document's ids as unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ids = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = (4 * tokens.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def written_and_checked(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents' tokens to a run folder, read the files back and return their checksums."""
    folder = run_folder(spark, "token-files")
    write_tokens(documents, tokenizer, folder, end_id)
    return checksums(read_tokens(spark, folder))
