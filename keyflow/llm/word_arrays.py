"""Words of many texts as NumPy arrays, found in one pass over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts of about so many bytes are taken at once; a longer text is taken alone.
BLOCK_BYTES = 8 << 20

_WORD, _BLANK, _BREAK = 0, 1, 2


class Words(NamedTuple):
    """Where the words of a block lie: word ``i`` is ``data[start[i]:end[i]]`` and belongs to text ``row[i]``.

    Neighbouring words with the same ``piece`` have only blanks between them.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: np.ndarray


class Splitter:
    """Splits texts into words at ``blanks``, and into pieces at ``breaks``; both are ASCII characters."""

    def __init__(self, blanks: bytes, breaks: bytes = b"", lower: bool = False) -> None:
        self.kind = np.full(256, _WORD, np.uint8)
        self.kind[list(blanks)] = _BLANK
        self.kind[list(breaks)] = _BREAK
        letters = bytes(range(256))
        self.letters = np.frombuffer(letters.lower() if lower else letters, np.uint8)

    def words(self, texts: pa.Array) -> Words:
        """The words of all texts; null texts have none."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kind = self.kind[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == _WORD
        border = np.zeros(len(data) + 1, bool)  # a text begins here, or the last one ends
        border[offsets] = True
        start = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
        row = np.searchsorted(offsets, start, "right") - 1
        breaks = np.cumsum(kind == _BREAK, dtype=np.int64)
        piece = (breaks[start] if len(start) else start) + row
        return Words(self.letters[data], start, end, row, piece)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts of about ``size`` bytes, each with the number of texts before it."""
    sizes = texts.cast(pa.large_binary())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, texts.slice(at, upto - at)
        at = upto


def numbered(words: Words) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word, and the distinct words by number."""
    lengths = words.end - words.start
    ends = np.cumsum(lengths)
    mask = np.zeros(len(words.data) + 1, np.int8)
    mask[words.start] += 1
    mask[words.end] -= 1
    kept = words.data[np.cumsum(mask[:-1], dtype=np.int8).astype(bool)]
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = ends
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    encoded = packed.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()
