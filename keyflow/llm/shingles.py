"""Word shingles of a text as sorted 64-bit hashes, computed with NumPy.

Words are runs without ASCII white space; the letters A to Z count as lower
case. A text with fewer words than a shingle has its whole word sequence as
its only shingle. A text without words has none.
"""

from __future__ import annotations

import numpy as np

# Bytes hashed at once; longer texts go in blocks that end between words.
BLOCK = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
# A fixed pseudo-random value for each byte.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Make the power tables at least ``n`` long."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        steps = np.full(size, _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverses = np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _block_hashes(block: np.ndarray) -> np.ndarray:
    space = _SPACE[block]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    _grow(len(block))
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block] * _powers[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    if len(data) <= BLOCK:
        return _block_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[end : end + BLOCK]])
            if len(gap):
                end += int(gap[0])
                break
            end += BLOCK
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words; the whole sequence when it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_MULTIPLIER) + words[k : len(words) - size + 1 + k])
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(sequence_hashes(word_hashes(text), size))
