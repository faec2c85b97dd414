"""Vectorised word hashing over Arrow text columns.

Tasks that look at every word of a corpus work on the raw UTF-8 bytes of a whole
batch instead of building a Python string per word. A word is a maximal run of
bytes that a 256-entry table marks as word bytes; since every byte of a character
outside ASCII is 0x80 or above, byte classes can state any rule that treats all
such characters alike.

The hash of a byte run is a polynomial in an odd base modulo 2**64, read off running
sums, then scrambled. ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES, CHUNK_TEXTS = 1 << 20, 2048

_BASE = 0x9E3779B97F4A7C17  # 3 modulo 4, so that no short run of its powers repeats in the low bits
_MASK = (1 << 64) - 1

LETTERS_AND_DIGITS = np.array(
    [b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in range(256)]
)
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    return values


@cache
def _powers(log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for runs of up to 2**log2 bytes."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << log2, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray):
        inside = word_bytes[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.data, self.bounds = data, bounds
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        up, down = _powers(max(20, int(len(self.data)).bit_length()))
        sums = np.empty(len(self.data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_byte_values()[self.data] * up[: len(self.data)], out=sums[1:])
        return scramble((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def left(self) -> np.ndarray:
        """How many words its text has from each word on, itself included."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(self.first[0], self.first[-1])

    def text(self, start: int, end: int) -> bytes:
        """Words ``start`` to ``end`` in small letters, parted by single spaces."""
        raw = self.data
        return b" ".join(raw[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end])).lower()


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Split a text column into words, a bounded stretch of rows at a time.

    Yields first row, end row and the words of those rows. A stretch holds at most ``CHUNK_TEXTS`` texts
    and about ``CHUNK_BYTES`` of them, or one longer text whole. Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_TEXTS, len(texts))
        bounds = offsets[row : end + 1]
        yield row, end, Words(data[bounds[0] : bounds[-1]], bounds - bounds[0], word_bytes)
        row = end


def runs(hashes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Hashes of 1, 2, ... ``length`` consecutive words beginning at each word.

    A run that would pass the end of the array wraps round; callers mask runs that
    leave their text with :meth:`Words.left`.
    """
    factor, total = 1, np.zeros(len(hashes), dtype=np.uint64)
    for i in range(length):
        total = total + np.roll(hashes, -i) * np.uint64(factor)
        factor = factor * _BASE & _MASK
        yield total
