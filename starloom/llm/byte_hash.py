"""Hashes of many substrings at once, for whole Arrow batches of text.

Polynomial hashes modulo 2**64 over one byte buffer: after one running sum any
substring's hash is a subtraction and a multiplication, so words, shingles and
fixed windows cost a few vector operations each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
WRAP = 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class ByteHash:
    """Substring hashes of ``data`` (uint8)."""

    # Powers of BASE and of its inverse; grown as needed, shared by all.
    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        if len(ByteHash._powers) <= self.size:
            length = self.size + self.size // 4 + 2
            ByteHash._powers, ByteHash._inverse = (_powers_of(base, length) for base in (BASE, pow(BASE, -1, WRAP)))
        self.inverse = ByteHash._inverse
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * ByteHash._powers[:self.size], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end]; equal bytes have equal hashes in any buffer."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` bytes."""
        count = max(0, self.size - length + 1)
        difference = self.sums[length:length + count] - self.sums[:count]
        return mix(difference * self.inverse[:count])


def text_buffers(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) for runs of rows of about ``most`` bytes;
    a longer text forms a run alone.  Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, offsets[row:last + 1] - offsets[row], data[offsets[row]:offsets[last]]
        row = last


#: A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that separate words: space, tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def word_shingles(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words of each text, and the offsets of
    each text's first; a shorter text is one run, one without words has none.
    Letters A-Z are read as lower case."""
    lowered = LOWER[data]
    hashes = ByteHash(lowered)
    space = SPACE[lowered]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.ones(len(data), bool)
    after[:-1] = before[1:] | space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    each = hashes.of(starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    runs = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=at[1:])
    index = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], runs)
    end = np.repeat(first[1:], runs)
    total = np.zeros(len(index), np.uint64)
    for step in range(words):
        use = index + step < end
        total = total * np.uint64(0xD6E8FEB86659FD93 % WRAP) + np.where(use, each[np.minimum(index + step, max(0, len(each) - 1))]
                                                                       if len(each) else np.uint64(0), np.uint64(step + 1))
    return mix(total), at
