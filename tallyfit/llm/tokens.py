"""Words of Arrow text batches as flat numpy arrays.

A batch of texts is cut into slices of about a megabyte, and all words of a
slice are found and hashed with whole-array operations, so memory is bounded by
the slice (or by one text, if that is longer) and no per-word Python runs.
Texts are handled as UTF-8 bytes: every separator is an ASCII byte, which never
occurs inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Separators of letter-and-digit words: every ASCII character but 0-9, A-Z and a-z.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers; a longer list begins with the shorter one."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = multipliers(256, 11)


@dataclass
class Words:
    """All words of a slice of texts.

    ``data``: the texts' bytes; ``text_start``: where each text begins in it, plus
    the end; ``start`` and ``end``: byte range of each word; ``first``: index of each
    text's first word, plus the number of words."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return range_hashes(self.data, self.start, self.end)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every non-empty, non-overlapping byte range of ``data``."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    offset = np.arange(int(length.sum())) - np.repeat(first, length)
    values = _BYTE_VALUES[data[np.repeat(start, length) + offset]]
    values *= multipliers(int(length.max()), 23)[offset]
    return mix(np.add.reduceat(values, first) + length.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive values (also across texts)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(multipliers(size, 37)):
        total += words[k:k + n] * factor
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words that begin a run of ``size`` words inside one text."""
    counts = np.diff(first)
    if not counts.sum():
        return np.zeros(0, dtype=np.int64)
    last = np.repeat(first[1:], counts)
    index = np.arange(len(last))
    return index[index + size <= last]


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Find all words of ``texts``; a null text has none. ``lower`` folds A-Z to a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, dtype=np.uint8)
    text_start = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = text_start[(text_start > 0) & (text_start < len(data))]  # a text's end also ends its last word
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, text_start, start, end, np.searchsorted(start, text_start))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice have about ``limit`` bytes; every row is kept."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.asarray(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for begin, stop in zip(cuts, cuts[1:], strict=False):
            if stop > begin:
                yield batch.slice(begin, stop - begin)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
