"""A compressed full-text index over word sequences, searched for many windows at once.

The index is the Burrows-Wheeler transform of all sequences in a wavelet tree: one
bit vector per bit of the word numbers, packed, with a count before every 64 bits.
Backward search reads a window from its last word to its first and narrows the range of
index rows that begin with what was read. Rows are ordered by their first
``length`` words only, which is all that windows of that length need.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1].astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FmIndex:
    """``sequences`` end to end in ``words`` (any numbers), each beginning at one of ``first``."""

    def __init__(self, words: np.ndarray, first: np.ndarray, length: int):
        self.length = length
        self.alphabet, numbers = np.unique(words, return_inverse=True)
        text = np.insert(numbers + 1, first, 0)  # a 0 before every sequence, which no window contains
        self.rows, groups = self._sort(text, length)
        last = text[self.rows - 1]
        self.levels, order = [], last
        self.starts = np.arange(len(self.alphabet) + 1)  # of each word's rows at the lowest level
        for shift in range(int(len(self.alphabet)).bit_length() - 1, -1, -1):
            bits = (order >> shift) & 1
            self.levels.append((shift, Bits(bits), int(len(bits) - bits.sum())))
            order = np.concatenate([order[bits == 0], order[bits == 1]])
        self.lowest = self._down(np.zeros(len(self.alphabet) + 1, dtype=np.int64), self.starts)
        self.smaller = np.append(0, np.cumsum(np.bincount(last, minlength=len(self.alphabet) + 1)))[:-1]
        edges = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        self.edges = np.append(edges, len(text))  # where the first ``length`` words change
        self.group_of = groups

    @staticmethod
    def _sort(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions ordered by their next words, at least ``length``, and each one's group of equal words."""
        rank, reach = text.astype(np.int64), 1
        while reach < length:
            step = min(reach, length - reach)
            later = np.append(rank[step:], np.zeros(step, dtype=np.int64))[:len(rank)]
            _, rank = np.unique(rank * (int(rank.max()) + 1) + later, return_inverse=True)
            reach += step
        rows = np.argsort(rank, kind="stable")
        return rows, rank[rows]

    def _down(self, at: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Follow positions to the lowest level along the bits of ``words``."""
        for shift, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where((words >> shift) & 1, zeros + ones, at - ones)
        return at

    def extend(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows that begin with a word followed by what the given ranges begin with."""
        shift = self.smaller[words] - self.lowest[words]
        return shift + self._down(low, words), shift + self._down(high, words)

    def windows(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For every window of streamed sequences, the group of index rows that begin with it, or -1.

        ``first``: where each sequence begins in ``words``, and their end. The result has a place
        for each word and -1 where no window begins. Sequences are read side by side from their
        ends. While windows are found, one more word is enough for the next: its range is widened
        again to all rows that share the first ``length`` words. After a miss a window is read anew."""
        place = np.searchsorted(self.alphabet, words)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == words
        numbers = np.where(known, place + 1, 0)
        result = np.full(len(words), -1)
        count = np.diff(first) - self.length + 1
        order = np.argsort(-count, kind="stable")
        begin, count = first[:-1][order], count[order]
        group = np.full(len(order), -1)
        for step in range(int(max(count.max(initial=0), 0))):
            n = int(np.searchsorted(-count, -step))
            at = begin[:n] + count[:n] - 1 - step
            fresh = np.flatnonzero(group[:n] < 0)
            again = np.flatnonzero(group[:n] >= 0)
            for some, depth in ((again, 1), (fresh, self.length)):
                low = self.edges[group[some]] if depth == 1 else np.zeros(len(some), dtype=np.int64)
                high = self.edges[group[some] + 1] if depth == 1 else np.full(len(some), self.edges[-1])
                for back in range(depth - 1, -1, -1):
                    word = numbers[at[some] + back]
                    low, high = self.extend(low, high, word)
                    high = np.where(word > 0, high, low)
                found = high > low
                group[some] = np.where(found, self.group_of[np.minimum(low, len(self.group_of) - 1)], -1)
            result[at] = group[:n]
        return result

    def least(self, values: np.ndarray) -> np.ndarray:
        """The smallest of each group's values, given one value per word of the index (and one per sequence mark)."""
        return np.minimum.reduceat(values[self.rows], self.edges[:-1])
