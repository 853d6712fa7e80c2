"""Counts of hashed word sequences, packed by hash partition.

A slice of texts gives one row per hash partition: the sorted keys that fall into it and
how often each occurs in the slice. Equal sequences are thus added up before they
are shuffled, and the rest of a key takes five bytes.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BYTES, COUNT_BYTES = 5, 4
PARTITION_BYTES = 1 << 25  # text whose sequences share a hash partition
MIN_BITS, MAX_BITS = 8, 22


def partition_bits(texts: DataFrame) -> int:
    """How many leading bits of a key name its hash partition, so that partitions stay of one size."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return min(MAX_BITS, max(MIN_BITS, ceil(log2(size / PARTITION_BYTES))))


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each key's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def cut(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash partitions of sorted keys and where each begins, plus the end."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.append(len(part) > 0, part[1:] != part[:-1]))
    return part[first], np.append(first, len(part))


def _planes(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def pack_keys(keys: np.ndarray, bits: int, first: np.ndarray, width: int = KEY_BYTES) -> list[bytes]:
    """The keys of each partition as steps from key to key; equal bytes of all steps stand together, so they compress."""
    rest = keys << np.uint64(bits) >> np.uint64(64 - 8 * width)
    steps = np.diff(rest, prepend=np.uint64(0))
    steps[first[:-1]] = rest[first[:-1]]
    return pack(steps, first, width)


def pack(values: np.ndarray, first: np.ndarray, width: int = COUNT_BYTES) -> list[bytes]:
    planes = _planes(values, width)
    return [planes[a:b].T.tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def unpack(data: bytes, width: int = COUNT_BYTES) -> np.ndarray:
    stored = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    planes = np.zeros((stored.shape[1], 8), dtype=np.uint8)
    planes[:, :width] = stored.T
    return planes.view("<u8").ravel()


def unpack_keys(data: bytes, width: int = KEY_BYTES) -> np.ndarray:
    """What :func:`pack_keys` kept of the keys: the bits after those of the partition."""
    return np.cumsum(unpack(data, width), dtype=np.uint64)
