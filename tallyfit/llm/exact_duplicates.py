"""Exact duplicates through counting quotient filters.

Every part of the corpus puts the fingerprints of its texts into a filter. A filter
splits a fingerprint into a quotient, which is kept as a place, and a remainder, which
is kept in order of the quotients, with a count where texts repeat. Filters are thus sorted
lists in a compact form and are merged without loss. They are cut into ranges of
fingerprints, so that a range's filters meet in one task and none holds a whole corpus.

Only texts whose fingerprint has a count above one are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.grams import cut, pack, totals, unpack
from tallyfit.llm.tokens import column
from tallyfit.session import stored
from tallyfit.sources.tables import table_path

FILTER_ROWS = 1 << 20  # fingerprints per filter of a part, and about as many per merged range
MIN_BITS = 8
LARGE = 1000  # a group with one row in so many is joined by broadcast; there are at most so many

FILTER = "part long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"
NAMES = [name.split()[0] for name in FILTER.split(", ")]


def build_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, ...]:
    """The filter of sorted distinct keys that share their first ``bits`` bits.

    ``occupied`` has a bit per quotient, ``run_ends`` one per remainder (the last of its
    quotient) and ``repeated`` one per remainder with a count above one."""
    quotient_bits = max(0, ceil(log2(len(keys))))
    rest = 64 - bits - quotient_bits
    quotient = (keys >> np.uint64(rest)).astype(np.int64) & ((1 << quotient_bits) - 1)
    occupied = np.zeros(1 << quotient_bits, dtype=bool)
    occupied[quotient] = True
    run_ends, repeated = np.append(quotient[1:] != quotient[:-1], True), counts > 1
    one = np.array([0, len(keys)])
    return (np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(), pack(keys & np.uint64((1 << rest) - 1), one, -(-rest // 8))[0],
            np.packbits(repeated).tobytes(), counts[repeated].astype(np.int64).tobytes())


def read_filter(part: int, bits: int, occupied: bytes, run_ends: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a filter and their counts."""
    def flags(data: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(data, dtype=np.uint8)).astype(bool)

    # The quotient bits follow from the number of keys: the last set bit of the run ends.
    n = int(np.flatnonzero(flags(run_ends))[-1]) + 1
    rest = 64 - bits - max(0, ceil(log2(n)))
    ends = flags(run_ends)[:n]
    quotient = np.flatnonzero(flags(occupied))[np.cumsum(ends) - ends]
    keys = np.uint64(part << (64 - bits)) + (quotient.astype(np.uint64) << np.uint64(rest)) + unpack(remainders, -(-rest // 8))
    number = np.ones(n, dtype=np.int64)
    number[flags(repeated)[:n]] = np.frombuffer(counts, dtype=np.int64)
    return keys, number


def _filters(bits: int):
    """Batches of fingerprints to filters, one per range of fingerprints."""
    def built(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        parts, first = cut(found, bits)
        rows = [(int(part), *build_filter(found[a:b], counts[a:b], bits)) for part, a, b in zip(parts, first[:-1], first[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(values, pa.binary() if i else pa.int64()) for i, values in enumerate(zip(*rows, strict=True))], names=NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy().view(np.uint64))
                size += batch.num_rows
            if size >= FILTER_ROWS:
                yield built(held)
                held, size = [], 0
        if held:
            yield built(held)
    return run


def _merged(bits: int):
    """The filters of one range to the fingerprints with a count above one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            parts = [read_filter(row["part"], bits, *(row[name] for name in NAMES[1:])) for row in batch.to_pylist()]
            keys, counts = totals(np.concatenate([keys, *(k for k, _ in parts)]), np.concatenate([counts, *(n for _, n in parts)]))
        several = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(keys[several].view(np.int64)), pa.array(counts[several])], names=["fingerprint", "n"])
    return run


def repeated_fingerprints(marks: DataFrame) -> DataFrame:
    """Fingerprints that several rows of ``marks`` have: ``fingerprint, n``."""
    bits = max(MIN_BITS, ceil(log2(max(1, marks.count()) / FILTER_ROWS)))
    filters = marks.select("fingerprint").mapInArrow(_filters(bits), FILTER)
    return filters.groupBy("part").applyInArrow(_merged(bits), "fingerprint long, n long")


def join_counted(rows: DataFrame, groups: DataFrame, key: str, total: int, how: str) -> DataFrame:
    """Join ``rows`` with ``groups`` (``key``, ``n`` rows each) without moving a large group into one task.

    Groups of at least ``total`` / ``LARGE`` rows are at most ``LARGE`` and go to all tasks; the
    others are joined as Spark sees fit."""
    large = F.broadcast(groups.where(F.col("n") * LARGE >= total))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col("n") * LARGE < total), key, how)
    return rows.join(large, key).unionByName(others)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, text_sha256``, one row per row of ``docs``.

    Texts are equal if their bytes are; a null text equals an empty one. ``keep_id`` is the
    largest doc_id of the group, null only if all are. Rows that repeat a doc_id count as
    documents of their own. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    marks = docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")).transform(stored)
    repeated, total = repeated_fingerprints(marks).transform(stored), marks.count()
    suspects = join_counted(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint")), repeated, "fingerprint", total, "inner")
    # Grouping by the text itself compares whole texts; copies are added up before they are moved.
    groups = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "n").transform(stored)
    joined = join_counted(marks.select("doc_id", "text_sha256"), groups, "text_sha256", total, "left")
    alone = F.col("n").isNull()
    return joined.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                         F.when(alone, 1).otherwise(F.col("n")).cast("long").alias("group_size"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the copy that stays of each text, the one with the largest doc_id."""
    found = exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
