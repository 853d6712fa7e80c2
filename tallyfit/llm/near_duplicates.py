"""Near-duplicate documents: MinHash bands with sequential Bayesian verification.

1. Every document gets its set of word shingles, a MinHash signature of it, and
   one key per band of the signature. Documents with equal sets are merged first.
2. Documents that share a band are candidates. Their signatures are compared in
   batches; after each batch a pair is dropped if, given the agreements so far,
   the chance that its similarity reaches the threshold is below ``MISS``.
3. Survivors are checked on their full shingle sets, so no wrong link remains.

Only membership in a component matters, so a band's documents are first compared
with its smallest document. All pairs that this leaves in different components
are then compared as well; a large group of copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.components import connected_components
from tallyfit.llm.tokens import column, find_words, mix, multipliers, slices, window_hashes
from tallyfit.session import stored
from tallyfit.sources.tables import table_path

BANDS, ROWS = 24, 4  # a pair at similarity 0.8 shares no band with probability 3e-6
BATCH = 16  # signature values compared at a time
CROWDED, BLOCK = 20, 4096  # bands with more documents are compared in blocks of so many
MISS = 1e-4  # largest posterior chance of a link at which a pair is dropped


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text. A text of fewer words is one shingle; without words, none."""
    words = find_words(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= size:
            sets.append(np.unique(windows[begin:end - size + 1]))
        else:
            sets.append(window_hashes(hashes[begin:end], end - begin) if end > begin else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row per set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *(len(s) for s in sets[:-1])])
    n = BANDS * ROWS
    result = np.empty((len(sets), n), dtype=np.uint32)
    for k, (factor, shift) in enumerate(zip(multipliers(n, 41), multipliers(n, 43), strict=True)):
        hashed = ((values * factor + shift) >> np.uint64(32)).astype(np.uint32)
        result[:, k] = np.minimum.reduceat(hashed, first)
    return result


def _sketch(size: int):
    """Batches of (id, text) to set size, two 64-bit sums that identify the set, bands and signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(column(batch, "text"), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, marks = [None] * len(sets), [None] * len(sets)
            if full:
                found = signatures([sets[i] for i in full])
                keys = found.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                keys = mix((keys * multipliers(ROWS, 47)).sum(axis=2, dtype=np.uint64) + multipliers(BANDS, 53)).view(np.int64)
                for i, key, mark in zip(full, keys, found, strict=True):
                    bands[i], marks[i] = key, mark.tobytes()
            with np.errstate(over="ignore"):
                sums = [np.array([s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [column(batch, "id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s[0] for s in sums], pa.int64()), pa.array([s[1] for s in sums], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["id", "n", "key1", "key2", "bands", "signature"])
    return run


@cache
def fewest_agreements(threshold: float, miss: float) -> tuple[int, ...]:
    """Per number of batches compared, the fewest agreements that keep a pair.

    With a uniform prior, the similarity after m agreements in n values follows
    Beta(m + 1, n - m + 1), whose chance of lying above t is that of at most m
    successes in n + 1 trials of chance t."""
    from math import comb

    limits = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return tuple(limits)


def _likely(threshold: float, miss: float):
    """Batches of (a, b, signature_a, signature_b) to the pairs that no batch of values rules out, with their agreements."""
    limits = fewest_agreements(threshold, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(column(batch, c).to_pylist()), dtype=np.uint32).reshape(-1, BANDS * ROWS)
                           for c in ("signature_a", "signature_b"))
            alive, agreed = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for k, least in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                agreed[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[agreed[alive] >= least]
            yield pa.RecordBatch.from_arrays([column(batch, "a").take(pa.array(alive)), column(batch, "b").take(pa.array(alive)),
                                              pa.array(agreed[alive])], names=["a", "b", "agreed"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(column(batch, "text"), size)]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(sets, pa.binary())], names=["id", "shingles"])
    return run


def _linked(percent: int):
    """Batches of (a, b, shingles_a, shingles_b) to the pairs whose sets are similar enough."""
    def similar(left: bytes, right: bytes) -> bool:
        x, y = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(x.as_buffer(), y.as_buffer()) for x, y in zip(column(batch, "shingles_a"), column(batch, "shingles_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _block_links(percent: int):
    """One block of a crowded band to its links: every document outside the band's main group against all others.

    Only links leave the task. Common shingles are counted through a sorted list of all
    shingles in the block, one document at a time."""
    limits = fewest_agreements(percent / 100, MISS)

    def run(block: pa.Table) -> pa.Table:
        ids, groups, outer, inner = (block[c].to_numpy() for c in ("id", "component", "outer", "inner"))
        marks = np.frombuffer(b"".join(block["signature"].to_pylist()), dtype=np.uint32).reshape(-1, BANDS * ROWS)
        sets = [np.frombuffer(x, dtype=np.uint64) for x in block["shingles"].to_pylist()]
        others = np.flatnonzero(inner)
        sizes = np.array([len(x) for x in sets])
        values = np.concatenate([sets[i] for i in others] or [np.zeros(0, dtype=np.uint64)])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(others, sizes[others])[order]
        found = []
        for i in np.flatnonzero(outer):
            alive = others[groups[others] != groups[i]]
            agreed = np.zeros(len(alive), dtype=np.int64)
            for k, least in enumerate(limits):
                part = slice(k * BATCH, (k + 1) * BATCH)
                agreed += (marks[alive, part] == marks[i, part]).sum(axis=1)
                alive, agreed = alive[agreed >= least], agreed[agreed >= least]
            if len(alive):
                low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
                common = np.bincount(np.concatenate([owner[a:b] for a, b in zip(low, high, strict=True)]), minlength=len(ids))[alive]
                found += [(ids[i], ids[j]) for j in alive[100 * common >= percent * (sizes[i] + sizes[alive] - common)]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, n_shingles, component_id``, one row per row of ``docs``.

    Texts are linked when their sets of ``size``-word shingles (A-Z lower-cased) have
    100 * intersection >= ``percent`` * union. ``component_id`` is the smallest doc_id
    reachable over links. A null, empty or blank text has no shingles and no link. A
    null doc_id takes part but is never the smallest. Rows that repeat a doc_id should
    repeat its text. An empty table gives no rows."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    marks = texts.mapInArrow(_sketch(size), "id long, n long, key1 long, key2 long, bands array<long>, signature binary").transform(stored)
    same = marks.where("n > 0").groupBy("key1", "key2").agg(F.min("id").alias("first")).transform(stored)
    firsts = marks.join(same.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"]).transform(stored)

    banded = firsts.select("id", "n", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = banded.join(leaders, "band").transform(stored)

    def likely(pairs: DataFrame) -> DataFrame:
        side = {c: firsts.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("signature").alias(f"signature_{c}")) for c in "ab"}
        sized = pairs.join(side["b"], "b").join(side["a"], "a").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        return sized.select("a", "b", "signature_a", "signature_b").mapInArrow(_likely(percent / 100, MISS), "a long, b long, agreed long")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("a", "b").transform(stored)
        # Stored, the ids are known to be few, and the texts need no shuffle to be found.
        needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().transform(stored)
        sets = texts.join(needed, "id", "left_semi").mapInArrow(_sets(size), "id long, shingles binary").dropDuplicates(["id"])
        side = {c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab"}
        return pairs.join(side["b"], "b").join(side["a"], "a").select("a", "b", "shingles_a", "shingles_b").mapInArrow(_linked(percent), "a long, b long")

    # Each document with the most similar of its bands' smallest documents.
    near = likely(members.select(F.col("leader").alias("a"), F.col("id").alias("b")).where("a != b").distinct())
    near = near.groupBy("b").agg(F.max_by("a", F.struct("agreed", -F.col("a"))).alias("a"))
    found = links(near).transform(stored)
    groups = connected_components(found).transform(stored)

    # In every band, the pairs that are still apart; one side is outside the smallest document's group.
    group = F.coalesce("component", "id").alias("component")
    placed = members.join(groups, F.col("id") == F.col("node"), "left").select("band", "leader", "members", "id", "n", group)
    tops = placed.groupBy("band").agg(F.max(F.when(F.col("id") == F.col("leader"), F.col("component"))).alias("top"),
                                      F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = placed.join(tops.select("band", "top"), "band").transform(stored)
    few = placed.where(F.col("members") <= CROWDED)
    outside = few.where("component != top").select("band", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("group_a"))
    apart = (outside.join(few.withColumnRenamed("id", "b"), "band")
             .where("group_a != component and (component = top or a < b)")
             .where(f"100 * least(n_a, n) >= {percent} * greatest(n_a, n)")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    # Bands with many documents are compared block by block inside tasks, so their pairs are never rows.
    many = placed.where(F.col("members") > CROWDED).withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # A document stands once in each block, also where it is on both sides.
    outer = F.col("component") != F.col("top")
    left = many.where(outer).select("band", "id", "component", own.alias("row"), every.alias("column"), F.lit(True).alias("outer"), F.lit(False).alias("inner"), own.alias("own"))
    right = many.select("band", "id", "component", every.alias("row"), own.alias("column"), outer.alias("outer"), F.lit(True).alias("inner"), own.alias("own"))
    sides = left.where("column != own").union(right.withColumn("outer", F.col("outer") & (F.col("row") == F.col("own")))).drop("own")
    crowd = texts.join(many.select("id").distinct().transform(stored), "id", "left_semi").mapInArrow(_sets(size), "id long, shingles binary").dropDuplicates(["id"])
    crowd = crowd.join(firsts.select("id", "signature"), "id")
    blocks = sides.join(crowd, "id").groupBy("band", "row", "column")
    found = found.union(links(likely(apart))).union(blocks.applyInArrow(_block_links(percent), "a long, b long"))
    groups = connected_components(found)

    reached = same.join(groups, F.col("first") == F.col("node"), "left").select("key1", "key2", F.coalesce("component", "first").alias("component_id"))
    return (marks.drop("bands", "signature").join(reached, ["key1", "key2"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles; the smallest document of each is kept."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), size=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
