"""Phrases whose words stand together more often than their frequencies explain.

Most word sequences are rare, and a plain count would move every one of them. Here a
first pass over the texts only finds out which sequences may be frequent: each hash
partition of the sequences is summed up by a Misra-Gries summary. Whenever it has
too many counters, it lowers all of them by the same amount and drops those at zero.
With more counters than the partition's occurrences divided by the threshold, less
than the threshold is ever taken off, so every frequent sequence survives. Those that
cannot reach the threshold even with all that was taken off are left out. Summaries of
parts can be merged in any order.

The survivors mark the bits of a filter of fixed size. A second pass counts exactly the
sequences whose bit is set; a wrongly set bit costs time but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm import grams
from tallyfit.llm.tokens import Words, column, find_words, slices, window_hashes
from tallyfit.session import stored
from tallyfit.sources.tables import table_path

MAX_WORDS, LEAST, INSIDE, TOP = 3, 10, 50, 2000
SLICE = 2 << 20  # bytes of text counted exactly at a time
SUMMARY_KEYS = 4_000_000  # sequences added up before they are shuffled
ROOM = 4  # counters of a summary, as a multiple of the fewest that keep every frequent sequence
FILTER_BITS = 27  # the filter has 2^27 bits, 16 MB, whatever the input
UNKNOWN = "und"  # language of texts without one

# Pieces end at these signs and at line breaks; words also end at spaces and tabs.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True


def _sequences(batch: pa.RecordBatch, longest: int) -> tuple[Words, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of a slice, the text of each, and per length the first words of all sequences inside pieces with their keys."""
    words = find_words(column(batch, "text"), SEPARATORS, lower=True)
    text = words.text_of
    piece = np.cumsum(BREAKS[words.data])[words.start]
    joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])  # with the next word
    languages = column(batch, "lang").dictionary_encode()
    marks = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in languages.dictionary.to_pylist()]
    mark = np.array(marks, dtype=np.uint64)[languages.indices.to_numpy()][text] if len(text) else np.zeros(0, dtype=np.uint64)
    hashes, found = words.hashes(), []
    whole = np.ones(len(text), dtype=bool)
    for length in range(1, longest + 1):
        if length > 1:
            whole = whole[:-1] & joined[length - 2:] if len(whole) else whole
        first = np.flatnonzero(whole)
        # The language is mixed in before the last scramble, so that a key's leading bits depend on it.
        keys = window_hashes(hashes, length)[first] ^ mark[first]
        found.append((first, keys * np.uint64(0x9E3779B97F4A7C15)))
    return words, text, found


def _summaries(bits: int, longest: int):
    """Batches of (lang, text) to the counts of all sequences by hash partition, with their sum."""
    def summary(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        part, first = grams.cut(keys, bits)
        mass = np.add.reduceat(counts, first[:-1]) if len(part) else counts
        return pa.RecordBatch.from_arrays([pa.array(part), pa.array(mass), pa.array(grams.pack_keys(keys, bits, first), pa.binary()),
                                           pa.array(grams.pack(counts, first), pa.binary())], names=["part", "mass", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            held += [keys for _, keys in _sequences(batch, longest)[2]]
            size += sum(map(len, held[-longest:]))
            if size >= SUMMARY_KEYS:
                yield summary(held)
                held, size = [], 0
        if held:
            yield summary(held)
    return run


def merge_summaries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Add up counters and, if more than ``capacity`` are left, lower all by the largest count that has no room.

    Also returns by how much."""
    keys, counts = grams.totals(keys, counts)
    if len(keys) <= capacity:
        return keys, counts, 0
    lowered = int(np.partition(counts, len(keys) - capacity - 1)[len(keys) - capacity - 1])
    left = counts > lowered
    return keys[left], counts[left] - lowered, lowered


def _survivors(bits: int, least: int):
    """The summaries of one hash partition to its part of the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, lowered, part = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), 0, None
        for batch in batches:
            part, mass = column(batch, "part")[0], column(batch, "total")[0].as_py()
            more = [grams.unpack_keys(k.as_buffer()) for k in column(batch, "keys")]
            sizes = [grams.unpack(n.as_buffer()).astype(np.int64) for n in column(batch, "counts")]
            keys, counts, less = merge_summaries(np.concatenate([keys, *more]), np.concatenate([counts, *sizes]), ROOM * (mass // least + 1))
            lowered += less
        keys = keys[counts + lowered >= least]
        own = np.zeros(1 << (FILTER_BITS - bits), dtype=bool)
        own[(keys >> np.uint64(8 * grams.KEY_BYTES - FILTER_BITS + bits)).astype(np.int64)] = True
        yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int64()), pa.array([np.packbits(own).tobytes()], pa.binary())], names=["part", "bits"])
    return run


def _exact(sent, longest: int):
    """Batches of (lang, text) to the counts of the sequences that pass the filter, and of all words (``length`` 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.frombuffer(sent.value, dtype=np.uint8)
        for batch in slices(batches, limit=SLICE):
            words, text, found = _sequences(batch, longest)
            lang = column(batch, "lang")
            offsets = np.append(0, np.cumsum(words.end - words.start))
            letters = words.data[~SEPARATORS[words.data]]
            spelled = pa.Array.from_buffers(pa.large_utf8(), len(words.start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            parts = [(lang, pa.array([""] * len(lang), pa.large_utf8()), 0, words.counts)]
            for length, (first, keys) in enumerate(found, 1):
                place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                likely = np.flatnonzero(passes[place >> 3] >> (7 - (place & 7)) & 1)
                _, example, counts = np.unique(keys[likely], return_index=True, return_counts=True)
                at = first[likely[example]]
                phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(at + k)) for k in range(length)), pa.scalar(" ", pa.large_utf8()))
                parts.append((lang.take(pa.array(text[at])), phrase, length, counts))
            for names, phrase, length, counts in parts:
                yield pa.RecordBatch.from_arrays([names.cast(pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(names), length), pa.int32()), pa.array(counts, pa.int64())],
                                                 names=["lang", "phrase", "length", "n"])
    return run


def frequent_phrases(docs: DataFrame, longest: int = MAX_WORDS, least: int = LEAST) -> DataFrame:
    """Exact counts of all sequences of up to ``longest`` words that occur ``least`` times or more in a language: ``lang, phrase, length, n``.

    A row of length 0 per language has the number of its words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits = grams.partition_bits(texts)
    summaries = texts.mapInArrow(_summaries(bits, longest), "part long, mass long, keys binary, counts binary")
    summaries = summaries.withColumn("total", F.sum("mass").over(Window.partitionBy("part")))
    passes = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    each = 1 << (FILTER_BITS - 3 - bits)
    for row in summaries.groupBy("part").applyInArrow(_survivors(bits, least), "part long, bits binary").collect():
        passes[row.part * each:(row.part + 1) * each] = np.frombuffer(row.bits, dtype=np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(passes.tobytes())
    counts = texts.mapInArrow(_exact(sent, longest), "lang string, phrase string, length int, n long")
    return counts.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, longest: int = MAX_WORDS, least: int = LEAST, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they explain it
    best, and ``n`` all words of the language; ``score`` is a million times a² / (l * r),
    rounded down. Words are lower-cased (A-Z) and phrases never cross punctuation or line
    breaks. A phrase is left out if ``inside`` percent of its occurrences or more lie in
    one longer phrase. Equal scores are ordered by count, then by the phrase's bytes.

    A null text is empty, a null language is ``und``. Rows that repeat count again. Without
    words there is no phrase."""
    counts = frequent_phrases(docs, longest, least).transform(stored)
    single = counts.where("length > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ", -1)
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.select("lang", "phrase", "words", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Counts of up to 14 digits: the products fit into the 38 digits of a decimal.
    exact = {name: F.col(name).cast("decimal(14,0)") for name in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.withColumn("score", score.cast("long"))
    scored = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"))

    sizes = F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    shorter = phrases.where("length > 2").select("lang", "words", "length", "a", sizes)
    shorter = shorter.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    longer = shorter.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sums = counts.where("length = 0").select("lang", "n")
    return best.join(sums, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
