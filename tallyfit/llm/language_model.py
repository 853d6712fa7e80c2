"""Text scoring with a smoothed n-gram model as a weighted backoff automaton.

Every n-gram of the training texts is a state. An arc reads the next token at its
log-probability and leads to the longest state that fits; a state without an arc for the
token fails over to the state without its first word, at the cost of a weight. One pass
from left to right adds the weights up.

No n-gram is left out, so the automaton grows with the corpus and never stands in one
place. Texts are dealt into blocks. A block asks for the counts of the n-grams that it
holds, hash partition by hash partition, and so gets the part of the automaton that its texts
can reach. The counts of its own training texts travel with the question, so that asking and
counting are one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import grams
from tallyfit.llm.tokens import column, find_words, slices, window_hashes, window_starts
from tallyfit.sources.tables import table_path

ORDER = 3
PRIOR = 50.0  # how many occurrences of a context the shorter one's probabilities weigh as much as
END = np.uint64(1)  # the token after the last word
BLOCK_BYTES = 4 << 20
TOKEN_BYTES = 7  # kept of a single token's key, so that no two tokens share a count


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the end of each text among them, and each text's first token plus their number."""
    words = find_words(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows to blocks of about ``BLOCK_BYTES`` of text, each compressed as a whole."""
    for part in slices(batches, limit=BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write(part)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["rows"])


def read_block(group: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in group["rows"])


def block_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`token_hashes`, for a whole block, reading a slice of its texts at a time."""
    parts = [token_hashes(column(part, "text")) for part in slices(iter(block.select(["text"]).to_batches()))]
    hashes = np.concatenate([h for h, _ in parts])
    return hashes, np.append(0, np.cumsum(np.concatenate([np.diff(first) for _, first in parts])))


def block_grams(hashes: np.ndarray, first: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per length, where the n-grams inside texts begin and their keys."""
    starts = [window_starts(first, length) for length in range(1, order + 1)]
    return [(at, window_hashes(hashes, length)[at]) for length, at in enumerate(starts, 1)]


def _questions(bits: int, order: int):
    """A block of texts to its distinct n-grams by hash partition, with their number in its training texts.

    Single tokens have partitions of their own, numbered below zero."""
    def run(group: pa.Table) -> pa.Table:
        block = read_block(group)
        hashes, first = block_tokens(block)
        learned = np.repeat(block["learn"].to_numpy(), np.diff(first))
        found, out = block_grams(hashes, first, order), []
        longer = (np.concatenate([at for at, _ in found[1:]]), np.concatenate([keys for _, keys in found[1:]])) if order > 1 else found[0]
        for kind, (at, keys) in ((TOKEN_BYTES, found[0]), (grams.KEY_BYTES, longer))[:order]:
            distinct, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, learned[at], minlength=len(distinct)).astype(np.int64)
            part, cuts = grams.cut(distinct, bits)
            number = part - (1 << bits) if kind == TOKEN_BYTES else part
            out.append((number, grams.pack_keys(distinct, bits, cuts, kind), grams.pack(counts, cuts)))
        number = np.concatenate([n for n, _, _ in out])
        return pa.table({"part": number, "block": np.full(len(number), group["block"][0].as_py()), "keys": pa.array([k for _, keys, _ in out for k in keys], pa.binary()),
                         "counts": pa.array([c for _, _, counts in out for c in counts], pa.binary())})
    return run


def _answers(asked: pa.Table) -> pa.Table:
    """The questions of all blocks to one hash partition, answered with the sums of their counts."""
    part = asked["part"][0].as_py()
    keys = [grams.unpack_keys(k.as_buffer(), TOKEN_BYTES if part < 0 else grams.KEY_BYTES) for k in asked["keys"]]
    counts = np.concatenate([grams.unpack(c.as_buffer()) for c in asked["counts"]])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)[place]
    ends = np.append(0, np.cumsum([len(k) for k in keys]))
    return pa.table({"block": asked["block"], "part": asked["part"], "counts": pa.array(grams.pack(totals, ends, 8), pa.binary())})


def read_texts(first: np.ndarray, counts: list[np.ndarray], total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Log10 weights that the automaton adds up at each token: by single tokens, and by all its states.

    ``counts``: per length, the training count of the n-gram that ends at each token, 0 where
    the text has none. All tokens are read at once: which state a token is read
    from depends only on the tokens just before it."""
    base = np.log10((counts[0] + 1) / (total + distinct + 1))
    weight = base
    for shorter, longer in zip(counts, counts[1:], strict=False):
        context = np.append(0, shorter[:-1])
        context[first[:-1]] = 0  # no state is carried into the next text
        arc = np.log10((longer + PRIOR * 10**weight) / (context + PRIOR))
        failure = np.log10(PRIOR / (context + PRIOR))
        weight = np.where(longer > 0, arc, failure + weight)
    return base, weight


def _scores(bits: int, order: int, total: int, distinct: int):
    """A block of texts and the answers to its questions to the score of every text."""
    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = read_block(group)
        hashes, first = block_tokens(block)
        found = block_grams(hashes, first, order)
        answers = answers.sort_by("part")
        single = answers["part"].to_numpy() < 0
        known = [grams.unpack(c.as_buffer(), 8).astype(np.int64) for c in answers["counts"]]
        sums = [np.concatenate([k for k, s in zip(known, single, strict=True) if s == kind] or [np.zeros(0, dtype=np.int64)]) for kind in (True, False)]
        keys = [np.unique(found[0][1]), np.unique(np.concatenate([k for _, k in found[1:]] or [hashes[:0]]))]
        counts = []
        for length, (at, own) in enumerate(found, 1):
            ending = np.zeros(len(hashes), dtype=np.int64)
            ending[at + length - 1] = sums[length > 1][np.searchsorted(keys[length > 1], own)]
            counts.append(ending)
        base, weight = read_texts(first, counts, total, distinct)
        add = lambda values: np.add.reduceat(values, first[:-1])
        return pa.table({"doc_id": block["doc_id"], "n_tokens": np.diff(first), "n_known": add((counts[0] > 0).astype(np.int64)), "base_score": add(base), "score": add(weight)})
    return run


def _distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=4 << 20):
        found, counts = np.unique(token_hashes(column(batch, "text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["token", "n"])


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Score every ``text`` with a model of the texts for which ``learn`` is true.

    Returns per row ``doc_id, n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (single tokens, one added to each count) and
    ``score`` (n-grams of up to ``order`` tokens), both log10 probabilities of the whole text.
    A null text is an empty one and has its end alone; a null ``learn`` is false. Repeated rows
    are scored, and learned from, each by itself. Without training texts every token is
    unknown. An empty table gives no rows."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    tokens = texts.where("learn").select("text").mapInArrow(_distinct_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    bits = grams.partition_bits(texts)
    # Both uses of the blocks read the same shuffled copy.
    blocks = texts.mapInArrow(_blocks, "rows binary").withColumn("block", F.xxhash64("rows")).groupBy("block")
    asked = blocks.applyInArrow(_questions(bits, order), "part long, block long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answers, "block long, part long, counts binary")
    scores = blocks.cogroup(answers.groupBy("block")).applyInArrow(_scores(bits, order, total, distinct), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those that a checksum of their id does not hold out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(spark.read.parquet(table_path(data_dir, "documents")), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
