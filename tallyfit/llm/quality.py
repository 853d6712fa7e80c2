"""Quality rules: how far a document's letters and words lie from its language.

Every language gets two reference histograms over all its documents: classes of
characters, and its common words. A document is compared with both by
Jensen-Shannon distance. Texts too short for a steady histogram are not judged
by it, nor are those of a language with too little text for one: another
language's reference would reject them. Repeated windows of words are judged first, by plain counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm.tokens import PUNCTUATION, SPACES, Words, column, find_words, mix, range_hashes, slices, window_hashes, window_starts
from tallyfit.session import stored
from tallyfit.sources.tables import table_path

COMMON_WORD = 0.005  # share of a language's words that makes a word common: at most 200 are
REFERENCE_TEXTS, REFERENCE_WORDS = 20, 10_000  # languages with fewer texts (of CLASS_CHARS) or words are not judged by it
STEPS = 10_000  # steps in which shares of a character class are counted
CLASS_LIMIT, WORD_LIMIT = 0.18, 0.35  # largest distance from the reference
CLASS_CHARS, WORD_WORDS = 200, 50  # texts with fewer characters or words are not judged by it
MIN_WORDS, REPEAT_PERCENT = 10, 20

# Character classes: lower case, upper case, digits, white space, sentence marks, other ASCII, other letters.
_CLASSES = np.full(256, 5)
_CLASSES[[b for b in range(256) if chr(b).islower() and b < 128]] = 0
_CLASSES[[b for b in range(256) if chr(b).isupper() and b < 128]] = 1
_CLASSES[ord("0"):ord("9") + 1] = 2
_CLASSES[SPACES] = 3
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASSES[0xC0:] = 6
_CLASSES[0x80:0xC0] = 7  # later bytes of a character are not counted
N_CLASSES = 7
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def class_counts(words: Words) -> np.ndarray:
    """Characters of each class per text."""
    n = len(words.text_start) - 1
    owner = np.repeat(np.arange(n), np.diff(words.text_start))
    return np.bincount(owner * 8 + _CLASSES[words.data], minlength=8 * n).reshape(n, 8)[:, :N_CLASSES]


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and slice: words (item -1), judged texts (item -2), a histogram of the texts' shares of each character class, and the count of every word.

    All are plain counts, so their sums don't depend on how texts are dealt over tasks."""
    for batch in slices(batches, limit=4 << 20):
        words = find_words(column(batch, "text"), PUNCTUATION, lower=True)
        langs = column(batch, "lang").fill_null("").dictionary_encode()
        codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        classes, hashes, owner = class_counts(words), words.hashes().view(np.int64), codes[words.text_of]
        for code, name in enumerate(names):
            own, counts = np.unique(hashes[owner == code], return_counts=True)
            texts = classes[(codes == code) & (classes.sum(axis=1) >= CLASS_CHARS)]
            steps = np.rint(STEPS * texts / texts.sum(axis=1, keepdims=True)).astype(np.int64)
            steps, step_counts = np.unique(steps + np.arange(N_CLASSES) * (STEPS + 1), return_counts=True)
            items, sums = np.concatenate([[-1, -2], steps, own]), np.concatenate([[counts.sum(), len(texts)], step_counts, counts])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(items)), pa.array(np.arange(len(items)) >= 2 + len(steps)), pa.array(items, pa.int64()), pa.array(sums, pa.int64())],
                                             names=["lang", "word", "item", "n"])


def language_references(docs: DataFrame) -> DataFrame:
    """A row per language: ``lang, shares, common, common_shares``.

    These are the median shares of the character classes, which odd texts do not move,
    the hashes of its common words in order, and their shares. What a language has too
    little text for is null. A null ``lang`` is the empty one."""
    counts = docs.select("text", "lang").mapInArrow(_totals, "lang string, word boolean, item long, n long").groupBy("lang", "word", "item").agg(F.sum("n").alias("n"))
    # A common word of a language with enough words occurs at least this often.
    counts = counts.where(~F.col("word") | (F.col("n") >= COMMON_WORD * REFERENCE_WORDS)).transform(stored)
    plain = counts.where("not word")
    sizes = plain.groupBy("lang").agg(*(F.max(F.when(F.col("item") == item, F.col("n"))).alias(name) for item, name in ((-1, "words"), (-2, "texts"))))

    steps = plain.where("item >= 0").select("lang", F.floor(F.col("item") / (STEPS + 1)).alias("class"), (F.col("item") % (STEPS + 1)).alias("step"), "n")
    steps = steps.withColumn("reached", F.sum("n").over(Window.partitionBy("lang", "class").orderBy("step")))
    medians = steps.join(sizes, "lang").where((F.col("texts") >= REFERENCE_TEXTS) & (2 * F.col("reached") >= F.col("texts"))).groupBy("lang", "class").agg(F.min("step").alias("step"))
    shares = medians.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("class", "step")))["step"].alias("steps"), F.sum("step").alias("total")).where("total > 0")
    shares = shares.select("lang", F.transform("steps", lambda step: step / F.col("total")).alias("shares"))

    often = counts.where("word").join(sizes, "lang").where((F.col("words") >= REFERENCE_WORDS) & (F.col("n") >= COMMON_WORD * F.col("words")))
    common = often.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("item", (F.col("n") / F.col("words")).alias("share")))).alias("common"))
    return sizes.join(shares, "lang", "left").join(common, "lang", "left").select("lang", "shares", F.col("common.item").alias("common"), F.col("common.share").alias("common_shares"))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) between each row of ``p`` and ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def plain_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated five-word windows, per text."""
    words = find_words(texts)
    data, n = words.data, len(texts)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    starts = window_starts(words.first, 5)
    keys = window_hashes(words.hashes(), 5)[starts] ^ salt[words.text_of[starts]]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = starts[counts[which] > 1]
    cover = np.zeros(len(words.start) + 1, dtype=np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + 5, 1)

    breaks = np.union1d(np.flatnonzero(data == 0x0A), words.text_start[1:] - 1)  # last byte of every line
    breaks = breaks[breaks >= 0]
    begin = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
    end = breaks + (data[breaks] != 0x0A)
    text = np.searchsorted(words.text_start, begin, side="right") - 1
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    lines = range_hashes(data, begin[full], end[full]) ^ salt[text[full]]
    _, first = np.unique(lines, return_index=True)
    repeated = np.ones(len(lines), dtype=bool)
    repeated[first] = False
    return {"n_words": words.counts, "word_chars": _per_text(~SPACES[data] & (data & 0xC0 != 0x80), words.text_start),
            "n_symbols": _per_text(_SYMBOLS[data], words.text_start),
            "n_dup_lines": np.bincount(text[full][repeated], minlength=n), "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, words.first)}


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin in them, plus the end; a null list is empty."""
    lists = column(batch, name)
    return lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = column(batch, "text")
        counts = plain_counts(texts)
        words = find_words(texts, PUNCTUATION, lower=True)
        classes, hashes = class_counts(words), words.hashes().view(np.int64)
        by_class, by_word = np.zeros(len(texts)), np.zeros(len(texts))
        (all_shares, share_at), (all_common, common_at), (all_common_shares, _) = (_lists(batch, c) for c in ("shares", "common", "common_shares"))
        for i, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            shares, own_words = all_shares[share_at[i]:share_at[i + 1]], slice(common_at[i], common_at[i + 1])
            common, common_shares = all_common[own_words], all_common_shares[own_words]
            if classes[i].sum() >= CLASS_CHARS and len(shares):
                by_class[i] = js_distance(classes[i] / classes[i].sum(), shares)
            if end - begin >= WORD_WORDS and len(common):
                at = np.minimum(np.searchsorted(common, hashes[begin:end]), len(common) - 1)
                own = np.bincount(at[common[at] == hashes[begin:end]], minlength=len(common)) / (end - begin)
                by_word[i] = js_distance(np.append(own, 1 - own.sum()), np.append(common_shares, 1 - common_shares.sum()))
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(by_class), pa.array(by_word)],
                                         names=["doc_id", *counts, "class_distance", "word_distance"])


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict ``kept`` per row of ``docs`` (``doc_id, text, lang``).

    ``base_failed``: fewer than 10 words, or over 20% of the words in repeated
    windows. Distances are 0 where a text is too short for them, or its language too rare. A null text is an
    empty one; documents without a language are compared with each other. An empty
    table gives no rows."""
    references = language_references(docs).transform(stored)
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"doc_id long, {', '.join(f'{c} long' for c in numbers)}, class_distance double, word_distance double"
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(references, "lang", "left")
    judged = texts.select("doc_id", "text", "shares", "common", "common_shares").mapInArrow(_distances, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    near = (F.col("class_distance") <= CLASS_LIMIT) & (F.col("word_distance") <= WORD_LIMIT)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    return judge(spark.read.parquet(table_path(data_dir, "documents")))
