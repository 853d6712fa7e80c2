"""Word-frequency jobs over ``book_lines`` (text files read as lines).

Unless a job says otherwise, words follow the ASCII-prefix rule of
:mod:`tallyfit.functions.words` and every row counts, repeated rows and copied
books included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import nfc
from tallyfit.operators import sketches, text
from tallyfit.operators.counting import top_k_per_group
from tallyfit.operators.similarity import similar_sets
from tallyfit.operators.spelling import likely_typos
from tallyfit.plans.reporting import note, show
from tallyfit.session import fresh_dir, stored
from tallyfit.sources import files, tables

DEFAULT_GLOB = "books/*.txt"
TOP_K = 40


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.book_lines(spark, data_dir)


def book_glob_scan(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_GLOB) -> DataFrame:
    """Lines of the book files whose whole path matches ``pattern`` (``*`` never
    crosses ``/``), as a text reader over that glob would return them."""
    return text.glob_filter(_lines(spark, data_dir), "book_path", pattern).select("book_path", "line_no", "value")


def book_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book file: lines, empty, blank, form-feed and CR-ended lines, longest line."""
    return text.line_profile(_lines(spark, data_dir), "book_path")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: book_path, line_no, token_no, word."""
    return text.word_tokens(_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``, ``count`` over every line."""
    return text.word_counts(_lines(spark, data_dir))


def word_count_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word and export all counts, unsorted, as one headerless CSV
    file in a new folder (the job fails if it exists). Logs the top 40 and
    returns the exported counts read back."""
    return export_counts(word_counts(spark, data_dir), out_dir or fresh_dir(spark, "word_count_export"))


def word_count_from_files(spark: SparkSession, paths: str, out_dir: str | None = None) -> DataFrame:
    """Count the words of all text files that match the glob ``paths`` (``*`` never crosses
    ``/``) and export the counts as :func:`word_count_export` does. A line ends at LF, CR or CR LF."""
    counts = text.word_counts(files.read_text_lines(spark, paths))
    return export_counts(counts, out_dir or fresh_dir(spark, "word_count_from_files"))


def export_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write ``word, count`` as one headerless CSV file into the new folder ``path``, log the top 40 and return the file read back."""
    spark = counts.sparkSession
    files.write_single_csv(counts, path, header=False, mode="errorifexists")
    exported = files.read_csv_report(spark, path, "word string, count bigint", header=False)
    show(text.top_words(exported, TOP_K), TOP_K, f"top {TOP_K} words (export in {path})")
    return exported


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank``, ``word``, ``count`` of the 40 most frequent words."""
    return text.top_words(word_counts(spark, data_dir), TOP_K)


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``, ``count`` under the Unicode word rule."""
    return text.word_counts(_lines(spark, data_dir), mode="unicode")


def top_words_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank``, ``word``, ``count`` of the 40 most frequent Unicode words."""
    return text.top_words(word_counts_unicode(spark, data_dir), TOP_K)


def word_counts_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``book_path``, ``word``, ``count``; a copy under another path is its own book."""
    return text.word_counts(_lines(spark, data_dir), by=["book_path"])


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 most frequent words of every book, ranked within the book."""
    return text.top_words_per_group(word_counts_per_book(spark, data_dir), "book_path", TOP_K)


def vocabulary_size_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: lines, word occurrences and distinct words (books without words included)."""
    return text.vocabulary_per_group(_lines(spark, data_dir), "book_path")


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: the number of book files holding it and its total count."""
    return text.document_frequency(_lines(spark, data_dir), "book_path", "books")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word length in characters: occurrences and distinct words of that length."""
    return text.word_length_histogram(_lines(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive word pairs within a line (first, second, count)."""
    return text.bigram_counts(_lines(spark, data_dir))


def word_counts_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with every (book_path, line_no) line taken once, so a book
    delivered twice counts once; a copy under another path still counts."""
    once = _lines(spark, data_dir).select("book_path", "line_no", "value").distinct()
    return text.word_counts(once)


def truncated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode words the ASCII-prefix rule damages or loses: word, count, ascii_prefix."""
    return text.truncated_words(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words, with the exact number
    of word occurrences."""
    est = sketches.approx_distinct(text.words(_lines(spark, data_dir)), "word", rsd)
    return est.select(F.col("distinct").alias("distinct_words"), F.col("values").alias("words"))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.005,
                     error: float = 0.0005) -> DataFrame:
    """Words above ``support`` of all occurrences with counts within ``error`` of
    all occurrences, from a mergeable bounded-memory sketch."""
    found = sketches.frequent_items(text.words(_lines(spark, data_dir)), "word", support, error)
    note("frequent words: support %s, error %s", support, error)
    return found.select(F.col("item").alias("word"), "est_count")


def _lines_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).dropDuplicates(["book_path", "line_no"])


def book_keywords(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most characteristic Unicode words of every book: book_path, rank, word, count, books, score.

    A word scores its count in the book times ln((N + 1) / (books + 1)), with N books in all and
    ``books`` that hold the word, rounded to 6 places; a word of every book scores 0 and is
    never listed. Ties are ordered by word. A copy under another path is its own book."""
    lines = _lines_once(spark, data_dir)
    n_books = _lines(spark, data_dir).select("book_path").distinct().count()
    counts = text.word_counts(lines, mode="unicode", by=["book_path"]).transform(stored)
    books = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")).where(F.col("books") < n_books)
    score = F.round(F.col("count") * F.log(F.lit(n_books + 1.0) / (F.col("books") + 1)), 6)
    scored = counts.join(books, "word").withColumn("score", score).where("score > 0")
    return top_k_per_group(scored, ["book_path"], k, [F.col("score").desc(), F.col("word").asc()]).select(
        "book_path", "rank", "word", "count", "books", "score")


def book_likely_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare Unicode words one slip away from a word at least 100 times as frequent: word, count, suggestion, suggestion_count."""
    return likely_typos(text.word_counts(_lines_once(spark, data_dir), mode="unicode").transform(stored))


def similar_books(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Pairs of books with mostly the same text: book_a, book_b, shared, similarity.

    Books are compared by their sets of five consecutive Unicode words, which may run across
    lines; ``similarity`` is the share of common phrases among all phrases of both. Phrases are
    told apart by a 64-bit hash."""
    phrases = text.phrase_hashes(_lines(spark, data_dir), "book_path", "line_no")
    pairs = similar_sets(phrases, "book_path", "phrase", least)
    return pairs.select(F.col("a").alias("book_a"), F.col("b").alias("book_b"), "shared", "similarity")


def word_counts_nfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode word counts with composed and decomposed spellings merged (NFC):
    word, count and spellings (the distinct raw forms merged into it). Words are
    counted first, so normalisation runs once per distinct raw word."""
    raw = word_counts_unicode(spark, data_dir)
    return raw.withColumn("word", nfc(F.col("word"))).groupBy("word").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("spellings"))
