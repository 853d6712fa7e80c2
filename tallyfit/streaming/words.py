"""Streaming word counts and top-k words over arriving book lines.

The counts are a streaming aggregation whose running totals live in the
query's state store. In update mode each micro-batch emits the new totals of
the words it touched; those rows are appended to the ``counts`` changelog,
and the current table is each word's total from its latest batch.

The top-k list is merged incrementally: totals only grow, so a word that was
outside the previous top k and did not change in this batch cannot enter it.
The new top k is therefore the top k of (previous top k + this batch's
changed words), computed from at most k + batch rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfit.functions.words import ascii_prefix_words
from tallyfit.sources.tables import BOOK_LINES_SCHEMA
from tallyfit.streaming import changelog as C

COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
TOP_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType())])


def _ranked(df: DataFrame, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col("word").asc()]
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def run_word_count_stream(spark: SparkSession, source: str, out: str, checkpoint: str, table: str | None = None,
                          top_k: int | None = 40, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None):
    """Count ASCII-prefix words of the lines arriving in ``source``; keep the
    ``counts`` changelog (and, with ``top_k``, the ``top`` lists) under ``out``."""
    lines = C.read_stream(spark, source, BOOK_LINES_SCHEMA, table, max_files_per_trigger)
    totals = (lines.select(F.explode(ascii_prefix_words("value")).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    # The last published list (at most top_k rows) is kept between batches, so a
    # batch reads no earlier output; after a start it is read once from storage.
    published = {"epoch": None, "rows": []}

    def previous_top(epoch_id: int) -> DataFrame:
        if published["epoch"] is None or published["epoch"] >= epoch_id:
            earlier = C.read_batches(spark, f"{out}/top", TOP_SCHEMA).where(F.col(C.EPOCH) < epoch_id)
            last = earlier.agg(F.max(C.EPOCH)).first()[0]
            rows = earlier.where(F.col(C.EPOCH) == F.lit(last)).select("word", "count").collect()
            published.update(epoch=last if last is not None else -1, rows=[(r.word, r["count"]) for r in rows])
        return spark.createDataFrame(published["rows"], "word string, count long")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        C.write_batch(batch, f"{out}/counts", epoch_id)
        if top_k:
            merged = previous_top(epoch_id).unionByName(batch).groupBy("word").agg(F.max("count").alias("count"))
            top = _ranked(merged, top_k).collect()
            C.write_batch(spark.createDataFrame(top, TOP_SCHEMA), f"{out}/top", epoch_id)
            published.update(epoch=epoch_id, rows=[(r.word, r["count"]) for r in top])
        batch.unpersist()

    return C.start(totals, on_batch, checkpoint, "update", processing_time)


def _resolve_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("word").agg(F.max_by("count", C.EPOCH).alias("count"))


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """word, count: each word's total as of the latest batch that touched it."""
    return _resolve_counts(C.read_batches(spark, f"{out}/counts", COUNT_SCHEMA))


def current_top_words(spark: SparkSession, out: str) -> DataFrame:
    """rank, word, count of the most recently published top list (only that
    batch folder is read)."""
    tops = C.read_batches(spark, f"{out}/top", TOP_SCHEMA)
    last = tops.agg(F.max(C.EPOCH)).first()[0]
    return tops.where(F.col(C.EPOCH) == F.lit(last)).select("rank", "word", "count")


def compact_word_counts(spark: SparkSession, out: str):
    """Snapshot the current word counts so later reads skip older batch folders."""
    return C.compact(spark, f"{out}/counts", COUNT_SCHEMA, _resolve_counts)


def _run(spark: SparkSession, data_dir: str, name: str, top_k: int | None) -> str:
    from tallyfit.session import fresh_dir
    out = fresh_dir(spark, name)
    run_word_count_stream(spark, data_dir, out, f"{out}/_checkpoint", table="book_lines.parquet", top_k=top_k)
    return out


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the book lines of ``data_dir`` through the word-count query and
    return the resulting word-count table."""
    return current_word_counts(spark, _run(spark, data_dir, "streaming_word_counts", None))


def streaming_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the book lines of ``data_dir`` and return the last published top 40."""
    return current_top_words(spark, _run(spark, data_dir, "streaming_top_words", 40))
