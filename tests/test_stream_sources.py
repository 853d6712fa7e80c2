"""Streams read a table stored as one file and as a folder of part files alike."""

from tallyfit.plans import books
from tallyfit.streaming.words import streaming_word_counts


def test_stream_over_a_folder_table(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet").limit(600)
    lines.repartition(3).write.parquet(f"{scratch}/parts/book_lines.parquet")
    got = {tuple(r) for r in streaming_word_counts(spark, f"{scratch}/parts").collect()}
    assert got and got == {tuple(r) for r in books.word_count_export(spark, f"{scratch}/parts").collect()}
