"""Words that are one slip apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_gaps(words: DataFrame) -> DataFrame:
    """Every word as it is and with each of its characters left out: ``rest, at, left_out`` (``at`` null for the whole word)."""
    whole = F.array(F.struct(F.col("word").alias("rest"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("left_out")))
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
        F.concat(F.substring("word", F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word"))).alias("rest"), i.alias("at"),
        F.substring(F.col("word"), i, F.lit(1)).alias("left_out")))
    return words.select("word", "count", F.inline(F.concat(whole, shorter)))


def likely_typos(counts: DataFrame, times: int = 100, least_length: int = 4) -> DataFrame:
    """Words of at least ``least_length`` characters with a word one slip away that is at least ``times`` as
    frequent: ``word, count, suggestion, suggestion_count`` (the most frequent such word, ties by code point).

    A slip inserts, deletes or replaces one character or swaps two neighbours. Words one slip apart
    become equal once at most one character is left out of each, so they meet in an equality
    join on what is left instead of being compared with all others."""
    rare = _with_gaps(counts.where(F.length("word") >= least_length))
    often = _with_gaps(counts.where((F.col("count") >= times) & (F.length("word") >= least_length - 1)))
    often = often.select("rest", F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"), F.col("at").alias("other_at"), F.col("left_out").alias("other_left_out"))
    one_longer = F.col("at").isNull() != F.col("other_at").isNull()
    replaced = F.col("at") == F.col("other_at")
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("left_out") == F.col("other_left_out"))
    found = rare.join(often, "rest").where((F.col("suggestion_count") >= times * F.col("count")) & (F.col("word") != F.col("suggestion"))
                                           & (one_longer | F.coalesce(replaced | swapped, F.lit(False))))
    best = F.min(F.struct((-F.col("suggestion_count")).alias("order"), "suggestion", "suggestion_count")).alias("best")
    return found.groupBy("word", "count").agg(best).select("word", "count", "best.suggestion", "best.suggestion_count")
