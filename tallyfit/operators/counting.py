"""Grouped counts and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Occurrences per key. Planned as a partial (map-side) count, one shuffle
    on the keys, and a final count, so a hot key is pre-aggregated before it
    moves."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their position 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, never a full sort. The rank is
    then numbered over those ``k`` rows only."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, ranked 1..k within it.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task ships at most ``k`` rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))
