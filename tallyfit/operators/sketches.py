"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct values of ``column``
    (relative standard deviation ``rsd``) and the exact number of non-null values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("distinct"),
                  F.count(column).alias("values"))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], group: Sequence[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` of ``column`` per group: each result is an input value
    whose rank is within ``n / accuracy`` of ``q * n``. The aggregate is
    partial, so it is merged from per-partition sketches."""
    agg = F.percentile_approx(column, list(qs), accuracy).alias("_q")
    base = df.groupBy(*group).agg(agg, F.count(column).alias("_n")) if group else df.agg(agg, F.count(column).alias("_n"))
    return base


def frequent_items(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose share of all non-null values is at least ``support``, with
    estimated counts: ``item``, ``est_count``.

    Spark's frequent-items sketch tracks a bounded number of items per task and merges
    the sketches. Its counts are off by at most 3.5 / (tracked items) of all values,
    which is kept below ``error``. Items with an estimate of at least
    ``(support - error) * N`` are reported: none is missed, and none with a true
    share below ``support - 2 * error`` is reported. At most ``1 / (support - 2 * error)``
    items can have such a share, so the sketch is asked for no more."""
    tracked, most = math.ceil(4 / error), math.ceil(1 / (support - 2 * error))
    found = df.where(F.col(item).isNotNull()).agg(F.expr(f"approx_top_k(`{item}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    tops = found.select("n", F.inline("top"))
    return tops.where(F.col("count") >= (support - error) * F.col("n")).select("item", F.col("count").alias("est_count"))
