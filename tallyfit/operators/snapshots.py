"""Latest snapshot per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, count_col: str | None = None) -> DataFrame:
    """For each ``key`` keep the row with the greatest ``order`` value.

    Rows equal in (key, order) must be copies of one another; they count once.
    ``max_by`` is a partial aggregate, so a key with a very large share of the rows
    is reduced on the map side instead of landing whole in one task. ``count_col``,
    if given, is the number of distinct ``order`` values of the key; copies are then
    merged first, by key and ``order``."""
    latest = F.max_by("_row", "_order").alias("_latest")
    rows = df.select(F.col(key).alias("_key"), F.col(order).alias("_order"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))
    if count_col is None:
        return rows.groupBy("_key").agg(latest).select("_latest.*")
    rows = rows.groupBy("_key", "_order").agg(F.any_value("_row").alias("_row"))
    return rows.groupBy("_key").agg(latest, F.count(F.lit(1)).alias(count_col)).select("_latest.*", count_col)
