"""Periods of unchanged values from dated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbours of equal value as one row: ``keys, since, value, observations``."""
    ordered = Window.partitionBy(*keys).orderBy("since")
    change = (F.row_number().over(ordered) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(ordered))
    numbered = rows.withColumn("_change", change.cast("int")).withColumn("_period", F.sum("_change").over(ordered))
    return numbered.groupBy(*keys, "_period").agg(F.min("since").alias("since"), F.min_by("value", "since").alias("value"), F.sum("observations").alias("observations")).drop("_period")


def value_periods(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Every period in which the ``value`` of a ``key`` did not change: ``key, since, until, value, observations``.

    ``df`` has one row per key and time, in any order. ``until`` is the start of the next
    period, null for the last. Null equals null and NaN equals NaN. A value that returns
    after a change starts a new period.

    Periods are first found within each day and then joined, so that a key with very many
    observations is spread over tasks and only its changes meet in one."""
    rows = df.select(F.col(key).alias("key"), F.col(time).alias("since"), F.col(value).alias("value"), F.lit(1).cast("long").alias("observations"))
    daily = _merged(rows.withColumn("day", F.to_date("since")), ["key", "day"]).drop("day")
    until = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    return _merged(daily, ["key"]).select(F.col("key").alias(key), "since", until.alias("until"), "value", "observations")
