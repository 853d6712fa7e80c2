"""Column profiles: missing values, NaN and marker texts, in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   text_markers: dict[str, str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``position``, ``nulls``, ``nans`` and one
    count per entry of ``text_markers`` (output name -> exact text).

    NaN counts are 0 for non-floating columns and marker counts are 0 for
    non-text columns. All counts come from a single aggregate over ``df``."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    markers = text_markers or {}
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, _FLOATING):
            aggs.append(F.count_if(F.isnan(c)).alias(f"a{i}"))
        for j, text in enumerate(markers.values()):
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == F.lit(text)).alias(f"m{i}_{j}"))
    totals = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 F.col(f"n{i}").alias("nulls"),
                 (F.col(f"a{i}") if isinstance(f.dataType, _FLOATING) else F.lit(0).cast("bigint")).alias("nans")]
        for j, name in enumerate(markers):
            marker = F.col(f"m{i}_{j}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
            parts.append(marker.alias(name))
        rows.append(F.struct(*parts))
    return totals.select(F.inline(F.array(*rows)))


def duplicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their number of occurrences.

    Rows compare on every column; null equals null and NaN equals NaN, as in
    grouping. A partial count before the shuffle collapses copies early."""
    cols = [f"`{c}`" for c in df.columns]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))
              .where(F.col(copies_col) >= 2))
