"""Global ranking and ranked maximum per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.session import shared_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _number_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort all rows over the partitions and store them once with their partition and
    their position in it. Counts and ranked rows must both come from this stored copy:
    a sort that runs twice may cut its partitions at other rows."""
    shared_dir(df.sparkSession)  # makes the session's checkpoint folder known
    row_id = F.monotonically_increasing_id()
    return (df.orderBy(*order).withColumn("_rid", row_id).checkpoint()
              .withColumn("_part", F.shiftright("_rid", _PARTITION_SHIFT))
              .withColumn("_local", F.col("_rid").bitwiseAND((1 << _PARTITION_SHIFT) - 1)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1, 2, ... under a total ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted; each row's id encodes its
    partition and its position inside it. A per-partition row count (one row
    per partition) gives each partition's offset, which is broadcast back. The
    broadcast side is bounded by the number of shuffle partitions, not by the
    data. ``order`` must be a total order (end it with a unique key) for the
    rank to be unique."""
    tagged = _number_sorted(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
                  .drop("_rid", "_part", "_local", "_offset"))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of every group 1, 2, ... under ``order``, without putting a
    whole group in one task.

    Rows are range-partitioned and sorted by (group, order), so a large group
    may span several partitions. For every (partition, group) the first local
    position and the row count are taken; a running sum over those rows (at
    most partitions + groups of them) gives each piece's offset, which is
    joined back on the partition and group."""
    tagged = _number_sorted(df, [*(F.col(g) for g in group), *order])
    pieces = tagged.groupBy(*group, "_part").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*group, "_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    renamed = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [*group, "_part"]})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_part"]]  # a null group is a group too
    ranked = tagged.join(renamed, same).drop(*(f"_of_{c}" for c in [*group, "_part"]))
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
                  .drop("_rid", "_part", "_local", "_offset", "_first"))


def max_per_key_ranked(df: DataFrame, key: str, value: str, max_col: str, count_col: str | None = None,
                       rank_col: str = "rank") -> DataFrame:
    """Largest ``value`` per ``key`` (optionally with the row count), ranked by the
    maximum descending and then the key ascending in code-point order."""
    aggs = [F.max(value).alias(max_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    per_key = df.groupBy(key).agg(*aggs)
    return global_rank(per_key, [F.col(max_col).desc(), F.col(key).asc()], rank_col)
