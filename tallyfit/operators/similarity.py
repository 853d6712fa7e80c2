"""Exact joins of similar sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.session import stored


def similar_sets(members: DataFrame, set_col: str, item_col: str, least: float) -> DataFrame:
    """All pairs of sets whose intersection is at least ``least`` (above 0) of their union:
    ``a, b`` (``a`` first in order), ``shared`` (size of the intersection) and ``similarity``.

    ``members`` holds each (set, item) pair once. Two sets of the wanted similarity
    share so many items that they must also share one of their rarest: all but a part
    ``least`` of a set, and one more. Only those items are looked up in one another's index, so an item that
    most sets have is hardly ever used. Sets of too different sizes are left out, and the
    candidates that remain are compared in full."""
    rows = members.select(F.col(set_col).alias("s"), F.col(item_col).alias("item")).where("item is not null")
    rows = rows.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("item")))
    # An item of one set only adds to the set's size; which item it is doesn't matter.
    rows = rows.select("s", F.when(F.col("holders") > 1, F.col("item")).alias("item"), "holders").transform(stored)

    # How rare an item must be is read off the number of items of each rarity, not off a sorted set.
    by_rarity = rows.groupBy("s", "holders").agg(F.count(F.lit(1)).alias("items"))
    so_far = F.sum("items").over(Window.partitionBy("s").orderBy("holders"))
    sizes = by_rarity.withColumns({"so_far": so_far, "size": F.sum("items").over(Window.partitionBy("s"))})
    looked_up = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    limits = sizes.groupBy("s").agg(F.first("size").alias("size"), F.min(F.when(F.col("so_far") >= looked_up, F.col("holders"))).alias("rare")).transform(stored)

    index = rows.where("holders > 1").join(limits, "s").where("holders <= rare").select("item", "s", "size")
    left = index.select("item", F.col("s").alias("a"), F.col("size").alias("size_a"))
    right = index.select("item", F.col("s").alias("b"), F.col("size").alias("size_b"))
    fits = F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b") - 1e-9
    pairs = left.join(right, "item").where((F.col("a") < F.col("b")) & fits).select("a", "b", "size_a", "size_b").distinct().transform(stored)

    # Only the sets of some pair are read again in full.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("s")).distinct().transform(stored)
    full = rows.where("holders > 1").join(paired, "s", "left_semi")
    shared = (pairs.join(full.select(F.col("s").alias("a"), "item"), "a")
              .join(full.select(F.col("s").alias("b"), "item"), ["b", "item"])
              .groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("a", "b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= least)
