"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node: ``node, component`` from links ``a, b``.

    Each round first ties every node's larger neighbours to its smallest one, then
    its smaller neighbours, which halves long chains and ends with one star per
    component. A node with very many links needs no group in memory: its minimum is
    a partial aggregate, and the join that uses it can be split."""
    edges = _distinct(links.select("a", "b").where("a != b"))
    while not _all_stars(edges):
        edges = _distinct(_tie(edges.union(edges.select("b", "a")), larger=True))
        edges = _distinct(_tie(edges, larger=False))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Each link once, its larger node first."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(stored)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.smaller").alias("smaller"), F.max("end.larger").alias("larger"))
    return nodes.where("smaller + larger > 1 and smaller > 0").isEmpty()


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the (larger or smaller) neighbours of every node ``a``, and ``a`` itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = edges.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") < F.col("a"))
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a != b")
