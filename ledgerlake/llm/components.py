"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; ``root`` is the smallest
    node that can be reached.

    Two steps alternate until nothing changes. The large step ties every larger
    neighbour of a node to the smallest node around it, the small step does so
    with the smaller neighbours and the node itself. Both keep the components
    whole and end in stars around their smallest node. No step brings the
    neighbours of a node together: minima are taken before the shuffle, and a
    node with many links is an ordinary skewed join key.
    """
    both = (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = stored(both)
    before, now = None, _digest(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)))
        before, now = now, _digest(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionAll(stars.select("root", "root").distinct().toDF("node", "root"))


def _digest(edges: DataFrame) -> tuple:
    """Number and sum of hashes of distinct links, which tell two sets apart."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (around.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.unionAll(least.toDF("a", "b")).distinct()
