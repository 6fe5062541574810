"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.tables import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable from it.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    edges stop changing. Each step is one partly aggregated minimum and one
    join per node, so a node with very many edges is split like any skewed
    join key. Nodes without an edge to another node are not returned.
    """
    edges = stored(_ordered(edges, a, b), "components")
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionByName(roots).distinct()


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
            .where("high <> low").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
    return _ordered(both.where("near > node").join(least, "node"), "near", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    linked = edges.join(least, "high").select(F.col("low").alias("x"), "m")
    return _ordered(linked.union(least), "x", "m")
