"""Connected components of a graph given as edges, by alternating star steps.

Large-star and small-star steps are repeated until every component is a star
around its least vertex, which takes O(log^2 n) rounds whatever the shape of the
chains. Each step is a grouped minimum and a join over edges, so a vertex with
very many edges only makes its join partition large, which adaptive execution
splits. Every round's edges are checkpointed, so the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(least.select("u", F.col("m").alias("v")))


def _normal_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, larger end first, without self-loops."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def component_stars(edges: DataFrame,
                    checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Link every vertex to the least vertex of its component.

    ``edges`` has the vertex columns ``u`` and ``v`` of one orderable type. The
    result has one row ``(u, v)`` per vertex ``u`` that is not the least of its
    component, with that least vertex as ``v``.
    """
    materialise = checkpoint or cut_lineage
    stars = materialise(_normal_edges(edges))
    while True:
        reduced = materialise(_normal_edges(_small_star(_normal_edges(_large_star(stars)))))
        unchanged = (reduced.exceptAll(stars).limit(1).count() == 0
                     and stars.exceptAll(reduced).limit(1).count() == 0)
        stars = reduced
        if unchanged:
            return stars
