"""Connected components of a large graph, as joins and aggregates over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meteoform.session import checkpoint_root


def _hang_on_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each vertex's neighbours to the least vertex among them and itself.

    With ``larger``, only neighbours above the vertex move; otherwise only those
    below it, and the vertex itself.
    """
    if larger:
        edges = edges.union(edges.select("b", "a"))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for each vertex of the edges (a, b); a component is named by its least vertex.

    Alternates two local moves that keep the components and end with each
    vertex linked to the least one only; the number of rounds grows with the
    logarithm of the longest path.  Each round is checkpointed, so a lost
    executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        edges = _hang_on_least(_hang_on_least(edges, larger=True), larger=False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
