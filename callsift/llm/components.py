"""Connected components of an edge list, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.frames import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the node's smallest neighbour.

    The large step moves neighbours above the node, over edges seen from both ends.  The small step
    moves the node itself and its neighbours below it."""
    seen = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge with two ends; component is its smallest node.

    Edges may repeat and point either way; edges with a null end or equal ends are ignored."""
    start = edges.where(f"{a} <> {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current, before = staged(start.distinct(), "edges"), None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        current = staged(_star(_star(current, larger=True), larger=False), "edges")
