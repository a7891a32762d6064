"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.session import checkpointed


def _hang_on_least(edges: DataFrame, keep_least: bool) -> DataFrame:
    """Connect the neighbours ``b`` of each node ``a`` to the least of them (or of a)."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    if keep_least:  # small star: all b lie below a
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:  # large star: only neighbours above a move
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two id columns); the least id names it.

    Rows with a null id and edges from a node to itself say nothing and are left
    out. Each round saves its edges under the checkpoint folder, so a lost
    executor costs one round. The number of rounds grows with the logarithm of
    the longest chain.
    """
    one, two = edges.columns
    current = (
        edges.where(F.col(one) != F.col(two))
        .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .distinct()
    )
    current, seen = checkpointed(current), None
    while True:
        both = current.union(current.select("b", "a"))
        current = checkpointed(_hang_on_least(_hang_on_least(both, False), True))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
