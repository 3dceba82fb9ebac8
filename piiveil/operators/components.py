"""Connected components of a large graph by alternating star contractions.

Each step replaces edges so that nodes hang on ever smaller neighbours: a large
star connects every larger neighbour of a node to the smallest node around it,
and a small star does the same for the smaller neighbours. The number of steps
grows slowly (about the square of the logarithm of the longest path), the number
of edges does not grow, and every step is a join and an aggregation. Each step
is checkpointed to the shared folder, so lost executors cost one step at most.
Both sides of every join grow with the graph, so none is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piiveil.session import checkpoint_dir, release_finished


def _large_star(edges: DataFrame) -> DataFrame:
    """(u, v) with u > v: v's larger neighbours move to v's smallest neighbour."""
    around = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("v"), F.least("u", "low").alias("low"))
    return edges.join(lowest.hint("merge"), "v").select("u", F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """(u, v) with u > v: u and its smaller neighbours move to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest.hint("merge"), "u").select(
        F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``, where component
    is the smallest node reachable, itself included.

    Repeated edges, either direction and self-loops are allowed; a self-loop
    makes its node appear with itself as component. Edges with a NULL end are
    ignored, and no edges give an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(source), F.col(target)
    known = edges.where(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    current = known.where("u != v")
    before, after = None, _state(current)
    while before != after:
        current = _small_star(_large_star(current)).checkpoint()
        before, after = after, _state(current)
        release_finished(edges.sparkSession)
    roots = current.select("v").unionByName(known.where("u = v").select("v")).distinct().join(
        current.select(F.col("u").alias("v")).hint("merge"), "v", "left_anti")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component")))
