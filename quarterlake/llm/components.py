"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node that isn't it.

    edges: two columns of integers; direction, repeats and loops don't matter.
    Nodes that are the smallest of their component, and those without edges,
    have no row. Alternates between tying every node's larger and smaller
    neighbours to the smallest one it knows, until nothing changes: the rounds
    grow with the logarithm of the longest path, and the edges never multiply.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")) \
        .where("node > root").distinct()
    now, state = _stored(now)
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")) \
            .withColumn("least", F.least("node", "least"))
        larger = both.where("root > node").join(least, "node") \
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least") \
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        now, new = _stored(smaller.union(least).distinct())
        if new == state:
            return now
        state = new


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, and what tells them from other sets of edges."""
    edges = cut_lineage(edges, "components")
    return edges, tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
