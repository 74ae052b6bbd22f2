"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworks.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): nodes of one component share the root.

    Every node joins the neighbour (or itself) that comes first in an order drawn anew in
    each turn, and the links between the joined nodes go on to the next turn. The graph
    shrinks by a constant factor a turn in expectation, so the number of turns grows with
    the logarithm of its size. Sums per node are formed before each shuffle, and joins are
    plain ones that split a hot node. Each turn is written to the checkpoint folder.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct())
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(joined))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(turn, c).alias("order"), F.col(c).alias("node"))
        heads = materialize(
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("near"))["node"].alias("head"))
        )
        joined.append(heads)
        left = heads.select(F.col("node").alias("a"), F.col("head").alias("head_a"))
        right = heads.select(F.col("node").alias("b"), F.col("head").alias("head_b"))
        moved = edges.join(left, "a").join(right, "b").where("head_a <> head_b")
        edges = materialize(
            moved.select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).distinct()
        )
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop().withColumnRenamed("head", "root")
    while joined:
        heads = joined.pop()
        later = roots.select(F.col("node").alias("head"), "root")
        roots = heads.join(later, "head", "left").select("node", F.coalesce("root", "head").alias("root"))
    return roots
