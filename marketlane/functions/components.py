"""Connected components of a large graph, iterated to convergence.

Each round applies two rewirings to the edge list.  First every node hands its
larger neighbours to the smallest node it can see; then it hands its smaller
neighbours to the smallest of them.  Both keep the components intact, and the
graph collapses into stars around each component's smallest node.  A chain of
length n needs a number of rounds that grows with log(n), not with n, and no
step gathers a node's neighbours in one place: they are joined to an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every end of ``edges`` (columns ``a`` and ``b``); label = smallest node reachable.

    An edge from a node to itself, or to null, still yields that node.
    """
    ends = cut(edges.select("a", "b"))
    state = cut(ends.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = _fingerprint(state)
    while mark[0]:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        seen = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(seen, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        state = cut(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        now = _fingerprint(state)
        if now == mark:
            break
        mark = now
    nodes = (ends.select(F.col("a").alias("node")).unionByName(ends.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    return (nodes.join(state.select(F.col("u").alias("node"), F.col("v").alias("label")), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
