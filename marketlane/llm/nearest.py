"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree gives every vector a string of bits, one per random hyperplane, and
keeps the strings sorted, so vectors with a common prefix stand together.  A
query descends each tree to its longest matching prefix and then ascends all
trees in step, one bit at a time, until enough vectors share a prefix with it.
Those are compared exactly.

The vectors are dealt into segments of bounded size, each with its own forest,
and the queries meet every segment in blocks.  A segment returns the best of its
candidates per query, so what moves is queries times segments, not candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.sources.tables import table_path

TREES = 40
BITS = 32
SEGMENT = 20_000
QUERIES = 2_000
#: Part of a segment that a query compares.  Vectors without clusters need about half for a recall of 0.9.
VISITED = 0.55


def _forest(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash strings as whole numbers (rows x trees)."""
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    planes = np.random.default_rng(9).normal(size=(vectors.shape[1], TREES * BITS))
    strings, asked = _forest(vectors, planes), _forest(queries, planes)
    order = np.argsort(strings, axis=0, kind="stable").T
    ranked = np.take_along_axis(strings.T, order, 1)
    enough = max(k + 1, int(VISITED * len(ids)))
    out = []
    # Where each query's prefix of every length begins and ends in each sorted tree.
    lengths = np.arange(BITS, -1, -1)
    low = np.empty((len(lengths), TREES, len(queries)), np.int64)
    high = np.empty_like(low)
    for n, length in enumerate(lengths):
        first = asked >> (BITS - length) << (BITS - length)
        for t in range(TREES):
            low[n, t] = np.searchsorted(ranked[t], first[:, t])
            high[n, t] = np.searchsorted(ranked[t], first[:, t] + (1 << (BITS - length)))
    for q in range(len(queries)):
        seen = np.zeros(len(ids), bool)
        # Trees overlap, so fewer vectors than this sum are found: start at the longest prefix that may do.
        n = int(np.argmax((high[:, :, q] - low[:, :, q]).sum(axis=1) >= enough))
        while True:
            for t in range(TREES):
                seen[order[t, low[n, t, q]:high[n, t, q]]] = True
            if n == BITS or np.count_nonzero(seen) >= enough:
                break
            n += 1
        found = np.flatnonzero(seen & (ids != query_ids[q]))
        score = (vectors[found] * queries[q]).sum(axis=1)
        if len(found) > k:
            near = score >= -np.partition(-score, k - 1)[k - 1]
            found, score = found[near], score[near]
        best = np.lexsort((ids[found], -score))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[found[best]], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    Columns: query_id, rank (from 1), vec_id, score.  Equal scores go by the
    smaller id.  Vectors that are null, all zero, or hold a null or non-finite
    number take no part, nor do rows without an id.  Vectors are compared with
    those of their own length.  Rows that repeat an id count once.  Other
    columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
                .where(F.col("id").isNotNull() & fine & F.exists("v", lambda x: x != 0))
                .withColumn("dim", F.size("v")).dropDuplicates(["id"]))

    rows, asked = cut(usable(vectors)), cut(usable(queries))
    segments = -(-rows.count() // SEGMENT) or 1
    blocks = -(-asked.count() // QUERIES) or 1
    rows = rows.withColumn("segment", F.pmod(F.xxhash64("id"), F.lit(segments))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(np.stack(a.v), a.id.to_numpy(), np.stack(b.v), b.id.to_numpy(), k)

    keys = ["dim", "segment", "block"]
    best = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every row whose id is divisible by 20."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    return nearest(table, table.where("vec_id % 20 = 0"))
