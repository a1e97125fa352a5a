"""Cluster vectors around centroids in exact whole numbers, finding the nearest by Orchard's search.

Every centroid keeps the others sorted by their distance from it.  A vector starts
at some centroid and walks that centroid's list, comparing each one it has not met.
When it finds a nearer centroid it goes on with that one's list.  It stops where
the list gets further than twice its own distance: by the triangle inequality
nothing beyond can be nearer, and nothing equally near is cut off.

Components are taken as floor(1024 x), so distances and means are whole numbers
that do not depend on the order of the rows.  Only the centroids pass through the
driver; sums are added up per task before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.sources.tables import table_path

CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
SCALE = 1024
#: Whole numbers up to this keep the square of any distance of 64 components within 64 bits.
SAFE = 2 ** 27


def whole(vectors: np.ndarray) -> np.ndarray:
    """floor(1024 x); Python's unbounded integers where 64 bits might overflow."""
    scaled = np.floor(vectors.astype(float) * SCALE)
    if np.abs(scaled).max(initial=0) < SAFE:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled], dtype=object)


def squared(difference: np.ndarray) -> np.ndarray:
    return (difference * difference).sum(axis=-1)


def orchard(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest centroid, squared distance) of each vector; of equally near ones the smaller number."""
    gaps = squared(centroids[:, None] - centroids[None])
    lists = np.argsort(gaps, axis=1, kind="stable")
    size, last = len(vectors), len(centroids) - 1
    best = np.zeros(size, np.int64)
    distance = squared(vectors - centroids[0])
    met = np.zeros((size, len(centroids)), bool)
    met[:, 0] = True
    at = np.zeros(size, np.int64)
    open_ = np.arange(size)
    while len(open_):
        other = lists[best[open_], at[open_]]
        # Squares: further than twice the own distance.
        near = (gaps[best[open_], other] <= 4 * distance[open_]).astype(bool)
        open_, other = open_[near], other[near]
        fresh = ~met[open_, other]
        met[open_, other] = True
        at[open_] += 1
        rows, found = open_[fresh], other[fresh]
        away = squared(vectors[rows] - centroids[found])
        nearer = ((away < distance[rows]) | ((away == distance[rows]) & (found < best[rows]))).astype(bool)
        rows = rows[nearer]
        best[rows], distance[rows], at[rows] = found[nearer], away[nearer], 0
        open_ = open_[at[open_] <= last]
    return best, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return whole(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _sums(centroids: np.ndarray) -> Callable:
    """Per task: how many vectors each centroid has, and their sum in every component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            nearest, _ = orchard(vectors, centroids)
            for c in np.unique(nearest):
                counts[c] += (nearest == c).sum()
                sums[c] += vectors[nearest == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64()),
            "sums": pa.array([[str(int(x)) for x in sums[c]] for c in used], pa.list_(pa.string()))})
    return add


def _assign(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = orchard(_matrix(batch.column("vector")), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance.tolist(), pa.int64())],
                names=["id", "cluster", "distance"])
    return assign


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
            dimensions: int = DIMENSIONS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` rounds of k-means.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.
    Vectors of another length, and those that are null or hold a null or non-finite
    component, are left out.  The first centroids are the vectors whose id hashes
    lowest with ``seed``; equal hashes go by the vector.  With fewer vectors than
    clusters each one starts a cluster, and an empty table gives no rows.  Repeated
    rows count each time.  Other columns are ignored.  Distances must fit 64 bits,
    which holds for components up to a million; larger ones raise an error.
    """
    v = F.col("vector")
    fine = (F.size(v) == dimensions) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(fine)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(clusters).collect()
    centroids = whole(np.array([r.vector for r in first]).reshape(len(first), dimensions))
    for _ in range(rounds if first else 0):
        sums = rows.mapInArrow(_sums(centroids), "cluster int, n long, sums array<string>")
        means = (sums.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
                 .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
        moved = centroids.astype(object)
        for r in means:
            moved[r.cluster, r.place] = int(r.total) // r.n
        centroids = moved if np.abs(moved).max() >= SAFE else moved.astype(np.int64)
    if not first:
        centroids = np.zeros((1, dimensions), np.int64)
    hashes = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    assigned = cut(rows.mapInArrow(_assign(centroids), f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"))
    # One row per centroid.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "centroid_sha256", F.get(F.array(*map(F.lit, hashes)), "cluster"))
    total = assigned.agg(F.sum("distance")).scalar()
    return assigned.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table."""
    return cluster(spark.read.parquet(table_path(root, "embeddings")))
