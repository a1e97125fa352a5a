"""Clusters against plain k-means over all centroids in Python's integers."""

import hashlib
import math
import os
from fractions import Fraction

import numpy as np

from marketlane.llm.centroids import cluster, embedding_clusters, orchard


def plain_k_means(table: list, clusters: int, rounds: int) -> dict:
    """{id: (cluster, distance, cluster inertia, inertia, digest of the centroid)}"""
    points = {i: [math.floor(Fraction(float(x)) * 1024) for x in v] for i, v in table}
    centres = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for n in range(len(centres)):
            if members := [points[i] for i in own if own[i] == n]:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    final = {i: nearest(p) for i, p in points.items()}
    per = [sum(d for d, n in final.values() if n == c) for c in range(len(centres))]
    return {i: (n, d, per[n], sum(per), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest())
            for i, (d, n) in final.items()}


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_embeddings(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(os.path.join(root, "embeddings.parquet")).select("vec_id", "embedding").collect()
    assert rows_of(embedding_clusters(spark, root)) == plain_k_means(table, 8, 10)


def test_search_meets_ties_and_many_centroids():
    rng = np.random.default_rng(2)
    for size in (1, 2, 40):
        points, centres = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (size, 2))
        away = ((points[:, None] - centres) ** 2).sum(axis=2)
        best, distance = orchard(points, centres)
        assert (best == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-2.0, 1e5]), (4, [0.0, -0.0]), (5, [7e5, 3.0])]
    bad = [(6, None), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0]), (11, [])]
    df = spark.createDataFrame([(*r, 0) for r in good + bad], "vec_id long, embedding array<double>, cluster int")
    assert rows_of(cluster(df, 3, 4, dimensions=2)) == plain_k_means(good, 3, 4)
    assert rows_of(cluster(df, 9, 2, dimensions=2)) == plain_k_means(good, 9, 2)
    assert len(cluster(df.unionAll(df), 3, 4, dimensions=2).collect()) == 2 * len(good)
    assert cluster(df.limit(0), dimensions=2).collect() == []
