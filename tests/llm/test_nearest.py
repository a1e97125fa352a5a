"""Recall and exact order of the neighbour search against all inner products."""

import os

import numpy as np

from marketlane.llm.nearest import nearest, nearest_embeddings


def test_recall_and_order(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(os.path.join(root, "embeddings.parquet")).toPandas()
    table = table[table.embedding.notna()]
    v, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    out = nearest_embeddings(spark, root).toPandas().sort_values(["query_id", "rank"])
    found = {q: g for q, g in out.groupby("query_id")}
    hits = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = v @ v[i]
        score[i] = -np.inf
        best = ids[np.lexsort((ids, -score))[:20]]
        g = found[ids[i]]
        hits.append(len(np.intersect1d(best, g.vec_id)) / 20)
        assert list(g["rank"]) == list(range(1, 21)) and (np.diff(g.score) <= 0).all()
    assert np.mean(hits) >= 0.9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (10, [])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, score int")
    got = [tuple(r) for r in nearest(df, df).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 3, 0.5), (2, 1, 1, 1.0), (2, 2, 3, 0.5), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]
    assert nearest(df.limit(0), df).collect() == []
