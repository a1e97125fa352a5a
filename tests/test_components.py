"""Connected components against a union-find over small made-up graphs."""

import random

import pytest

from marketlane.functions.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.label for r in rows}


def test_long_chain_is_one_group(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    assert set(labels(spark, list(zip(order, order[1:]))).values()) == {0}


@pytest.mark.parametrize("seed", [2, 3])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert labels(spark, edges) == union_find(edges)


def test_empty_self_and_null_ends(spark):
    assert labels(spark, []) == {}
    assert labels(spark, [(4, 4), (7, None), (2, 3), (3, 2)]) == {4: 4, 7: 7, 2: 2, 3: 2}
