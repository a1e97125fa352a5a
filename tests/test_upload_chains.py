"""Long chains of uploads that compete for names are judged in few rounds, as one by one."""

import random

import pytest

from marketlane.operators import catalog
from marketlane.operators.catalog import _accepted_clean

SCHEMA = "upload_id string, ord struct<up_received_at: int, upload_id: string>, name_key string"


def one_by_one(uploads: list) -> dict:
    taken, out = set(), {}
    for name, names in uploads:
        out[name] = not taken & names
        if out[name]:
            taken |= names
    return out


def judge(spark, uploads: list) -> dict:
    rows = [(u, (i, u), n) for i, (u, names) in enumerate(uploads) for n in names]
    return {r[0]: r[1] for r in _accepted_clean(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_chain_of_a_thousand_takes_few_rounds(spark, monkeypatch):
    tables = []
    cut = catalog.cut
    monkeypatch.setattr(catalog, "cut", lambda df: tables.append(1) or cut(df))
    chain = [(f"u{i}", {f"n{i}", f"n{i + 1}"}) for i in range(1_000)]
    assert judge(spark, chain) == one_by_one(chain)
    # One table to begin with and three a round.
    assert (len(tables) - 1) / 3 <= 15


@pytest.mark.parametrize("seed", range(4))
def test_random_uploads(spark, seed):
    rng = random.Random(seed)
    uploads = [(f"u{i:02}", set(rng.choices([f"n{k}" for k in range(25)], k=rng.randint(1, 3)))) for i in range(40)]
    assert judge(spark, uploads) == one_by_one(uploads)
