"""Exact round trips of token files, against the tokenizer's own output."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlane.llm import token_store as ts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as f:
    ENCODE = ts.make_encoder(f.read())


def direct(text):
    return np.array(TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4")


TEXTS = st.one_of(st.none(), st.text(max_size=40), st.text("ab1é'st. \n\t\r\x1f\xa0 <|!", max_size=30),
                  st.lists(st.sampled_from(["<|endoftext|>", " ", "  ", "\n", "don't", "a", "\x85", "12", "é", "\u200b", "\u2003"])).map("".join))


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, max_size=6), st.integers(0, 2))
def test_encoder_equals_the_tokenizer(texts, skipped):
    ids, counts = ENCODE(pa.array(texts, pa.string())[skipped:])
    expected = [direct(t) for t in texts[skipped:]]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("top", [200, 50000, 1 << 32])
def test_any_id_is_read_alone(top):
    ids = np.random.default_rng(1).integers(0, top, 5000).astype(np.uint32)
    levels, more, ranks = ts.pack(ids)
    block = {"levels": levels, "more": more, "ranks": ranks}
    assert (ts.unpack(levels, more) == ids).all()
    assert all(ts.id_at(block, i) == ids[i] for i in range(len(ids)))


def test_store_round_trip(spark, scratch_dir, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "long text " * 50000, "Ünï code"] + [
        " ".join(rng.choice("the quick brown fox 12 don't ...".split()) for _ in range(rng.randrange(200))) for _ in range(500)]
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)] + [(9, "again", 1), (9, "again", 1), (None, "no id", 1)]
    order = rows[:]
    rng.shuffle(order)
    path = os.path.join(scratch_dir, "token-store")
    ts.write_tokens(spark.createDataFrame(order, "doc_id long, text string, start int").repartition(5), path, FILE)
    got = [tuple(r) for r in ts.read_documents(spark, path).collect()]
    expected, every = {}, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.append(direct(text), 0).astype("<u4")
        expected.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
        every.append(len(ids))
    assert sorted((str(d), n, c) for d, _, n, c in got) == sorted((str(d), *x) for d, xs in expected.items() for x in xs)
    got.sort(key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in got), key=lambda d: (d is not None, d or 0))
    assert [r[1] for r in got] == [sum(r[2] for r in got[:i]) for i in range(len(got))]
    first = direct("no id")
    assert [ts.read_token(spark, path, i) for i in (0, len(first), sum(every))] == [first[0], 0, None]


def test_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "no-tokens")
    ts.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert ts.read_documents(spark, path).collect() == []
