"""Each stage of the corpus pipeline on the given documents with odd rows among them.

The added documents are made up for the test.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

NO_TEXT, EMPTY, JUNK, COPY, NEAR_COPY, LEAK, LONG, REPEATED = range(10**9, 10**9 + 8)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the given tables, the documents with added rows, and their texts by id."""
    root = str(tmp_path_factory.mktemp("corpus"))
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(os.path.join(given, "documents.parquet"))
    item = spark.read.parquet(os.path.join(given, "benchmark.parquet")).orderBy("item_id").first().text
    words = [w for r in docs.where("lang = 'en'").orderBy(F.desc(F.length("text"))).limit(20).collect() for w in r.text.split()]
    rng = random.Random(5)
    fresh = lambda n: rng.choices(words, k=n)
    base = fresh(200)
    texts = {NO_TEXT: None, EMPTY: "", JUNK: "".join(rng.choices("bcdfghjklmnpqrstvwxz ", k=400)), COPY - 10: " ".join(base),
             COPY: " ".join(base), NEAR_COPY: " ".join(base[:100] + ["changed"] + base[101:]),
             LEAK: " ".join([*fresh(50), item, *fresh(50)]), LONG: " ".join(fresh(200_000)), REPEATED: " ".join(fresh(80))}
    rows = [(i, t, "en", "src1") for i, t in texts.items()] + [(REPEATED, texts[REPEATED], "en", "src1"), (None, " ".join(fresh(80)), None, None),
                                                               (None, None, None, None)]
    added = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.unionByName(added, allowMissingColumns=True).write.parquet(os.path.join(root, "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(os.path.join(given, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def apply(spark, root, name):
    """Ids before and after a stage, with one entry per row."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    out = dict(STAGES)[name](spark, docs, root)
    assert out.columns == docs.columns
    return [r.doc_id for r in docs.select("doc_id").collect()], [r.doc_id for r in out.select("doc_id").collect()]


def test_language_stage(spark, corpus):
    before, after = apply(spark, corpus, "language")
    gone = set(before) - set(after)
    assert {NO_TEXT, EMPTY, JUNK} <= gone and not {COPY, LEAK, LONG, REPEATED} & gone
    assert len(gone) < 3 + 0.01 * len(before)
    assert after.count(REPEATED) == after.count(None) == 2


def test_near_duplicates_stage(spark, corpus):
    before, after = apply(spark, corpus, "near_duplicates")
    gone = set(before) - set(after)
    assert {COPY, NEAR_COPY} <= gone and not {COPY - 10, NO_TEXT, EMPTY, JUNK, LEAK, LONG, REPEATED} & gone
    assert after.count(None) == 2


def test_decontamination_stage(spark, corpus):
    before, after = apply(spark, corpus, "decontamination")
    gone = set(before) - set(after)
    assert LEAK in gone and not {COPY, NO_TEXT, EMPTY, JUNK, LONG, REPEATED} & gone
    assert after.count(REPEATED) == after.count(None) == 2


def test_mixing_stage(spark, corpus):
    before, after = apply(spark, corpus, "mixing")
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(corpus, "labels.parquet")).collect()}
    share = lambda ids, wanted: sum(wanted(labels[i]) for i in ids if i in labels)
    clean, toxic = (lambda r: r.quality == 1 and r.toxic == 0), (lambda r: r.toxic == 1)
    assert share(after, clean) > 0.97 * share(before, clean)
    assert share(after, toxic) < 0.5 * share(before, toxic)
    assert after.count(None) == 2
