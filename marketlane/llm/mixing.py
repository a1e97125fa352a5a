"""Rates per document that give a corpus the wanted share of each domain.

A classifier learned from a table of labelled documents gives every document a
probability per domain: no text has to belong to one domain alone.  Its tokens
count towards each domain by that probability.  The rates start at one and move
by projected gradient steps until the expected token totals match the targets
in the least-squares sense, never below zero.  The targets are scaled so that
the domain with the largest one loses no documents, however scarce the others are.

A step depends on a document only through its probabilities, so the rates are
never stored: each round folds the few numbers of all earlier steps over the
scored documents and returns one sum per domain.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.llm.expressions import let
from marketlane.sources.tables import table_path

#: Labelled documents that the classifier is fitted on, at most about this many.
TRAINING_ROWS = 20_000
FEATURES = 1 << 15
#: The fit ends when no total is further from its target than this share of all tokens, or at a standstill.
TOLERANCE = 1e-3
#: How far the totals exceed what the main domain holds, so that its documents all get a rate of one or more.
HEADROOM = 1.03

#: Domains of the ``labels`` table and their wanted shares of all tokens.
TARGETS = {"clean": 0.95, "low_quality": 0.045, "toxic": 0.005}
#: Domains of which a corpus may hold less than their share.
UNWANTED = ("low_quality", "toxic")


def _read(text: Column) -> Column:
    """``n_tokens``, the words of a text, and ``terms``: its lower-case words and runs of punctuation."""
    text = F.lower(F.coalesce(text, F.lit("")))
    marks = F.split(text, r"[\p{L}\p{N}\s]+")
    return let(F.split(text, r"[^\p{L}]+"), lambda words: F.struct(
        # Only the first and the last one can be empty.
        (F.size(words) - (F.get(words, F.lit(0)) == "").cast("int")
         - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")).cast("long").alias("n_tokens"),
        F.concat(words, marks).alias("terms")))


def _step_rate(steps: list[np.ndarray], size: int) -> Column:
    """The rate after all steps so far, for a document with the probabilities ``p``."""
    if not steps:
        return F.lit(1.0)
    table = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    return F.aggregate(table, F.lit(1.0), lambda rate, g: F.greatest(
        F.lit(0.0), rate - sum((F.get(g, F.lit(k)) * F.get("p", F.lit(k)) for k in range(size)), F.lit(0.0))))


def _wanted_totals(totals: np.ndarray, shares: np.ndarray, limited: np.ndarray) -> np.ndarray:
    """Tokens per domain at which the one with the largest share keeps all it holds.

    Of equal shares the fullest counts.  A limited domain that holds less than
    its share of the result keeps all it holds as well.
    """
    main = np.arange(len(shares)) == max(range(len(shares)), key=lambda k: (shares[k], totals[k]))
    held, whole = HEADROOM * totals, main
    # A domain found short lowers the sum of all, which can only end another's shortage: one round each is enough.
    for _ in shares:
        whole = main | limited & (held < shares * held[whole].sum() / shares[whole].sum())
    return np.where(whole, held, shares * held[whole].sum() / shares[whole].sum())


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text", domain_col: str = "domain", limits: Collection[str] = ()) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``domains`` (a probability for each) and ``rate``.

    ``labels`` has the ids of some documents and their domain.  ``targets`` are
    shares of all tokens; a domain without one gets nothing, and one that no
    label names is left out.  Tokens are runs of letters.  The domain with the
    largest target keeps all its documents; a scarce one gets rates above one,
    unless it is among ``limits``: then its target is the most it may have.

    Null and empty texts hold no tokens but are rated like any other.  Labels
    without a domain or a document teach nothing; an id with several labels
    counts with each.  Without any labels every rate is one.  Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    known = labels.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")).where(
        F.col("id").isNotNull() & F.col("domain").isNotNull())
    # As many of each domain, so that a rare one is learned too; each row weighs what it stands for.
    sizes = known.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    share = F.least(F.lit(1.0), F.lit(TRAINING_ROWS) / (F.col("n") * sizes.agg(F.count(F.lit(1))).scalar()))
    known = known.join(F.broadcast(sizes.select("domain", share.alias("share"))), "domain") \
        .where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    taught = cut(rows.join(F.broadcast(known), "id").select(
        "domain", (1 / F.col("share")).alias("weight"), _read(F.col("body"))["terms"].alias("terms")))
    names = sorted(r.domain for r in taught.select("domain").distinct().collect())
    counted = rows.select("id", _read(F.col("body")).alias("read")).select("id", "read.n_tokens", "read.terms")
    if not names:
        return counted.select(F.col("id").alias(id_col), "n_tokens",
                              F.expr("cast(map() as map<string, double>)").alias("domains"), F.lit(1.0).alias("rate"))
    if len(names) == 1:
        scored = cut(counted.select("id", "n_tokens", F.array(F.lit(1.0)).alias("p")))
    else:
        label = (F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1).cast("double")
        model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, standardization=False,
                                   weightCol="weight").fit(
            hashing.transform(taught.withColumn("label", label)).select("label", "weight", "features").coalesce(4))
        scored = cut(model.transform(hashing.transform(counted).select("id", "n_tokens", "features"))
                     .select("id", "n_tokens", vector_to_array("probability").alias("p")))

    k = len(names)
    part = [F.get("p", F.lit(i)) for i in range(k)]
    first = scored.agg(*(F.sum(F.col("n_tokens") * part[i]) for i in range(k)),
                       *(F.sum(F.col("n_tokens") * part[i] * part[j]) for i in range(k) for j in range(k))).first()
    totals = np.array([x or 0.0 for x in first[:k]])
    wanted = np.array([max(0.0, targets.get(name, 0.0)) for name in names])
    steps: list[np.ndarray] = []
    if totals.sum() and wanted.any():
        wanted /= wanted.sum()
        goal = _wanted_totals(totals, wanted, np.array([name in limits for name in names]))
        # Errors are measured by the inverse of what one unit of each rate can move, so domains of any size
        # converge alike and the longest safe step is one.
        gram = np.array(first[k:]).reshape(k, k)
        metric = np.linalg.inv(gram + np.eye(k) * 1e-6 * np.trace(gram))
        error, last = totals - goal, np.inf
        while np.abs(error).max() > TOLERANCE * goal.sum() and (now := error @ metric @ error) < 0.98 * last:
            last = now
            steps.append(metric @ error)
            rate = _step_rate(steps, k)
            error = np.array(scored.agg(*(F.sum(F.col("n_tokens") * x * rate) for x in part)).first()) - goal
    return scored.select(F.col("id").alias(id_col), "n_tokens",
                         F.map_from_arrays(F.array(*map(F.lit, names)), "p").alias("domains"),
                         _step_rate(steps, k).alias("rate"))


def label_domains(labels: DataFrame) -> DataFrame:
    """The ``labels`` table with one domain per document: toxic, low quality or clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def sampled(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` thinned out by their rates, by a fixed draw per id; rates above one keep a single copy.

    Rows without an id stay.
    """
    draw = F.pmod(F.xxhash64("gone", F.lit(11)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    gone = rates.select(F.col(id_col).alias("gone"), "rate").where(draw >= F.col("rate")).select("gone")
    return docs.join(gone, docs[id_col] == gone["gone"], "left_anti")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mixing rate of every document of the ``documents`` table for the domains of ``labels``."""
    return mixing_rates(spark.read.parquet(table_path(root, "documents")),
                        label_domains(spark.read.parquet(table_path(root, "labels"))), TARGETS)
