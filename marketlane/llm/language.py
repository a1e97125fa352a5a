"""Language of each document from its text, declared language, address and host.

The evidence is combined as a Bayesian posterior over the languages:

* Text: letter trigram likelihoods, learned from a bounded sample of the
  documents that declare each language.
* Declared language: how often texts of each language come with each
  declaration, counted over all documents.  A declaration that is often wrong
  therefore weighs little.
* Prior: the mix of languages on the document's host, smoothed towards that of
  its parent domain, that towards its address suffix, and that towards all
  documents.  All counts are grouped sums over all documents.

Long texts decide by themselves; the rest of the evidence settles short and
mixed ones.  One more class stands for everything else: it finds all trigrams
equally likely, so it wins where no learned language explains a text better
than chance, as with random letters or a language that nobody declares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.sources.tables import table_path

#: Documents that the trigram counts of each language are learned from, at most about this many.
ROWS_PER_LANGUAGE = 5_000
#: Languages that are learned, the most declared ones first; the model's size grows with them.
MOST_LANGUAGES = 256
#: Weight of a trigram's log-likelihood; neighbouring trigrams are not independent.
TEXT_WEIGHT = 0.2
#: Documents that each level of the prior counts from the level above.
SMOOTHING = 20.0
#: Share of documents expected in no learned language, before any evidence.
OTHER = 0.01
#: Documents whose best language has a lower posterior are not accepted.
LEAST_CONFIDENCE = 0.5

_BUCKETS = 1 << 16
_SLICE = 1 << 20
#: ASCII bytes other than letters count as space.
_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed byte trigrams that hold a letter, a slice of the text at a time."""
    raw = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace").translate(_SPACES) + b" ", np.uint8)
    for i in range(0, len(raw) - 2, _SLICE):
        part = raw[i:i + _SLICE + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        code = code[code != 0x202020]
        yield (code * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for language, texts in pdf.groupby("declared").body:
            total = np.zeros(_BUCKETS, np.int64)
            for text in texts:
                for codes in _trigrams(text):
                    total += np.bincount(codes, minlength=_BUCKETS)
            there = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "trigram": there, "n": total[there]})


def _language_tag(declared: Column) -> Column:
    """``en`` for ``en-US`` or ``EN_us``; null if it names no language."""
    return F.nullif(F.regexp_extract(F.lower(declared.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit(""))


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-likelihoods (trigrams x languages) from columns ``declared`` and ``body``."""
    known = docs.where(F.col("declared").isNotNull())
    rows = sorted(known.groupBy("declared").count().orderBy(F.desc("count"), "declared").limit(MOST_LANGUAGES).collect())
    names = [r.declared for r in rows]
    counts = np.zeros((_BUCKETS, len(names)), np.float32)
    if names:
        shares = F.create_map(*(F.lit(x) for r in rows for x in (r.declared, ROWS_PER_LANGUAGE / r["count"])))
        draw = F.pmod(F.xxhash64("row", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sums = (known.where(draw < shares[F.col("declared")]).select("declared", "body")
                .mapInPandas(_count, "language string, trigram int, n long")
                .groupBy((F.array_position(F.array(*map(F.lit, names)), F.col("language")) - 1).cast("int").alias("place"), "trigram")
                .agg(F.sum("n").alias("n")).toPandas())
        counts[sums.trigram, sums.place] = sums.n
    # Unseen trigrams share as much as new ones would have taken so far: more in a language with little text.
    kinds, total = (counts > 0).sum(axis=0) + 1, counts.sum(axis=0, dtype=np.float64)
    return names, np.log((counts + kinds / _BUCKETS) / (total + kinds)).astype(np.float32)


def _scorer(model: np.ndarray):
    """Weighted log-likelihood of each text in every language, and last in none of them."""
    model = np.column_stack([model, np.full(_BUCKETS, -np.log(_BUCKETS), np.float32)])
    start = np.r_[np.zeros(model.shape[1] - 1), np.log(OTHER)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, model.shape[1]))
            size = np.zeros(batch.num_rows, np.int64)
            for i, text in enumerate(batch.column("body")):
                for codes in _trigrams(text.as_py()):
                    out[i] += model[codes].sum(axis=0, dtype=np.float64)
                    size[i] += len(codes)
            ends = np.arange(len(out) + 1, dtype=np.int32) * model.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "declared", "host", "domain", "suffix")), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array((out * TEXT_WEIGHT + start).ravel()))],
                names=["id", "declared", "host", "domain", "suffix", "trigrams", "text"])
    return score


def _normal(logs: Column) -> Column:
    """Log-weights to probabilities."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda s, y: s + y))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       declared_col: str = "lang", address_col: str = "source") -> DataFrame:
    """One row per input row: its id, ``language``, ``confidence`` (the posterior) and ``accepted``.

    ``address_col`` holds a URL or a bare host name.  Documents without any
    letter and those that no learned language explains have no language and
    are not accepted; nor are those whose best language stays below
    ``LEAST_CONFIDENCE``.  Texts of any length are read whole, a slice at a
    time.  An empty table gives an empty result.  Null declarations and addresses
    are values like any other: they count where they tell languages apart.  If
    no document declares a language, nothing can be learned: languages are
    null, and every text with a letter is accepted.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(address_col).cast("string"), F.lit("")),
                                    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#\s]*)", 1))
    rows = docs.select(
        F.col(id_col).alias("id"), _language_tag(F.col(declared_col)).alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), F.col(text_col).alias("body"))
    names, model = learn_trigrams(rows.select(F.xxhash64("id", "host").alias("row"), "declared", "body"))
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(_scorer(model), f"id {id_type}, declared string, host string, domain string, "
                                             "suffix string, trigrams long, text array<double>")
    if not names:
        return scored.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"),
                             F.lit(0.0).alias("confidence"), (F.col("trigrams") > 0).alias("accepted"))
    scored = cut(scored)

    # Expected documents of each language, by text alone, per declaration and per address level.
    belief = scored.where("trigrams > 0").withColumn("p", _normal(F.col("text")))
    classes = len(names) + 1
    sums = [F.sum(F.get("p", F.lit(i))) for i in range(classes)]

    def expected(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array(*sums).alias("n"))

    def total(n: Column) -> Column:
        return F.aggregate(n, F.lit(0.0), lambda s, x: s + x)

    def smoothed(n: str, above: str) -> Column:
        """Shares of the languages with SMOOTHING documents added from the level above."""
        return F.when(F.col(n).isNull(), F.col(above)).otherwise(F.zip_with(
            n, above, lambda x, q: (x + SMOOTHING * q) / (total(F.col(n)) + SMOOTHING)))

    by_host = cut(expected(belief, "host", "domain", "suffix"))
    combined = [F.sum(F.get("n", F.lit(i))) for i in range(classes)]
    everywhere = by_host.agg(*combined).first()
    mass = np.array([x or 0.0 for x in everywhere]) + 1.0
    overall = F.array(*(F.lit(float(x)) for x in mass / mass.sum()))
    suffixes = by_host.groupBy("suffix").agg(F.array(*combined).alias("n_suffix"))
    domains = by_host.groupBy("domain").agg(F.array(*combined).alias("n_domain"))
    priors = (by_host.join(suffixes, "suffix").join(domains, "domain").withColumn("all", overall)
              .withColumn("q_suffix", smoothed("n_suffix", "all"))
              .withColumn("q_domain", smoothed("n_domain", "q_suffix"))
              .select("host", smoothed("n", "q_domain").alias("prior")))

    # P(declaration | language): the declarations are few, as only learned ones stand apart.
    declared = F.when(F.col("declared").isin(names), F.col("declared")).otherwise(
        F.when(F.col("declared").isNull(), F.lit("-")).otherwise(F.lit("?")))
    seen = {r.d: r.n for r in expected(belief.withColumn("d", declared), "d").collect()}
    table = np.array([seen.get(d, [0.0] * classes) for d in (*names, "-", "?")]) + 0.5
    likely = np.log(table / table.sum(axis=0))
    said = reduce(lambda rest, k: F.when(F.col("d") == k[0], F.array(*(F.lit(float(x)) for x in k[1]))).otherwise(rest),
                  zip((*names, "-"), likely), F.array(*(F.lit(float(x)) for x in likely[-1])))

    fused = (scored.withColumn("d", declared).join(priors, "host", "left")
             .withColumn("prior", F.coalesce("prior", overall)).withColumn("said", said)
             .withColumn("logs", F.zip_with(F.zip_with("text", "said", lambda a, b: a + b), "prior",
                                            lambda a, q: a + F.log(q)))
             .withColumn("posterior", _normal(F.col("logs")))
             .withColumn("confidence", F.array_max("posterior")))
    best = F.get(F.array(*map(F.lit, names), F.lit(None)), (F.array_position("posterior", F.col("confidence")) - 1).cast("int"))
    lettered = F.col("trigrams") > 0
    return fused.select(
        F.col("id").alias(id_col), F.when(lettered, best).alias("language"),
        F.when(lettered, F.col("confidence")).otherwise(0.0).alias("confidence"),
        (lettered & best.isNotNull() & (F.col("confidence") >= LEAST_CONFIDENCE)).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the ``documents`` table; the source is its host."""
    return identify_languages(spark.read.parquet(table_path(root, "documents")))
