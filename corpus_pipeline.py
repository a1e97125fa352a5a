"""From raw documents to token files, one stage after another.

Each stage takes what the one before kept.  ``run`` writes every stage's result
as Parquet and reads it back, so a lost executor costs at most the stage at
work.  ``docs`` has the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.llm.decontamination import find_leaks
from marketlane.llm.language import identify_languages
from marketlane.llm.mixing import TARGETS, UNWANTED, label_domains, mixing_rates, sampled
from marketlane.llm.near_duplicates import near_duplicates
from marketlane.llm.token_store import tokenize_table
from marketlane.sources.tables import table_path


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``; rows without an id stay."""
    gone = cut(gone.select(F.col("doc_id").alias("gone_id")).where("gone_id is not null").distinct())
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, such as those without letters."""
    return _without(docs, identify_languages(docs).where("not accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out toxic and low-quality documents where they exceed their share of all tokens."""
    labels = label_domains(spark.read.parquet(table_path(sf_dir, "labels")))
    return sampled(docs, cut(mixing_rates(docs, labels, TARGETS, limits=UNWANTED)))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and return where each document's ids are."""
    return tokenize_table(docs)


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
