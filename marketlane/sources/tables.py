"""Scan shop tables into their fixed schemas.

Tables are Parquet directories or files named ``<root>/<table>.parquet``.  A
missing column fails the read; extra columns are dropped; types are cast to the
declared schema.  Column pruning and filter pushdown still reach the scan
because the projection is a plain ``select`` over the file source.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A stored table lacks a column its schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``."""
    schema = SCHEMAS[name]
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"table {name} lacks columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its fixed schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files with its fixed schema.

    A table stored as a directory streams its files as they appear; a table
    stored as one file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_if_present(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
