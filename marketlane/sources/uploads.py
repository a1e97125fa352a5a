"""Read raw catalog upload files into the ``catalog_lines`` shape.

Each file is one upload: its name (without extension) is the upload id and
every physical line is one record, numbered from 0.  A file is read whole
(``wholetext``) so that line numbers are exact without ordering rows across
tasks; uploads are bounded in size, and different files go to different
tasks.  A trailing newline does not start an extra empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_catalog_files(spark: SparkSession, path: str, received_at=None) -> DataFrame:
    files = spark.read.text(path, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified"))
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    lines = files.select(
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("upload_id"),
        F.posexplode(F.when(F.col("value") == "", F.array().cast("array<string>"))
                     .otherwise(F.split(body, r"\r?\n", -1))).alias("line_no", "raw"),
        (F.lit(received_at).cast("timestamp_ntz") if received_at is not None else F.col("modified")).alias("received_at"))
    return lines.select("upload_id", F.col("line_no").cast("long"), "raw", "received_at")
