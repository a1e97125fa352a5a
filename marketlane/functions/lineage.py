"""Reliable lineage cuts for iterative jobs.

Iterations checkpoint into the directory named by the session's
``spark.checkpoint.dir`` (a shared, fault-tolerant folder on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        # In local mode every task runs on this machine, so a local folder is shared.
        import tempfile

        configured = tempfile.mkdtemp(prefix="marketlane-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the checkpoint folder and read it back.

    Reading the written table drops the lineage and also the optimizer's
    size estimates of the old plan, which would otherwise compound over the
    rounds of an iterative job.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/marketlane-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's stored state: ``spark.marketlane.work.dir`` or the checkpoint folder."""
    base = spark.conf.get("spark.marketlane.work.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/marketlane/{name}"


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for several consumers in one plan (memory, spilling to disk).

    Unlike a checkpoint the lineage stays, so lost blocks are recomputed.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
