"""Dense, ordered ids without a single-partition window.

``dense_index`` numbers rows 0, 1, 2, ... in the order of the given columns.
A global ``row_number()`` would pull every row into one task.  Instead the
rows are range-partitioned on the ordering columns, sorted and numbered within
each partition, and written out once.  A small aggregate over the written rows
counts each partition, and a row's id is the count of all earlier partitions
plus its position inside its own.  Range boundaries come from a sample, so
partitioning a second time for the counts would cut elsewhere and repeat ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.functions.lineage import cut

_PID = "__ml_pid"
_POS = "__ml_pos"


def dense_index(df: DataFrame, order: list, name: str, start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 0-based rank of each row by ``order`` (unique keys)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # monotonically_increasing_id = (partition << 33) + position within partition.
    ranged = ranged.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33))
    ranged = cut(ranged)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__ml_n"))
    offsets = counts.withColumn(
        "__ml_off",
        F.coalesce(
            F.sum("__ml_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(_PID, "__ml_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        name, (start_col + F.col("__ml_off") + F.col(_POS)).cast("long")
    )
    return out.drop(_PID, _POS, "__ml_off")
