"""Keep a stored product report current, rewriting only changed buckets.

The stored report is split into hash buckets of the product name, kept in a
:class:`~marketlane.sources.versioned.VersionedLog` keyed by bucket.  Each
run recomputes the report from the current tables, compares it with the
stored one and commits new versions of only the buckets holding a changed,
added or removed name; unchanged buckets are neither read back into the
write nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.operators.reports import product_statistics
from marketlane.sources.versioned import VersionedLog

BUCKETS = 32
REPORT_SCHEMA = "name string, sold bigint, waiting bigint, bucket int"


def report_store(spark: SparkSession, path: str) -> VersionedLog:
    return VersionedLog(spark, path, REPORT_SCHEMA)


def refresh_product_statistics(spark: SparkSession, shop_orders: DataFrame, order_lines: DataFrame,
                               products: DataFrame, report_path: str, buckets: int = BUCKETS) -> DataFrame:
    store = report_store(spark, report_path)
    fresh = cut(product_statistics(shop_orders, order_lines, products)
                .withColumn("bucket", F.pmod(F.xxhash64("name"), F.lit(buckets)).cast("int")))
    old = store.read()
    diff = fresh.alias("n").join(old.alias("o"), "name", "full").where(
        ~F.col("n.sold").eqNullSafe(F.col("o.sold")) | ~F.col("n.waiting").eqNullSafe(F.col("o.waiting")))
    changed = [r.bucket for r in diff.select(F.coalesce(F.col("n.bucket"), F.col("o.bucket")).alias("bucket"))
               .distinct().collect()]
    if changed:
        store.write_keys(fresh.where(F.col("bucket").isin(changed)), "bucket", sorted(changed))
    return store.read().select("name", "sold", "waiting")
