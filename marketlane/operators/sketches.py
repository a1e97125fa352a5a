"""Approximate aggregates and reproducible sampling.

Distinct counts over few groups (days) use HyperLogLog++ and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches map-side, so hot keys never gather their rows in one task.  Distinct
buyers per product are counted exactly instead: a sketch costs kilobytes of
registers per group and task, which with millions of products outweighs
shuffling the distinct (product, buyer) pairs.  Hashing on the pair spreads a
hot product's buyers over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators.reports import customer_key

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.008
# Rank accuracy of the quantile sketch: error about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100000


def approx_distinct_buyers(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    lines = order_lines.select("order_id", "product_id").join(
        shop_orders.select("order_id", customer_key(F.col("email")).alias("buyer")), "order_id")
    pairs = lines.groupBy("product_id", "buyer").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("buyers_estimate"))


def approx_order_value_quantiles(shop_orders: DataFrame) -> DataFrame:
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = shop_orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per.select("status", "orders", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(18,2)").alias("p99"))


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all units.

    Per-product sums are exact and cheap (one partially aggregated shuffle of
    one row per product and task), so the estimate carries no error.
    """
    units = order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = order_lines.agg(F.sum("quantity")).scalar()
    return units.where(F.col("units") >= F.lit(share) * total).select(
        "product_id", F.col("units").cast("long").alias("units_estimate"))


def approx_daily_active_customers(order_requests: DataFrame) -> DataFrame:
    rows = order_requests.dropDuplicates(["seq"])
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(F.lower(F.col("email")), DISTINCT_RSD).cast("long").alias("customers_estimate"))


def sampled_order_audit(shop_orders: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Bernoulli sample by a seeded hash of the order id.

    The hash makes each order's draw independent, reproducible for a seed and
    stable when a lost partition is recomputed, unlike ``rand()``.
    """
    u = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return shop_orders.where(u < F.lit(fraction)).select(
        "order_id", "created_at", "price", "status", "email", "address")
