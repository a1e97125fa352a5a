"""Owner reports: product and category sales, backlog, revenue, daily sales.

Every report aggregates order lines per product first (partial aggregation
absorbs hot products) and only then joins names or category links, so the
fan-out through categories happens on one row per product, not per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions import jsontext as J
from marketlane.functions.ids import dense_index
from marketlane.functions.topk import top_k_per_group


def _status_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Order lines with their order's status; lines of missing orders drop out."""
    return order_lines.select("order_id", "product_id", "price", "quantity").join(
        shop_orders.select("order_id", "status"), "order_id"
    )


def units_by_product(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per product_id: units in CREATED, PENDING and COMPLETE orders, and delivered revenue."""
    lines = _status_lines(order_lines, shop_orders)
    q = F.col("quantity")
    st = F.col("status")
    return lines.groupBy("product_id").agg(
        F.sum(F.when(st == "CREATED", q).otherwise(0)).cast("long").alias("created_units"),
        F.sum(F.when(st == "PENDING", q).otherwise(0)).cast("long").alias("pending_units"),
        F.sum(F.when(st == "COMPLETE", q).otherwise(0)).cast("long").alias("complete_units"),
        F.sum(F.when(st == "COMPLETE", F.col("price") * q)).alias("complete_revenue"),
    )


def product_statistics(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                       waiting=("CREATED",)) -> DataFrame:
    """Per product name: units delivered (sold) and units in waiting orders.

    A product whose joined lines are all in other statuses shows 0 and 0; a
    product never ordered is absent.  ``waiting`` may add ``PENDING``.
    """
    lines = _status_lines(order_lines, shop_orders)
    q = F.col("quantity")
    per_product = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("status") == "COMPLETE", q).otherwise(0)).alias("sold"),
        F.sum(F.when(F.col("status").isin(*waiting), q).otherwise(0)).alias("waiting"),
    )
    named = per_product.join(products.select("product_id", "name"), "product_id")
    return named.groupBy("name").agg(
        F.sum("sold").cast("long").alias("sold"), F.sum("waiting").cast("long").alias("waiting")
    )


def product_statistics_json(report: DataFrame) -> DataFrame:
    """One JSON document per product row of :func:`product_statistics`."""
    doc = J.json_object(
        ("name", J.json_string(F.col("name"))),
        ("sold", J.json_integer(F.col("sold"))),
        ("waiting", J.json_integer(F.col("waiting"))),
    )
    return report.select("name", doc.alias("json"))


def delivered_by_category(shop_orders: DataFrame, order_lines: DataFrame,
                          product_categories: DataFrame) -> DataFrame:
    lines = _status_lines(order_lines, shop_orders).where(F.col("status") == "COMPLETE")
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    # Links are not deduplicated: a link stored twice counts twice.
    return per_product.join(product_categories.select("product_id", "category_id"), "product_id") \
        .groupBy("category_id").agg(F.sum("units").alias("delivered_count"))


def category_statistics(shop_orders: DataFrame, order_lines: DataFrame, categories: DataFrame,
                        product_categories: DataFrame) -> DataFrame:
    """Every category ranked by delivered units desc, then name, then id."""
    delivered = delivered_by_category(shop_orders, order_lines, product_categories)
    every = categories.select("category_id", "name").join(delivered, "category_id", "left") \
        .withColumn("delivered_count", F.coalesce(F.col("delivered_count"), F.lit(0)).cast("long"))
    ranked = dense_index(
        every, [F.col("delivered_count").desc(), F.col("name").asc(), F.col("category_id").asc()],
        "rank", start=1,
    )
    return ranked.select("rank", "category_id", "name", "delivered_count")


def category_ranking_json(ranking: DataFrame) -> DataFrame:
    """The single document ``{"statistics": [names in rank order]}``."""
    names = ranking.agg(
        F.array_sort(F.collect_list(F.struct("rank", J.json_string(F.col("name")).alias("n")))).alias("r")
    )
    return names.select(
        J.json_object(("statistics", J.json_array(F.transform("r", lambda s: s["n"])))).alias("json")
    )


def product_backlog(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    units = units_by_product(order_lines, shop_orders)
    return units.join(products.select("product_id", "name"), "product_id").select(
        "product_id", "name", "created_units", "pending_units", "complete_units"
    )


def category_revenue(shop_orders: DataFrame, order_lines: DataFrame, categories: DataFrame,
                     product_categories: DataFrame) -> DataFrame:
    """Delivered units and revenue at order-time prices per category."""
    lines = _status_lines(order_lines, shop_orders).where(F.col("status") == "COMPLETE")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")
    )
    links = product_categories.select("product_id", "category_id").distinct()
    per_cat = per_product.join(links, "product_id").groupBy("category_id").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return categories.select("category_id", "name").join(per_cat, "category_id", "left").select(
        "category_id", "name",
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def daily_sales(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    per_order = order_lines.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("gross")
    )
    orders = shop_orders.select("order_id", F.to_date("created_at").alias("day"), "status")
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "COMPLETE", 1)).alias("complete_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
    )


def top_products_per_category(shop_orders: DataFrame, order_lines: DataFrame,
                              product_categories: DataFrame, k: int = 3) -> DataFrame:
    lines = _status_lines(order_lines, shop_orders).where(F.col("status") == "COMPLETE")
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units")) \
        .where(F.col("units") > 0)
    links = product_categories.select("product_id", "category_id").distinct()
    cand = units.join(links, "product_id")
    top = top_k_per_group(cand, ["category_id"], [F.col("units").desc(), F.col("product_id").asc()],
                          k, salt_on="product_id")
    return top.select("category_id", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def customer_key(email):
    """The email in lower case without white space around it."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+\z", ""))


def customer_order_summary(shop_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    per = shop_orders.groupBy(customer_key(F.col("email")).alias("customer")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "COMPLETE", 1)).alias("complete_orders"),
        F.sum(F.when(F.col("status") == "COMPLETE", F.col("price"))).alias("spent"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    keys = accounts.select(customer_key(F.col("email")).alias("customer")).distinct() \
        .withColumn("has_account", F.lit(True))
    return per.join(keys, "customer", "left").select(
        "customer", "orders", "complete_orders",
        F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(38,2)").alias("spent"),
        "first_order_at", "last_order_at",
        F.coalesce(F.col("has_account"), F.lit(False)).alias("has_account"),
    )


def orphan_order_emails(shop_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    per = shop_orders.groupBy(customer_key(F.col("email")).alias("customer")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    keys = accounts.select(customer_key(F.col("email")).alias("customer"))
    return per.join(keys, "customer", "left_anti")
