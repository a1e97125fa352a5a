"""Constraint checks over the stored shop tables.

Each rule is one aggregate over one table (or a join of two); the results are
stacked into a (table, rule, violations) report with zeros kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.sources.schemas import SCHEMAS

NULLABLE = {"courier_address", "wallet"}
STATUSES = ("CREATED", "PENDING", "COMPLETE")


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), "violations")


def _dup(df: DataFrame, keys) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.select(F.col("n").alias("x")).agg(F.coalesce(F.sum("x"), F.lit(0)).cast("long").alias("violations"))


def _dup_rule(df, table, rule, keys):
    return _dup(df, keys).select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), "violations")


def _nulls(df: DataFrame, table: str) -> DataFrame:
    cols = [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE]
    return _count(df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])), table, "null_value")


def shop_integrity_check(t: dict[str, DataFrame]) -> DataFrame:
    p, c, pc, o, ol, e, a = (t[n] for n in ("products", "categories", "product_categories", "shop_orders",
                                             "order_lines", "escrow_contracts", "accounts"))
    parts = [
        _dup_rule(p, "products", "duplicate_key", ["product_id"]),
        _nulls(p, "products"),
        _dup_rule(p.where(F.col("name").isNotNull()).select(F.lower("name").alias("k")), "products",
                  "duplicate_name", ["k"]),
        _count(p.where(F.col("price") <= 0), "products", "bad_price"),
        _dup_rule(c, "categories", "duplicate_key", ["category_id"]),
        _nulls(c, "categories"),
        _count(pc.join(p.select("product_id"), "product_id", "left_anti"), "product_categories", "missing_product"),
        _count(pc.join(c.select("category_id"), "category_id", "left_anti"), "product_categories", "missing_category"),
        _dup_rule(o, "shop_orders", "duplicate_key", ["order_id"]),
        _nulls(o, "shop_orders"),
        _count(o.where(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))), "shop_orders", "bad_status"),
        _count(o.join(e.select("order_id"), "order_id", "left_anti"), "shop_orders", "missing_contract"),
        _dup_rule(ol, "order_lines", "duplicate_key", ["order_id", "product_id"]),
        _count(ol.join(o.select("order_id"), "order_id", "left_anti"), "order_lines", "missing_order"),
        _count(ol.join(p.select("product_id"), "product_id", "left_anti"), "order_lines", "missing_product"),
        _count(ol.where(F.col("quantity") < 0), "order_lines", "bad_quantity"),
        _count(e.join(o.select("order_id"), "order_id", "left_anti"), "escrow_contracts", "missing_order"),
        _count(e.join(o.select("order_id", "status"), "order_id").where(
            ~(((F.col("status") == "CREATED") & F.col("stage").isin(0, 1))
              | ((F.col("status") == "PENDING") & (F.col("stage") == 2))
              | ((F.col("status") == "COMPLETE") & (F.col("stage") == 3)))), "escrow_contracts", "stage_mismatch"),
        _dup_rule(a, "accounts", "duplicate_key", ["user_id"]),
        _nulls(a, "accounts"),
        _dup_rule(a.where(F.col("email").isNotNull()).select(F.lower("email").alias("k")), "accounts",
                  "duplicate_email", ["k"]),
        _count(a.where(~F.coalesce(F.col("role_id").isin(1, 2, 3), F.lit(False))), "accounts", "bad_role"),
    ]
    return reduce(DataFrame.unionByName, parts)
