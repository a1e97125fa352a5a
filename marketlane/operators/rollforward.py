"""Move the stored shop tables forward by all logs at once, and count what that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators import accounts as A
from marketlane.operators.catalog import judge_uploads
from marketlane.operators.lifecycle import order_status_merge, replay_orders, replay_rows
from marketlane.operators.orders import next_order_id, place_orders
from marketlane.sources.schemas import STORED_TABLES
from marketlane.sources.tables import conform

#: First column of each stored table that identifies a row; links have none and may repeat.
KEYS = {"products": "product_id", "categories": "category_id", "shop_orders": "order_id", "escrow_contracts": "order_id",
        "accounts": "user_id"}
PRICED = ("products", "shop_orders", "order_lines")


def escrow_merge(escrow_contracts: DataFrame, final_state: DataFrame) -> DataFrame:
    """Escrow rows with the stage and courier that a replay left."""
    state = final_state.select("order_id", F.col("stage").alias("new_stage"), F.col("courier_address").alias("new_courier"))
    return escrow_contracts.join(state, "order_id").select(
        "order_id", F.col("new_stage").alias("stage"), "customer_address", F.col("new_courier").alias("courier_address"),
        "deployed_at")


def roll_forward(tables: dict[str, DataFrame], logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables after the logs, and the verdicts on every upload, order request and command.

    Each log is judged against ``tables`` as given, unaffected by the other logs.
    """
    t = tables
    catalog = judge_uploads(logs["catalog_lines"], t["products"], t["categories"], t["product_categories"])
    placed = place_orders(logs["order_requests"], t["products"], t["shop_orders"],
                          next_order_id(t["shop_orders"], t["order_lines"], t["escrow_contracts"]))
    replay = replay_orders(logs["order_commands"], t["shop_orders"], t["escrow_contracts"])
    after = {
        "products": catalog.products, "categories": catalog.categories, "product_categories": catalog.product_categories,
        "shop_orders": order_status_merge(t["shop_orders"], replay.state).unionByName(placed.new_orders),
        "order_lines": t["order_lines"].unionByName(placed.new_lines),
        "escrow_contracts": escrow_merge(t["escrow_contracts"], replay.state).unionByName(placed.new_escrow),
        "accounts": A.account_merge(logs["auth_requests"], t["accounts"]),
    }
    return {name: conform(df, name) for name, df in after.items()} | {
        "upload_verdicts": catalog.uploads, "request_verdicts": placed.verdicts, "command_verdicts": replay_rows(replay)}


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after, added, removed and changed ones, and the sum of prices after."""
    key = [KEYS[name]] if name in KEYS else [f for f in before.columns if f != "quantity" and f != "price"]
    row = F.struct(*before.columns)
    sides = before.select(*key, row.alias("row"), F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*key, row.alias("row"), F.lit(0).alias("old"), F.lit(1).alias("new")))
    per = sides.groupBy(*key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"),
                                  (F.min("row") != F.max("row")).alias("differ"))
    more = F.col("new") - F.col("old")
    counts = per.agg(
        F.sum("old").alias("rows_before"), F.sum(F.greatest(more, F.lit(0))).alias("added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
        F.count(F.when((F.col("old") > 0) & (F.col("new") > 0) & F.col("differ"), 1)).alias("changed"),
        F.sum("new").alias("rows_after"))
    amount = after.agg(F.sum("price").cast("decimal(38,2)")).scalar() if name in PRICED else F.lit(None).cast("decimal(38,2)")
    return counts.select(F.lit(name).alias("table"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns],
                         amount.alias("amount"))


def control_totals(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_changes` of all stored tables."""
    totals = [table_changes(name, before[name], after[name]) for name in STORED_TABLES]
    out = totals[0]
    for df in totals[1:]:
        out = out.unionByName(df)
    return out
