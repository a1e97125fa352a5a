"""Graph analytics over orders: co-purchase ranking, baskets, wallet groups.

Co-purchase PageRank never builds the product-pair graph.  With w(p, q) the
number of orders holding both products, the neighbour sum of p equals
``sum over orders o containing p of (S_o - x_p)`` where
``x_q = rank(q) / W(q)`` and ``S_o`` sums ``x`` over the products of o, and
``W(q) = sum over orders containing q of (size(o) - 1)``.  Each round is
therefore two aggregations over the order-product incidence, which is kept dealt
both ways so that only sums move.  The fixed point solves a symmetric linear system,
so conjugate gradients find it in far fewer rounds than repeated ranking.

Wallet groups are the connected components of the customer-wallet graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.components import connected_components
from marketlane.functions.lineage import cut, reuse

DAMPING = 0.85
#: Orders of one product that are kept together.
PART_ROWS = 100_000


def _incidence(order_lines: DataFrame) -> DataFrame:
    """Distinct (order, product) rows of orders holding two or more products."""
    inc = order_lines.select("order_id", "product_id").distinct()
    sizes = inc.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return inc.join(sizes, "order_id")


def _neighbour_sums(x: DataFrame, by_product: DataFrame, by_order: DataFrame) -> DataFrame:
    """(product_id, around): sum of ``x`` over the products that share an order, once for each such order."""
    spread = x.select("product_id", "x", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    per_order = by_product.join(spread, ["product_id", "part"]).groupBy("order_id").agg(F.sum("x").alias("S"))
    return by_order.join(per_order, "order_id").groupBy("product_id").agg(F.sum("S").alias("S")) \
        .join(x, "product_id").select("product_id", (F.col("S") - F.col("orders") * F.col("x")).alias("around"))


def copurchase_rank(order_lines: DataFrame, tol: float = 1e-7) -> DataFrame:
    """PageRank of the co-purchase graph.

    With ``y = rank / W`` the fixed point solves ``W y - 0.85 (neighbour sums of y) = 0.15 / N``.
    Stops when ranking once more would change no rank by more than ``tol`` relatively; the
    distance to the fixed point is then below ``tol / 0.15``.  Each round's values are
    written out (cutting lineage) before the next one.
    """
    inc = cut(_incidence(order_lines))
    weights = cut(inc.groupBy("product_id").agg(
        F.sum(F.col("size") - 1).cast("double").alias("W"), F.count(F.lit(1)).alias("orders"))
        .withColumn("parts", F.ceil(F.col("orders") / PART_ROWS).cast("int")))
    n, total = weights.agg(F.count(F.lit(1)), F.sum("W")).first()
    if not n:
        return weights.select("product_id", F.col("W").alias("rank"))
    deal = int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_order = reuse(inc.select("order_id", "product_id").repartition(deal, "order_id").sortWithinPartitions("order_id"))
    # A product on very many orders is dealt over several parts.
    by_product = reuse(inc.join(weights.select("product_id", "parts"), "product_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("order_id"), F.col("parts")).cast("int").alias("part"))
        .repartition(deal, "product_id", "part").sortWithinPartitions("product_id", "part"))

    # Without teleporting, rank on an undirected graph is proportional to the
    # weighted degree, which makes it a close starting point.
    left = F.lit((1 - DAMPING) / n) - F.lit((1 - DAMPING) / total) * F.col("W")
    at = weights.withColumn("y", F.lit(1 / total)).withColumn("left", left).withColumn("step", F.col("left") / F.col("W"))
    size = F.sum(F.col("left") * F.col("left") / F.col("W"))
    worst = F.max(F.abs(F.col("left")) / F.abs(F.col("W") * F.col("y")))
    energy, gap = at.agg(size, worst).first()
    while gap >= tol:
        around = _neighbour_sums(at.select("product_id", "parts", "orders", F.col("step").alias("x")), by_product, by_order)
        at = cut(at.join(around, "product_id").withColumn(
            "pull", F.col("W") * F.col("step") - F.lit(DAMPING) * F.col("around")).drop("around"))
        far = energy / at.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        at = at.withColumn("y", F.col("y") + F.lit(far) * F.col("step")) \
            .withColumn("left", F.col("left") - F.lit(far) * F.col("pull")).drop("pull")
        before = energy
        energy, gap = at.agg(size, worst).first()
        at = at.withColumn("step", F.col("left") / F.col("W") + F.lit(energy / before) * F.col("step"))
    by_order.unpersist()
    by_product.unpersist()
    return at.select("product_id", (F.col("W") * F.col("y")).alias("rank"))


def basket_pairs(order_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    A pair can only be frequent if both products are (a-priori pruning), so
    only lines of frequent products are paired within their order.
    """
    inc = order_lines.select("order_id", "product_id").distinct()
    frequent = inc.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_orders).select("product_id")
    kept = inc.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")) \
        .where(F.col("orders") >= min_orders)


def shared_wallet_groups(shop_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    from marketlane.operators.orders import normal_address
    from marketlane.operators.reports import customer_key

    order_edges = shop_orders.select(
        F.concat(F.lit("c:"), customer_key(F.col("email"))).alias("a"),
        F.concat(F.lit("w:"), normal_address(F.col("address"))).alias("b"))
    account_edges = accounts.where(F.col("wallet").isNotNull()).select(
        F.concat(F.lit("c:"), customer_key(F.col("email"))).alias("a"),
        F.concat(F.lit("w:"), normal_address(F.col("wallet"))).alias("b"))
    labels = connected_components(order_edges.unionByName(account_edges).distinct())
    typed = labels.withColumn("is_customer", F.col("node").startswith("c:"))
    groups = typed.groupBy("label").agg(
        F.min(F.when(F.col("is_customer"), F.substring(F.col("node"), 3, 1 << 30))).alias("group_id"),
        F.count(F.when(F.col("is_customer"), 1)).alias("group_customers"),
        F.count(F.when(~F.col("is_customer"), 1)).alias("group_wallets"),
    ).where(F.col("group_customers") >= 2)
    return typed.where("is_customer").join(groups, "label").select(
        F.substring(F.col("node"), 3, 1 << 30).alias("customer"), "group_id", "group_customers", "group_wallets")
