"""Order requests: parsing, validation, pricing, escrow opening, history.

Request bodies are parsed once into VARIANT; kinds keep absent keys, JSON
null and wrong types apart.  Items are exploded with their position so that
the product lookup is one equi-join, and the first failing item per request
is a ``min_by`` over positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions import jsonkind as K
from marketlane.functions import jsontext as J
from marketlane.functions.ids import dense_index
from marketlane.functions.lineage import cut
from marketlane.functions.rules import first_failure, numbered
from marketlane.operators.reports import customer_key

# Optional 0x, then 40 hex digits, any case.
ADDRESS = r"^(0x)?[0-9a-fA-F]{40}\z"
# A price holds less than this: decimal(18,2).
PRICE_LIMIT = 10 ** 16
# Wei per currency unit: 0.00062 ether.
WEI_PER_UNIT = 620000000000000

# Tables that a new order adds rows to.
ORDER_TABLES = ("shop_orders", "order_lines", "escrow_contracts")

ITEM_TYPE = "array<struct<pos:int,id_kind:string,id:bigint,quantity_kind:string,quantity:bigint>>"


def normal_address(address: Column) -> Column:
    """Lower case with a 0x prefix."""
    low = F.lower(address)
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def amount_wei(price: Column) -> Column:
    return (price * F.lit(WEI_PER_UNIT)).cast("decimal(38,0)")


def _item(e: Column, i: Column) -> Column:
    """Typed view of one request item; each field's variant type is read once."""
    obj = K.is_object(e)
    literal = F.get(F.col("item_lits"), i)
    return F.struct(i.cast("int").alias("pos"), obj.alias("obj"),
                    K.typed(K.field(e, "$.id"), literal["id"]).alias("id"), K.typed(K.field(e, "$.quantity"), literal["quantity"]).alias("q"))


def _finish_item(t: Column) -> Column:
    def kind(f):
        return F.when(t["obj"], K.kind_of_type(f["type"], f["present"], f["literal"])).otherwise(F.lit("absent"))

    def nonneg(f):
        return F.when(t["obj"], (kind(f) == "integer") & ~f["text"].startswith("-"))

    return F.struct(
        t["pos"].alias("pos"), kind(t["id"]).alias("id_kind"), F.when(t["obj"], t["id"]["long"]).alias("id"),
        kind(t["q"]).alias("quantity_kind"), F.when(t["obj"], t["q"]["long"]).alias("quantity"),
        nonneg(t["id"]).alias("id_ok"), nonneg(t["q"]).alias("quantity_ok"),
    )


def _parsed(order_requests: DataFrame) -> DataFrame:
    K.enable_json_parsing(order_requests.sparkSession)
    rows = order_requests.dropDuplicates(["seq"])
    v = K.parse(F.col("body"))
    req = K.field(F.col("v"), "$.requests")
    addr = K.field(F.col("v"), "$.address")
    out = rows.withColumn("v", v).withColumn("json_ok", K.is_object(F.col("v"))) \
        .withColumn("lits", K.literals(F.col("body"), "requests string, address string")) \
        .withColumn("item_lits", F.transform(F.from_json("lits.requests", "array<string>"),
                                             lambda e: F.from_json(e, "id string, quantity string")))
    out = out.withColumn("requests_kind", F.when(F.col("json_ok"), K.kind(req, F.col("lits.requests")))) \
        .withColumn("address_kind", F.when(F.col("json_ok"), K.kind(addr, F.col("lits.address")))) \
        .withColumn("address", F.when(F.col("json_ok"), K.as_string(addr)))
    elems = F.try_variant_get(F.col("v"), "$.requests", "array<variant>")
    typed = F.when(F.col("requests_kind") == "array", F.transform(elems, _item))
    return out.withColumn("raw_items", F.transform(typed, _finish_item)).drop("lits", "item_lits")


def order_request_parse(order_requests: DataFrame) -> DataFrame:
    """Typed fields of every distinct request."""
    p = _parsed(order_requests)
    items = F.transform("raw_items", lambda s: F.struct(
        s["pos"].alias("pos"), s["id_kind"].alias("id_kind"), s["id"].alias("id"),
        s["quantity_kind"].alias("quantity_kind"), s["quantity"].alias("quantity")))
    return p.select("seq", "ts", "email", "json_ok", "requests_kind", items.cast(ITEM_TYPE).alias("items"),
                    "address_kind", "address")


@dataclass
class Placement:
    verdicts: DataFrame     # seq, accepted, message, order_id, price, created_at, email
    order_lines: DataFrame  # seq, pos, product_id, quantity, unit_price, line_total
    new_orders: DataFrame   # shop_orders rows
    new_lines: DataFrame    # order_lines rows
    new_escrow: DataFrame   # escrow_contracts rows


def next_order_id(*tables: DataFrame) -> Column:
    """A number above every order id in the tables, orders that are missing included."""
    return F.greatest(*[t.agg(F.coalesce(F.max("order_id"), F.lit(-1))).scalar() for t in tables], F.lit(-1)) + 1


def place_orders(order_requests: DataFrame, products: DataFrame, shop_orders: DataFrame,
                 first_order_id: Column | None = None) -> Placement:
    """Judge order requests and price the accepted ones.

    An item whose quantity or total does not fit the order tables has an invalid
    quantity.  A request whose items fit but whose sum does not is rejected too.
    """
    # Bodies are parsed and requests judged once, not for each table made of them.
    p = cut(_parsed(order_requests).drop("v", "body"))
    items = p.select("seq", F.posexplode_outer("raw_items").alias("_p", "it")).where(F.col("it").isNotNull()) \
        .select("seq", "it.*")
    prices = products.select(F.col("product_id").alias("id"), F.col("price").alias("unit_price"))
    items = items.join(prices, "id", "left") \
        .withColumn("line_total", (F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)"))
    i = F.col("pos")
    _, item_msg = first_failure([
        (F.col("id_kind") == "absent", "R2", numbered("Product id is missing for request number {i}.", i)),
        (F.col("quantity_kind") == "absent", "R3", numbered("Product quantity is missing for request number {i}.", i)),
        (~F.col("id_ok"), "R4", numbered("Invalid product id for request number {i}.", i)),
        (~F.col("quantity_ok"), "R5", numbered("Invalid product quantity for request number {i}.", i)),
        (F.col("unit_price").isNull(), "R6", numbered("Invalid product for request number {i}.", i)),
        (F.col("quantity").isNull() | (F.col("line_total") >= PRICE_LIMIT), "SIZE",
         numbered("Invalid product quantity for request number {i}.", i)),
    ])
    items = items.withColumn("item_msg", item_msg)
    per_request = items.groupBy("seq").agg(
        F.min_by(F.when(F.col("item_msg").isNotNull(), F.struct("pos", "item_msg")),
                 F.when(F.col("item_msg").isNotNull(), F.col("pos"))).alias("bad"),
        # Items of one request are bounded by its body, so a per-request list is small.
        (F.count(F.lit(1)) > F.size(F.array_distinct(F.collect_list("id")))).alias("repeats"),
        F.sum(F.when(F.col("item_msg").isNull(), F.col("line_total"))).alias("total"),
    )
    j = p.join(per_request, "seq", "left")
    _, message = first_failure([
        (~F.col("json_ok") | (F.col("requests_kind") != "array"), "R1", F.lit("Field requests is missing.")),
        (F.col("bad").isNotNull(), "ITEM", F.col("bad.item_msg")),
        ((F.col("address_kind") == "absent") | (F.col("address") == ""), "R7", F.lit("Field address is missing.")),
        (~F.coalesce(F.col("address").rlike(ADDRESS), F.lit(False)), "R8", F.lit("Invalid address.")),
        (F.coalesce(F.col("repeats"), F.lit(False)), "DUP", F.lit("Duplicate product.")),
        (F.col("total") >= PRICE_LIMIT, "TOTAL", F.lit("Order total is too large.")),
    ])
    j = cut(j.withColumn("message", message).withColumn("accepted", F.col("message").isNull())
            .select("seq", "ts", "email", "address", "total", "message", "accepted"))
    start = first_order_id if first_order_id is not None else next_order_id(shop_orders)
    accepted = dense_index(j.where("accepted"), ["seq"], "order_id", start=start)
    rejected = j.where(~F.col("accepted")).withColumn("order_id", F.lit(None).cast("long"))
    verdicts = accepted.unionByName(rejected).select(
        "seq", "accepted", "message", "order_id",
        F.when(F.col("accepted"), F.coalesce(F.col("total"), F.lit(0)).try_cast("decimal(18,2)")).alias("price"),
        F.col("ts").alias("created_at"), "email",
    )
    acc_keys = accepted.select("seq", "order_id", "address", "ts", "email")
    lines = items.join(acc_keys.select("seq", "order_id"), "seq").select(
        "seq", "order_id", "pos", F.col("id").alias("product_id"), "quantity", "unit_price",
        "line_total")
    new_orders = verdicts.where("accepted").join(acc_keys.select("seq", "address"), "seq").select(
        "order_id", "created_at", "price", F.lit("CREATED").alias("status"), "email", "address")
    new_lines = lines.select("order_id", "product_id", F.col("unit_price").alias("price"), "quantity")
    new_escrow = new_orders.select(
        "order_id", F.lit(0).alias("stage"), normal_address(F.col("address")).alias("customer_address"),
        F.lit(None).cast("string").alias("courier_address"), F.col("created_at").alias("deployed_at"))
    return Placement(verdicts, lines.drop("order_id"), new_orders, new_lines, new_escrow)


def orders_with_lines(shop_orders: DataFrame, order_lines: DataFrame, escrow_contracts: DataFrame) -> DataFrame:
    """Every order with its lines, by product, and its escrow state."""
    lines = order_lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "price", "quantity"))).alias("lines"))
    none = F.array().cast("array<struct<product_id:bigint,price:decimal(18,2),quantity:bigint>>")
    escrow = escrow_contracts.select("order_id", "stage", "customer_address", "courier_address")
    return shop_orders.join(lines, "order_id", "left").join(escrow, "order_id", "left").select(
        "order_id", "created_at", "price", "status", "email", "address", F.coalesce("lines", none).alias("lines"),
        "stage", "customer_address", "courier_address")


def escrow_opening(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.select(
        "order_id", F.lit(0).cast("int").alias("stage"),
        normal_address(F.col("address")).alias("customer_address"),
        F.lit(None).cast("string").alias("courier_address"), amount_wei(F.col("price")).alias("amount_wei"))


def open_orders(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.where(F.col("status") == "CREATED").select("order_id", "email")


def order_status(shop_orders: DataFrame, order_lines: DataFrame, catalog: DataFrame,
                 email: str | None = None) -> DataFrame:
    """Order history with nested products; ``catalog`` is product_catalog's output."""
    orders = shop_orders
    if email is not None:
        orders = orders.where(F.lower(F.col("email")) == email.lower())
    lines = order_lines.join(orders.select("order_id"), "order_id", "left_semi") if email is not None else order_lines
    nested = lines.select("order_id", "product_id", F.col("price").alias("line_price"), "quantity") \
        .join(catalog.select("product_id", "name", "categories"), "product_id") \
        .groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(
            "product_id", "name", "categories", F.col("line_price").alias("price"), "quantity"))).alias("products"))
    empty = F.array().cast(
        "array<struct<product_id:bigint,name:string,categories:array<string>,price:decimal(18,2),quantity:bigint>>")
    return orders.join(nested, "order_id", "left").select(
        "order_id", "email", "created_at", "status", "price",
        F.coalesce(F.col("products"), empty).alias("products"))


def order_status_json(history: DataFrame) -> DataFrame:
    """One status document element per order, keyed by customer email.

    The element is what the status endpoint lists under ``orders`` for the
    customer: products with categories, price and quantity, then the order's
    price, status and timestamp, prices and timestamps as text.
    """
    def product(s):
        return J.json_object(
            ("categories", J.json_array(F.transform(s["categories"], J.json_string))),
            ("name", J.json_string(s["name"])),
            ("price", J.json_string(s["price"].cast("string"))),
            ("quantity", J.json_integer(s["quantity"])),
        )
    doc = J.json_object(
        ("products", J.json_array(F.transform("products", product))),
        ("price", J.json_string(F.col("price").cast("string"))),
        ("status", J.json_string(F.col("status"))),
        ("timestamp", J.json_string(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"))),
    )
    return history.select("email", "order_id", doc.alias("json"))


def order_history_documents(history: DataFrame) -> DataFrame:
    """One indented JSON document per customer with all their orders.

    ``history`` is :func:`order_status`'s output.  Orders are rendered where they are;
    only their text is brought together.
    """
    def product(s):
        return J.indented_object(4, categories=J.indented_array(5, F.transform(s["categories"], J.json_string)),
                                 name=J.json_string(s["name"]), price=J.json_price(s["price"]),
                                 quantity=J.json_integer(s["quantity"]))

    order = J.indented_object(
        2, price=J.json_price(F.col("price")), products=J.indented_array(3, F.transform("products", product)),
        status=J.json_string(F.col("status")),
        timestamp=J.json_string(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")))
    per = history.select(customer_key(F.col("email")).alias("customer"), "order_id", order.alias("text")) \
        .groupBy("customer").agg(F.array_sort(F.collect_list(F.struct("order_id", "text"))).alias("all"))
    return per.select("customer", F.size("all").cast("long").alias("orders"),
                      J.indented_object(0, orders=J.indented_array(1, F.col("all.text"))).alias("json"))


def order_total_audit(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    per = order_lines.groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("line_total"))
    j = shop_orders.select("order_id", "price").join(per, "order_id", "left") \
        .withColumn("line_total", F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(38,2)"))
    return j.where(F.col("price") != F.col("line_total")).select(
        "order_id", "price", "line_total", (F.col("price") - F.col("line_total")).cast("decimal(38,2)").alias("difference"))


def price_drift(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    cur = products.select("product_id", F.col("price").alias("current_price"))
    j = order_lines.select("order_id", "product_id", F.col("price").alias("order_price")).join(cur, "product_id")
    return j.where(F.col("order_price") != F.col("current_price")).select(
        "order_id", "product_id", "order_price", "current_price",
        ((F.col("order_price") - F.col("current_price")).cast("double") / F.col("current_price").cast("double")).alias("change"))


def stale_unpaid_orders(shop_orders: DataFrame, escrow_contracts: DataFrame, as_of: Column | None = None,
                        days: int = 7) -> DataFrame:
    """CREATED orders still at stage 0 (or without escrow) ``days`` after creation."""
    as_of = as_of if as_of is not None else shop_orders.agg(F.max("created_at")).scalar()
    j = shop_orders.where(F.col("status") == "CREATED").join(
        escrow_contracts.select("order_id", "stage"), "order_id", "left")
    age_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), as_of)
    j = j.where((F.col("stage").isNull() | (F.col("stage") == 0))
                & (F.col("created_at") <= as_of - F.expr(f"INTERVAL {int(days)} DAYS")))
    return j.select("order_id", "email", "created_at", "price", "stage",
                    F.floor(age_us / F.lit(86400 * 10 ** 6)).cast("long").alias("age_days"))
