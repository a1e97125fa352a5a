"""The shop's end-to-end scenario: catalog, search, orders, lifecycle, reports, accounts.

All inputs are made up for the test: product and category names, prices,
addresses, credentials and e-mails.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlane.operators import accounts as A
from marketlane.operators import catalog as C
from marketlane.operators import lifecycle as L
from marketlane.operators import orders as O
from marketlane.operators import reports as R
from marketlane.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
CUSTOMER = "0x" + "c1" * 20
STRANGER = "0x" + "5a" * 20
COURIER = "0x" + "0d" * 20
OWNER = "0x" + "0e" * 20


def empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def upload(upload_id, minutes, lines):
    return [(upload_id, i, raw, T0 + dt.timedelta(minutes=minutes)) for i, raw in enumerate(lines)]


GOODS = [
    "garden|tools,Copper trowel,12.50",
    "garden,Seed tray,3.20",
    "kitchen,Tea kettle,45.00",
    "kitchen|gifts,Honey jar,8.75",
    "gifts,Paper lantern,6.00",
]


@pytest.fixture(scope="module")
def shop(spark):
    rows = (upload("spring", 0, GOODS[:1] + ["garden,Rake"]) + upload("summer", 1, ["gifts,Candle,free"])
            + upload("autumn", 2, GOODS) + upload("winter", 3, ["tools,Ice scraper,4.10", GOODS[2]]))
    return C.judge_uploads(spark.createDataFrame(rows, SCHEMAS["catalog_lines"]), empty(spark, "products"),
                           empty(spark, "categories"), empty(spark, "product_categories"))


def test_uploads_are_taken_whole_or_not_at_all(shop):
    got = {r.upload_id: (r.accepted, r.message, r.products_added) for r in shop.uploads.collect()}
    assert got == {
        "spring": (False, "Incorrect number of values on line 1.", 0),
        "summer": (False, "Incorrect price on line 0.", 0),
        "autumn": (True, None, 5),
        "winter": (False, "Product Tea kettle already exists.", 0),
    }
    assert [t.count() for t in (shop.products, shop.categories, shop.product_categories)] == [5, 4, 7]


@pytest.fixture(scope="module")
def placed(spark, shop):
    ids = {r.name: r.product_id for r in shop.products.collect()}

    def body(address=CUSTOMER, **items):
        wanted = [{"id": ids[k.replace("_", " ")], "quantity": q} for k, q in items.items()]
        return json.dumps({"requests": wanted, "address": address})

    bodies = [
        body(Copper_trowel=2, Seed_tray=5),
        body(Tea_kettle=1, Honey_jar=4),
        body(Paper_lantern=3),
        "{}",
        body(Paper_lantern=-2),
        body(Paper_lantern="three"),
        body(address="elm street 5", Honey_jar=1),
    ]
    rows = [(10 * i, T0 + dt.timedelta(hours=i), "mia@shop.test", b) for i, b in enumerate(bodies)]
    return O.place_orders(spark.createDataFrame(rows, SCHEMAS["order_requests"]), shop.products,
                          empty(spark, "shop_orders"))


def test_order_prices_and_refusals(placed):
    got = {r.seq: (r.price if r.accepted else r.message) for r in placed.verdicts.collect()}
    assert got == {
        0: Decimal("41.00"), 10: Decimal("80.00"), 20: Decimal("18.00"), 30: "Field requests is missing.",
        40: "Invalid product quantity for request number 0.", 50: "Invalid product quantity for request number 0.",
        60: "Invalid address."}
    wei = sorted(r.amount_wei for r in O.escrow_opening(placed.new_orders).collect())
    assert wei == [Decimal(x) * 10 ** 12 for x in (11160, 25420, 49600)]


def test_one_order_from_payment_to_delivery(spark, placed):
    order = {r.price: r.order_id for r in placed.new_orders.collect()}[Decimal("41.00")]
    steps = [
        ("pickup", None, "Transfer not complete.", 0),
        ("pay", CUSTOMER, None, 1),
        ("pay", CUSTOMER, "Transfer already complete.", 1),
        ("pickup", None, None, 2),
        ("deliver", STRANGER, "Invalid customer account.", 2),
        ("deliver", CUSTOMER, None, 3),
    ]
    log = []
    for seq, (action, signer, _, _) in enumerate(steps):
        signed = action != "pickup"
        text = json.dumps({"id": order} if signed else {"id": order, "address": COURIER})
        log.append((seq, T0 + dt.timedelta(days=2, minutes=seq), action, text, signed, signed, signer,
                    Decimal(10) ** 21 if signed else None, Decimal(10) ** 14 if signed else None))
    replay = L.replay_orders(spark.createDataFrame(log, SCHEMAS["order_commands"]), placed.new_orders, placed.new_escrow)
    assert [(r.message, r.stage_after) for r in replay.verdicts.orderBy("seq").collect()] == [x[2:] for x in steps]
    merged = L.order_status_merge(placed.new_orders, replay.state)
    others = {r.order_id for r in placed.new_orders.collect()} - {order}
    assert {r.order_id for r in O.open_orders(merged).collect()} == others and len(others) == 2
    accounts = spark.createDataFrame([(1, "owner@shop.test", "cred", "Own", "Er", OWNER, 1)], SCHEMAS["accounts"])
    moved = {r.kind: (r.payer, r.payee, r.wei / 10 ** 12) for r in L.escrow_settlement(replay, accounts).collect()}
    assert moved == {"payment": (CUSTOMER, "escrow", 25420), "owner_share": ("escrow", OWNER, 20336),
                     "courier_share": ("escrow", COURIER, 5084)}


@pytest.mark.parametrize("kettle_order,kitchen_goods,ranking", [
    ("CREATED", {"Tea kettle": (0, 1), "Honey jar": (0, 4)}, ["garden", "gifts", "tools", "kitchen"]),
    ("COMPLETE", {"Tea kettle": (1, 0), "Honey jar": (4, 0)}, ["garden", "gifts", "kitchen", "tools"]),
])
def test_reports(spark, shop, placed, kettle_order, kitchen_goods, ranking):
    orders = placed.new_orders.withColumn(
        "status", F.when(F.col("price") == 80, kettle_order).otherwise("COMPLETE")).select(*SCHEMAS["shop_orders"].names)
    got = {r.name: (r.sold, r.waiting) for r in
           R.product_statistics(orders, placed.new_lines, shop.products).collect()}
    assert got == {"Copper trowel": (2, 0), "Seed tray": (5, 0), "Paper lantern": (3, 0), **kitchen_goods}
    ranked = R.category_statistics(orders, placed.new_lines, shop.categories, shop.product_categories)
    assert [r.name for r in ranked.orderBy("rank").collect()] == ranking
    assert json.loads(R.category_ranking_json(ranked).collect()[0].json) == {"statistics": ranking}


def test_account_rules(spark):
    owner = (1, "owner@shop.test", "c-owner", "Own", "Er", OWNER, 1)
    accounts = spark.createDataFrame([owner], SCHEMAS["accounts"])
    base = dict(forename="Ann", surname="Lee", email="ann@shop.test", password="Secret123", credential="c-ann")
    cases = []
    for i, f in enumerate(("forename", "surname", "email", "password")):
        cases.append(({**base, f: None}, f"Field {f} is missing."))
        cases.append(({**base, f: ""}, f"Field {f} is missing."))
    for bad in ("ann", "ann@", "ann@shop", "ann@shop.t"):
        cases.append(({**base, "email": bad}, "Invalid email."))
    for bad in ("S", "Sec1"):
        cases.append(({**base, "password": bad}, "Invalid password."))
    cases.append(({**base, "email": "OWNER@shop.test"}, "Email already exists."))
    cases.append(({**base, "forename": " "}, None))
    rows = [(i, T0, "register_customer", c["forename"], c["surname"], c["email"], c["password"], c["credential"])
            for i, (c, _) in enumerate(cases)]
    reqs = spark.createDataFrame(rows, SCHEMAS["auth_requests"])
    verdicts, added = A.account_registration(reqs, accounts)
    got = {r.seq: r.message for r in verdicts.collect()}
    assert [got[i] for i in range(len(cases))] == [m for _, m in cases]
    assert added.count() == 1 and added.collect()[0].user_id == 2
    log = [(1, T0, "login", None, None, "ann@shop.test", "Secret123", "c-ann"),
           (2, T0, "register_customer", "Ann", "Lee", "ann@shop.test", "Secret123", "c-ann"),
           (3, T0, "delete", None, None, "ann@shop.test", None, None),
           (4, T0, "delete", None, None, "ann@shop.test", None, None)]
    log_df = spark.createDataFrame(log, SCHEMAS["auth_requests"])
    logins = A.login_audit(log_df, accounts).collect()
    assert [r.message for r in logins] == ["Invalid credentials."]
    merged_accounts = A.account_merge(log_df.where(F.col("seq") <= 2), accounts)
    after_signup = accounts.unionByName(merged_accounts.where(F.col("origin") == "registered").select(
        F.lit(2).cast("long").alias("user_id"), "email", "credential", "forename", "surname",
        F.lit(None).cast("string").alias("wallet"), "role_id"))
    deleted, _ = A.account_deletion(log_df, after_signup)
    assert [(r.seq, r.message) for r in deleted.orderBy("seq").collect()] == [(3, None), (4, "Unknown user.")]
    assert [r.email for r in A.account_merge(log_df, accounts).collect()] == ["owner@shop.test"]
