"""Cohorts, recommendations, wallet balances, order documents and the exported catalog against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketlane.operators.catalog import catalog_export, judge_uploads
from marketlane.plans import jobs
from marketlane.sources.schemas import SCHEMAS
from marketlane.sources.tables import read_table

from helpers import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def customer(email):
    return email.strip().lower()


def test_retention(spark, root):
    months, spent = defaultdict(set), Counter()
    for r in read_table(spark, root, "shop_orders").collect():
        month = r.created_at.date().replace(day=1)
        months[customer(r.email)].add(month)
        spent[customer(r.email), month] += r.price
    last = max(max(m) for m in months.values())
    expected = {}
    for cohort in {min(m) for m in months.values()}:
        members = [c for c, m in months.items() if min(m) == cohort]
        for later in range((last.year - cohort.year) * 12 + last.month - cohort.month + 1):
            place = cohort.month - 1 + later
            month = dt.date(cohort.year + place // 12, place % 12 + 1, 1)
            expected[cohort, later] = (len(members), sum(month in months[c] for c in members),
                                       sum((spent[c, month] for c in members), Decimal(0)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.customer_retention(spark, root).collect()} == expected


def test_wallet_statement(spark, root):
    rows = jobs.wallet_statement(spark, root).orderBy("wallet", "day").collect()
    when = {r.seq: r.ts.date() for r in read_table(spark, root, "order_commands").collect()}
    moved = defaultdict(lambda: [0, 0])
    for r in jobs.escrow_settlement(spark, root).collect():
        moved[r.payee or "unknown", when[r.seq]][0] += r.wei
        moved[r.payer or "unknown", when[r.seq]][1] += r.wei
    assert {(r.wallet, r.day): [r.received, r.paid] for r in rows} == moved
    balance = Counter()
    for r in rows:
        assert r.opening == balance[r.wallet] and r.closing == r.opening + r.received - r.paid
        balance[r.wallet] = r.closing
    held = jobs.escrow_reconciliation(spark, root).agg(F.sum("held")).first()[0]
    assert balance["escrow"] == (held or 0)


def test_order_documents(spark, root):
    documents = jobs.order_history_documents(spark, root).collect()
    expected = defaultdict(list)
    for r in jobs.order_status(spark, root).orderBy("order_id").collect():
        expected[customer(r.email)].append({
            "price": float(r.price), "status": r.status, "timestamp": r.created_at.strftime("%Y-%m-%d %H:%M:%S"),
            "products": [{"categories": p.categories, "name": p.name, "price": float(p.price), "quantity": p.quantity}
                         for p in r.products]})
    assert {r.customer: r.orders for r in documents} == {c: len(o) for c, o in expected.items()}
    for r in documents:
        assert r.json == json.dumps({"orders": expected[r.customer]}, indent=4, sort_keys=True)


def test_exported_catalog_can_be_imported(spark, root, tmp_path):
    exported = jobs.catalog_export(spark, root, str(tmp_path))
    good = exported.where("problem is null")
    lines = spark.read.text(f"{tmp_path}/v=*/lines")
    assert sorted(r[0] for r in lines.collect()) == sorted(r.record for r in good.collect())
    upload = good.select(F.lit("all").alias("upload_id"), F.col("product_id").alias("line_no"), F.col("record").alias("raw"),
                         F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("received_at"))
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("products", "categories", "product_categories")]
    shop = judge_uploads(upload, *empty)
    assert [r.accepted for r in shop.uploads.collect()] == [True]
    kept = read_table(spark, root, "products").join(good, "product_id", "left_semi")
    assert sorted(map(tuple, shop.products.select("name", "price").collect())) == sorted(
        map(tuple, kept.select("name", "price").collect()))


def test_export_problems(spark):
    rows = [(1, "Lamp", "1.00", ["a"]), (2, "lamp", "2.00", ["a"]), (3, "", "1.00", ["a"]), (4, "x", "1.00", []),
            (5, "x", "1.00", ["a|b"]), (6, "x\ny", "1.00", ["a"]), (7, "x", "0.00", ["a"]), (8, 'a "b", c', "3.50", ["a,b", "c"]),
            (9, "x", "1.00", ["a", "b\r"]), (10, "X", "1.00", [""]), (11, "X", "1.00", ["z"])]
    df = spark.createDataFrame(rows, "product_id long, name string, price string, categories array<string>") \
        .withColumn("price", F.col("price").cast("decimal(18,2)"))
    assert {r.product_id: r.problem or r.record for r in catalog_export(df).collect()} == {
        1: "a,Lamp,1.00", 2: "repeated name", 3: "name", 4: "category", 5: "category", 6: "line break", 7: "price",
        8: '"a,b|c","a ""b"", c",3.50', 9: "line break", 10: "category", 11: "z,X,1.00"}


def test_recommendations(spark, root):
    names = {r.product_id for r in read_table(spark, root, "products").collect()}
    orders = {r.order_id: (customer(r.email), r.created_at.date()) for r in read_table(spark, root, "shop_orders").collect()}
    before, after = defaultdict(set), defaultdict(set)
    for r in read_table(spark, root, "order_lines").collect():
        if r.quantity > 0 and r.order_id in orders:
            who, day = orders[r.order_id]
            (before if day < dt.date(2025, 12, 1) else after)[who].add(r.product_id)
    shown = defaultdict(list)
    for r in jobs.product_recommendations(spark, root).orderBy("customer", "rank").collect():
        shown[r.customer].append(r)
    assert set(shown) == set(before)
    buyers = Counter(p for bought in before.values() for p in bought)
    popular = sorted(names, key=lambda p: (-buyers[p], p))
    hits = Counter()
    for who, rows in shown.items():
        products = {r.product_id for r in rows}
        assert [r.rank for r in rows] == list(range(1, 6)) and len(products) == 5
        assert products <= names - before[who]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits["learned"] += bool(products & after[who])
        hits["popular"] += bool(set([p for p in popular if p not in before[who]][:5]) & after[who])
    assert hits["learned"] >= 0.95 * hits["popular"]
