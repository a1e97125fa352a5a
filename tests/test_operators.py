"""Operator checks against brute-force versions, laws and held-out quality."""

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlane.operators import graph, learning, reports
from marketlane.plans import jobs
from marketlane.sources.tables import read_table

from helpers import assert_same, data_root
import models

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return data_root(request.param)


def test_catalog_line_parse_matches_csv_model(spark, root):
    lines = models.read(root, "catalog_lines").drop_duplicates(["upload_id", "line_no"])
    rows = []
    for u, n, raw in zip(lines["upload_id"], lines["line_no"], lines["raw"]):
        f = models.csv_fields(raw)
        rows.append((u, n, len(f), f[0].split("|") if f else None, f[1] if len(f) > 1 else None,
                     f[2] if len(f) > 2 else None))
    expected = pd.DataFrame(rows, columns=["upload_id", "line_no", "field_count", "categories", "name", "price"])
    got = jobs.catalog_line_parse(spark, root)
    assert_same(got, expected, list(expected.columns))
    # Law: joining the tokens with '|' gives back the first field.
    first = {(u, n): models.csv_fields(raw)[0] for u, n, raw in zip(lines["upload_id"], lines["line_no"], lines["raw"])
             if raw != ""}
    for r in got.where(F.col("field_count") > 0).select("upload_id", "line_no", F.array_join("categories", "|")).collect():
        assert r[2] == first[(r[0], r[1])]


def test_catalog_line_check_matches_per_line_model(spark, root):
    lines = models.read(root, "catalog_lines").drop_duplicates(["upload_id", "line_no"])
    names = set(models.read(root, "products")["name"].str.lower())
    rows = []
    for u, g in lines.groupby("upload_id"):
        earlier = set()
        for n, raw in zip(g.sort_values("line_no")["line_no"], g.sort_values("line_no")["raw"]):
            f = models.csv_fields(raw)
            fail = models.line_failure(f, names | earlier, n)
            rows.append((u, n, fail[0] if fail else None, fail[1] if fail else None))
            if len(f) > 1:
                earlier.add(f[1].lower())
    expected = pd.DataFrame(rows, columns=["upload_id", "line_no", "rule", "message"])
    assert_same(jobs.catalog_line_check(spark, root), expected, ["upload_id", "line_no", "rule", "message"])


def _kind(v):
    if v is models._BAD:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, models._Int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _as_long(v):
    return v.value if isinstance(v, models._Int) and -2 ** 63 <= v.value < 2 ** 63 else None


def test_order_request_parse_matches_json_model(spark, root):
    reqs = models.read(root, "order_requests").drop_duplicates("seq")
    rows = []
    for seq, body in zip(reqs["seq"], reqs["body"]):
        doc = models.load_json(body)
        ok = isinstance(doc, dict)
        req = doc.get("requests", models._BAD) if ok else None
        items = None
        if ok and isinstance(req, list):
            items = []
            for i, e in enumerate(req):
                idv = e.get("id", models._BAD) if isinstance(e, dict) else models._BAD
                qv = e.get("quantity", models._BAD) if isinstance(e, dict) else models._BAD
                items.append((i, _kind(idv), _as_long(idv), _kind(qv), _as_long(qv)))
        addr = doc.get("address", models._BAD) if ok else None
        rows.append((seq, ok, _kind(req) if ok else None, items, _kind(addr) if ok else None,
                     addr if ok and isinstance(addr, str) else None))
    expected = pd.DataFrame(rows, columns=["seq", "json_ok", "requests_kind", "items", "address_kind", "address"])
    got = jobs.order_request_parse(spark, root).select(
        "seq", "json_ok", "requests_kind",
        F.transform("items", lambda s: F.array(s.pos.cast("string"), s.id_kind, s.id.cast("string"),
                                               s.quantity_kind, s.quantity.cast("string"))).alias("items"),
        "address_kind", "address")
    expected["items"] = expected["items"].map(
        lambda xs: None if xs is None else [[str(a), b, None if c is None else str(c), d,
                                             None if e is None else str(e)] for a, b, c, d, e in xs])
    assert_same(got, expected, list(expected.columns))


def _ascii_json(obj):
    return json.dumps(obj, ensure_ascii=True).replace("\\n", "\\u000a").replace("\\t", "\\u0009") \
        .replace("\\r", "\\u000d").replace("\\b", "\\u0008").replace("\\f", "\\u000c")


def test_report_json_documents(spark, root):
    stats = jobs.product_statistics(spark, root).toPandas()
    expected = stats.assign(json=[_ascii_json({"name": n, "sold": int(s), "waiting": int(w)})
                                  for n, s, w in zip(stats["name"], stats["sold"], stats["waiting"])])
    assert_same(jobs.product_statistics_json(spark, root), expected, ["name", "json"])
    ranking = jobs.category_statistics(spark, root).orderBy("rank").toPandas()
    doc = jobs.category_ranking_json(spark, root).collect()
    assert len(doc) == 1
    assert doc[0].json == _ascii_json({"statistics": list(ranking["name"])})
    assert json.loads(doc[0].json)["statistics"] == list(ranking["name"])


def test_snapshot_checks_match_single_command_model(spark, root):
    expected, _ = models.replay_model(root, apply=False)
    for action, job, cols in (("pay", jobs.payment_check, ["seq", "order_id", "accepted", "message"]),
                              ("pickup", jobs.pickup_check, ["seq", "order_id", "accepted", "message", "courier"]),
                              ("deliver", jobs.delivery_check, ["seq", "order_id", "accepted", "message"])):
        assert_same(job(spark, root), expected[expected["action"] == action], cols)


def test_settlement_laws_and_model(spark, root):
    verdicts, final = models.replay_model(root)
    orders = models.read(root, "shop_orders").set_index("order_id")
    s = jobs.escrow_settlement(spark, root).toPandas()
    acc = verdicts[verdicts["accepted"]]
    assert set(s[s["kind"] == "payment"]["seq"]) == set(acc[acc["action"] == "pay"]["seq"])
    assert set(s[s["kind"] == "owner_share"]["seq"]) == set(acc[acc["action"] == "deliver"]["seq"])
    for seq, g in s[s["kind"] != "payment"].groupby("seq"):
        oid = g["order_id"].iloc[0]
        amount = Decimal(orders.loc[oid, "price"]) * models.WEI_PER_UNIT
        assert sum(g["wei"]) == amount
        assert g[g["kind"] == "owner_share"]["wei"].iloc[0] == (amount * 80) // 100
    rec = jobs.escrow_reconciliation(spark, root).toPandas()
    assert (rec["held"] == rec["paid_in"] - rec["paid_out"]).all()
    summary = jobs.command_rejection_summary(spark, root).toPandas()
    assert summary["commands"].sum() == len(verdicts)


def test_derived_lifecycle_views(spark, root):
    verdicts, final = models.replay_model(root)
    cmds = models.read(root, "order_commands").drop_duplicates("seq").set_index("seq")
    short = verdicts[verdicts["message"] == "Insufficient funds"]
    got = jobs.payment_shortfalls(spark, root).toPandas()
    assert set(got["seq"]) == set(short["seq"]) and (got["shortfall_wei"] > 0).all()
    dt_ = jobs.delivery_times(spark, root).toPandas()
    delivered = verdicts[verdicts["accepted"] & (verdicts["action"] == "deliver")]
    assert set(dt_["order_id"]) == set(delivered["order_id"])
    ts = dict(zip(delivered["order_id"], delivered["seq"].map(cmds["ts"])))
    assert all(dt_.set_index("order_id")["delivered_at"][o] == t for o, t in ts.items())
    merged = jobs.order_status_merge(spark, root).toPandas().set_index("order_id")
    for oid, st in final.items():
        if oid in merged.index and st["status"] is not None:
            assert merged.loc[oid, "status"] == st["status"]
    earn = jobs.courier_earnings(spark, root).toPandas()
    held = pd.Series([st["courier"].lower() for st in final.values() if st["stage"] == 2 and st["courier"]])
    assert earn["in_delivery"].sum() == len(held)


def test_sketches_within_bounds(spark, root):
    lines = models.read(root, "order_lines")
    orders = models.read(root, "shop_orders")
    j = lines.merge(orders[["order_id", "email"]], on="order_id")
    exact = j.assign(b=j["email"].str.strip().str.lower()).groupby("product_id")["b"].nunique()
    got = jobs.approx_distinct_buyers(spark, root).toPandas().set_index("product_id")
    assert set(got.index) == set(exact.index)
    assert ((got["buyers_estimate"] - exact[got.index]).abs() <= 0.05 * exact[got.index] + 2).all()
    q = jobs.approx_order_value_quantiles(spark, root).toPandas()
    for r in q.itertuples():
        prices = np.sort(orders[orders["status"] == r.status]["price"].astype(float).to_numpy())
        n = len(prices)
        assert r.orders == n
        for qv, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(qv * n))
            ranks = np.nonzero(np.isclose(prices, float(val)))[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)
    reqs = models.read(root, "order_requests").drop_duplicates("seq")
    daily = reqs.assign(day=reqs["ts"].dt.date, e=reqs["email"].str.lower()).groupby("day")["e"].nunique()
    got = jobs.approx_daily_active_customers(spark, root).toPandas().set_index("day")
    assert ((got["customers_estimate"] - daily[got.index]).abs() <= 0.03 * daily[got.index]).all()


def test_sample_is_reproducible_and_sized(spark, root):
    a = {r.order_id for r in jobs.sampled_order_audit(spark, root, seed=7).collect()}
    b = {r.order_id for r in jobs.sampled_order_audit(spark, root, seed=7).collect()}
    c = {r.order_id for r in jobs.sampled_order_audit(spark, root, seed=8).collect()}
    assert a == b and a != c
    orders = models.read(root, "shop_orders")
    for status, g in orders.groupby("status"):
        n = len(g)
        k = len(a & set(g["order_id"]))
        assert 0.01 * n - 4 * np.sqrt(0.01 * n) <= k <= 0.01 * n + 4 * np.sqrt(0.01 * n) + 1


def test_heavy_hitters_exact_threshold(spark, root):
    lines = models.read(root, "order_lines")
    units = lines.groupby("product_id")["quantity"].sum()
    total = units.sum()
    got = jobs.heavy_hitter_products(spark, root).toPandas().set_index("product_id")
    assert set(got.index) == set(units[units >= 0.001 * total].index)


def test_copurchase_rank_matches_power_iteration(spark):
    root = data_root("sf0.01")
    inc = models.read(root, "order_lines")[["order_id", "product_id"]].drop_duplicates()
    pairs = inc.merge(inc, on="order_id")
    pairs = pairs[pairs["product_id_x"] != pairs["product_id_y"]]
    w = pairs.groupby(["product_id_x", "product_id_y"]).size()
    nodes = sorted(set(w.index.get_level_values(0)))
    idx = {p: i for i, p in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (p, q), v in w.items():
        m[idx[p], idx[q]] = v
    wsum = m.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        r = 0.15 / len(nodes) + 0.85 * m @ (r / wsum)
    got = jobs.copurchase_rank(spark, root).toPandas().set_index("product_id")["rank"]
    assert set(got.index) == set(nodes)
    exp = pd.Series(r, index=nodes)
    assert (abs(got[nodes] - exp) <= 1e-4 * exp).all()
    assert abs(got.sum() - 1) < 1e-6


def test_copurchase_rank_takes_few_rounds(spark, monkeypatch):
    """Made-up orders: a long chain of products, over which repeated ranking spreads slowly."""
    rounds = []
    monkeypatch.setattr(graph, "cut", lambda df, cut=graph.cut: rounds.append(1) or cut(df))
    monkeypatch.setattr(graph, "PART_ROWS", 1)
    lines = spark.createDataFrame([(i, i + k) for i in range(40) for k in (0, 1)], "order_id long, product_id long")
    got = {r.product_id: r["rank"] for r in graph.copurchase_rank(lines).collect()}
    ways = {p: [q for q in (p - 1, p + 1) if 0 <= q <= 40] for p in range(41)}
    rank = dict.fromkeys(ways, 1 / 41)
    for _ in range(300):
        rank = {p: 0.15 / 41 + 0.85 * sum(rank[q] / len(ways[q]) for q in qs) for p, qs in ways.items()}
    assert got == pytest.approx(rank, rel=1e-6)
    assert len(rounds) < 40


def test_connected_wallet_groups(spark):
    # Made-up orders and accounts: a and b share a wallet; c reaches b through
    # its account wallet; d stands alone.
    orders = spark.createDataFrame([
        (1, " A@x.test", "0x" + "1" * 40), (2, "b@x.test", "0x" + "1" * 40), (3, "b@x.test", "2" * 40),
        (4, "d@x.test", "0x" + "4" * 40)], "order_id long, email string, address string")
    accounts = spark.createDataFrame([("C@x.test", "0x" + "2" * 40), ("d@x.test", None)], "email string, wallet string")
    got = sorted(tuple(r) for r in graph.shared_wallet_groups(orders, accounts).collect())
    assert got == [("a@x.test", "a@x.test", 3, 2), ("b@x.test", "a@x.test", 3, 2), ("c@x.test", "a@x.test", 3, 2)]


def test_category_suggestion_uses_every_token(spark):
    """Made-up names of frequent and of single tokens, against the scores of all categories."""
    import random

    rng = random.Random(8)
    words = ["red", "blue", "green", "wood", "steel", "glass", "small", "large"]
    names = {i: set(rng.sample(words, rng.randrange(1, 4))) | ({f"model{i // 2}"} if i % 5 < 2 else set()) for i in range(400)}
    links = {(i, rng.randrange(12)) for i in names} | {(i, words.index(w)) for i, n in names.items() for w in n if w in words}
    got = learning.category_suggestion(
        spark.createDataFrame([(i, " ".join(sorted(n))) for i, n in names.items()], "product_id long, name string"),
        spark.createDataFrame(sorted(links), "product_id long, category_id long")).collect()
    train = [i for i in names if i % 10]
    having = {t: [i for i in train if t in names[i]] for t in set().union(*names.values())}
    popular = {c: sum((i, c) in links for i in train) / len(train) for c in range(12)}
    evidence = {(t, c): (sum((i, c) in links for i in ids) + learning.ALPHA * popular[c]) / (len(ids) + learning.ALPHA)
                for t, ids in having.items() if ids for c in popular}

    def best(i, w):
        known = [t for t in names[i] if having[t]]
        scores = {c: (1 - w) * p + w * sum(evidence[t, c] for t in known) / len(known) for c, p in popular.items()}
        return sorted((min(x, 1.0) for x in scores.values()), reverse=True)[:3]

    found = {i: [r.score for r in sorted(got, key=lambda r: r["rank"]) if r.product_id == i] for i in names if i % 10 == 0}
    assert any(all(found[i] == pytest.approx(best(i, w)) for i in found) for w in learning.WEIGHTS if w)


def test_category_suggestion_scores_few_categories_of_a_common_word(spark):
    """Made-up products that share a word and lie in very many categories, each in its own and in popular ones."""
    items = spark.range(2000).selectExpr("id as product_id", "array('mug') as tokens")
    links = items.selectExpr("product_id", "explode(array(product_id + 10, product_id % 3)) as category_id")
    targets = items.where("product_id < 50")
    found = learning._candidates(targets, *learning._train_stats(items, targets, links, 2000), learning.WEIGHTS)
    assert {r["count"] for r in found.groupBy("product_id").count().collect()} == {3}


def test_category_suggestion_beats_popularity(spark):
    root = data_root("sf0.01")
    got = jobs.category_suggestion(spark, root).toPandas()
    products = models.read(root, "products")
    links = models.read(root, "product_categories").drop_duplicates()
    linked = set(links["product_id"])
    targets = set(products[(products["product_id"] % 10 == 0) | ~products["product_id"].isin(linked)]["product_id"])
    assert set(got["product_id"]) == targets
    assert (got.groupby("product_id").size() == 3).all()
    assert got.groupby("product_id")["category_id"].nunique().eq(3).all()
    assert got["score"].between(0, 1).all()
    s = got.sort_values(["product_id", "rank"])
    assert (s.groupby("product_id")["score"].diff().fillna(0) <= 1e-12).all()
    held = [p for p in targets if p % 10 == 0 and p in linked]
    truth = links.groupby("product_id")["category_id"].apply(set)
    train = links[(links["product_id"] % 10 != 0)]
    top3 = set(train.groupby("category_id").size().sort_values(ascending=False).index[:3])
    sugg = got.groupby("product_id")["category_id"].apply(set)
    ours = np.mean([bool(sugg[p] & truth[p]) for p in held])
    base = np.mean([bool(top3 & truth[p]) for p in held])
    assert ours >= base


def test_weekly_forecast_beats_recent_mean(spark):
    root = data_root("sf0.01")
    got = jobs.weekly_demand_forecast(spark, root).toPandas()
    lines = models.read(root, "order_lines").merge(models.read(root, "shop_orders")[["order_id", "created_at"]],
                                                   on="order_id")
    lines["week"] = (lines["created_at"] - pd.to_timedelta(lines["created_at"].dt.weekday, unit="D")).dt.normalize()
    weekly = lines.groupby(["product_id", "week"])["quantity"].sum()
    cutoff = pd.Timestamp("2025-12-01")
    before = lines[lines["created_at"] < cutoff]
    prods = sorted(before["product_id"].unique())
    assert set(got["product_id"]) == set(prods)
    assert (got["forecast"] >= 0).all()
    weeks8 = [cutoff - pd.Timedelta(weeks=k) for k in range(1, 9)]
    base, ours = [], []
    fc = got.assign(week_start=pd.to_datetime(got["week_start"])).set_index(["product_id", "week_start"])["forecast"]
    for p in prods:
        mean8 = np.mean([weekly.get((p, w), 0) for w in weeks8])
        for k in range(4):
            wk = cutoff + pd.Timedelta(weeks=k)
            actual = weekly.get((p, wk), 0)
            base.append(abs(mean8 - actual))
            ours.append(abs(fc[(p, wk)] - actual))
    assert np.mean(ours) <= np.mean(base) + 1e-9


def test_integrity_counts(spark, root):
    got = {(r.table, r.rule): r.violations for r in jobs.shop_integrity_check(spark, root).collect()}
    p = models.read(root, "products")
    o = models.read(root, "shop_orders")
    e = models.read(root, "escrow_contracts")
    ol = models.read(root, "order_lines")
    dup = p["product_id"].duplicated(keep=False).sum()
    assert got[("products", "duplicate_key")] == dup
    assert got[("shop_orders", "missing_contract")] == (~o["order_id"].isin(e["order_id"])).sum()
    assert got[("order_lines", "duplicate_key")] == ol.duplicated(["order_id", "product_id"], keep=False).sum()
    assert got[("products", "duplicate_name")] == p["name"].str.lower().duplicated(keep=False).sum()
    assert len(got) == 22


def test_incremental_report_tracks_changes(spark, scratch_dir):
    from marketlane.operators.incremental import refresh_product_statistics
    root = data_root("sf0.01")
    path = f"{scratch_dir}/report"
    o, ol, p = (read_table(spark, root, n) for n in ("shop_orders", "order_lines", "products"))
    older = o.withColumn("status", F.when(F.col("order_id") % 3 == 0, "CREATED").otherwise(F.col("status")))
    first = refresh_product_statistics(spark, older.where(F.col("order_id") % 5 != 0), ol, p, path)
    assert_same(first, reports.product_statistics(older.where(F.col("order_id") % 5 != 0), ol, p),
                ["name", "sold", "waiting"])
    second = refresh_product_statistics(spark, o, ol, p, path)
    assert_same(second, jobs.product_statistics(spark, root), ["name", "sold", "waiting"])


def test_order_status_nested_history(spark, root):
    got = {r.order_id: r for r in jobs.order_status(spark, root).collect()}
    orders = models.read(root, "shop_orders")
    assert set(got) == set(orders["order_id"])
    lines = models.read(root, "order_lines")
    products = set(models.read(root, "products")["product_id"])
    sample = lines[lines["product_id"].isin(products)].groupby("order_id")
    for oid, g in list(sample)[:200]:
        items = got[oid].products
        assert [i.product_id for i in items] == sorted(g["product_id"])
        assert {i.product_id: (i.price, i.quantity) for i in items} == dict(
            zip(g["product_id"], zip(g["price"], g["quantity"])))
    mine = jobs.order_status(spark, root, email=orders["email"].iloc[0].upper()).collect()
    assert {r.email.lower() for r in mine} == {orders["email"].iloc[0].lower()}


def test_search_with_terms_matches_brute_force(spark, root):
    products = models.read(root, "products")
    categories = models.read(root, "categories")
    links = models.read(root, "product_categories").drop_duplicates()
    for name_term, cat_term in [("a", None), (None, "e"), ("%o_", "ar"), ("\\%", None), ("ÉCLAIR", "S")]:
        nr, cr = models.term_regex(name_term), models.term_regex(cat_term)
        pname = dict(zip(products["product_id"], products["name"]))
        cname = dict(zip(categories["category_id"], categories["name"]))
        ok = [(p, c) for p, c in zip(links["product_id"], links["category_id"])
              if p in pname and c in cname and models.term_match(nr, pname[p]) and models.term_match(cr, cname[c])]
        got_p = {r.product_id for r in jobs.search_products(spark, root, name_term, cat_term).collect()}
        got_c = {r.category_id for r in jobs.search_categories(spark, root, name_term, cat_term).collect()}
        assert got_p == {p for p, _ in ok}
        assert got_c == {c for _, c in ok}


def test_resent_uploads_brute_force(spark, root):
    lines = models.read(root, "catalog_lines")
    content = lines.drop_duplicates(["upload_id", "line_no", "raw"]).groupby("upload_id").apply(
        lambda g: frozenset(zip(g["line_no"], g["raw"])))
    first_at = lines.groupby("upload_id")["received_at"].min()
    order = sorted(content.index, key=lambda u: (first_at[u], u))
    seen, rows = {}, []
    for u in order:
        c = content[u]
        if c in seen:
            rows.append((u, seen[c], len(c)))
        else:
            seen[c] = u
    expected = pd.DataFrame(rows, columns=["upload_id", "first_upload_id", "lines"])
    assert_same(jobs.resent_uploads(spark, root), expected, ["upload_id", "first_upload_id", "lines"])


def test_stale_orders_and_escrow_opening(spark, root):
    as_of = dt.datetime(2025, 12, 31)
    got = jobs.stale_unpaid_orders(spark, root, as_of=as_of, days=30).toPandas()
    orders = models.read(root, "shop_orders")
    stages = dict(zip(models.read(root, "escrow_contracts")["order_id"], models.read(root, "escrow_contracts")["stage"]))
    expected = orders[(orders["status"] == "CREATED") & (orders["created_at"] <= as_of - dt.timedelta(days=30))
                      & orders["order_id"].map(lambda o: stages.get(o, 0) == 0)]
    assert set(got["order_id"]) == set(expected["order_id"])
    ages = dict(zip(expected["order_id"], ((as_of - expected["created_at"]) // pd.Timedelta(days=1))))
    assert all(ages[o] == a for o, a in zip(got["order_id"], got["age_days"]))
    opened = jobs.escrow_opening(spark, root).collect()
    prices = dict(zip(orders["order_id"], orders["price"]))
    assert len(opened) == len(orders)
    assert all(r.amount_wei == prices[r.order_id] * models.WEI_PER_UNIT and r.stage == 0 for r in opened)
    assert all(r.customer_address.startswith("0x") and r.customer_address == r.customer_address.lower()
               for r in opened)


def test_read_catalog_files(spark, scratch_dir):
    import os
    from marketlane.sources.uploads import read_catalog_files
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    # Made-up upload files.
    with open(os.path.join(folder, "u1.csv"), "w") as f:
        f.write('Cat A|Cat B,"Lamp, small",12.50\nCat A,Mug,3\n')
    with open(os.path.join(folder, "u2.csv"), "w") as f:
        f.write("Cat C,Desk\n\nCat C,Chair,x")
    rows = sorted((r.upload_id, r.line_no, r.raw) for r in read_catalog_files(spark, folder).collect())
    assert rows == [("u1", 0, 'Cat A|Cat B,"Lamp, small",12.50'), ("u1", 1, "Cat A,Mug,3"),
                    ("u2", 0, "Cat C,Desk"), ("u2", 1, ""), ("u2", 2, "Cat C,Chair,x")]


def test_requests_and_commands_are_parsed_once(spark):
    """Made-up logs: what is made of a parsed log reads the parsed rows, not the JSON bodies again."""
    from marketlane.operators.lifecycle import replay_orders, replay_rows
    from marketlane.operators.orders import place_orders
    from marketlane.sources.schemas import SCHEMAS

    at, wallet = dt.datetime(2025, 1, 1), "0x" + "a" * 40

    def table(name, *rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    orders = table("shop_orders", (1, at, Decimal("2.00"), "CREATED", "a@shop.example", wallet))
    placed = place_orders(
        table("order_requests", (1, at, "a@shop.example", '{"requests":[{"id":5,"quantity":2}],"address":"%s"}' % wallet)),
        table("products", (5, "Mug", Decimal("1.50"))), orders)
    replay = replay_orders(
        table("order_commands", (1, at, "pay", '{"id":1}', True, True, wallet, Decimal(10 ** 18 * 9), Decimal(0))), orders,
        table("escrow_contracts", (1, 0, wallet, None, at)))
    assert [tuple(r) for r in placed.new_lines.collect()] == [(2, 5, Decimal("1.50"), 2)]
    assert [(r.order_id, r.stage) for r in replay.state.collect()] == [(1, 1)]
    for df in (placed.verdicts, placed.new_orders, placed.new_lines, placed.new_escrow, replay.state, replay_rows(replay)):
        plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
        assert "json(" not in plan and "variant_get(" not in plan
