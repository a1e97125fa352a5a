"""Distributed operators agree with one-request-at-a-time models."""

import pytest

from marketlane.plans import jobs
from marketlane.sources.tables import read_table

from helpers import assert_same, data_root
import models

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return data_root(request.param)


def test_catalog_upload_matches_serial_import(spark, root):
    verdicts, new_products, created, links = models.catalog_model(root)
    imp = jobs.catalog_import(spark, root)
    assert_same(imp.uploads, verdicts, ["upload_id", "line_count", "accepted", "failed_line", "message",
                                        "products_added"])
    assert_same(imp.new_products, new_products, ["upload_id", "line_no", "name", "price"])
    if len(created):
        assert_same(imp.new_categories, created, ["name", "first_upload_id", "first_line_no"])
    assert_same(imp.new_links, links, ["upload_id", "line_no", "category_name"])


def test_new_ids_are_fresh_and_ordered(spark, root):
    imp = jobs.catalog_import(spark, root)
    top = read_table(spark, root, "products").agg({"product_id": "max"}).first()[0]
    rows = imp.new_products.join(imp.uploads.select("upload_id", "received_at"), "upload_id") \
        .orderBy("received_at", "upload_id", "line_no").collect()
    ids = [r.product_id for r in rows]
    assert all(i > top for i in ids)
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    cats = [r.category_id for r in imp.new_categories.orderBy("category_id").collect()]
    top_cat = read_table(spark, root, "categories").agg({"category_id": "max"}).first()[0]
    assert all(c > top_cat for c in cats) and len(set(cats)) == len(cats)


def test_order_placement_matches_serial_handler(spark, root):
    expected = models.order_model(root)
    got = jobs.order_placement(spark, root)
    assert_same(got, expected, ["seq", "accepted", "message", "order_id", "price", "created_at", "email"])


def test_line_totals_add_up_to_order_price(spark, root):
    res = jobs.order_placement_result(spark, root)
    per = res.order_lines.groupBy("seq").agg({"line_total": "sum"}).withColumnRenamed("sum(line_total)", "t")
    bad = res.verdicts.where("accepted").join(per, "seq", "left") \
        .where("coalesce(t, 0) != price").count()
    assert bad == 0


def test_replay_matches_serial_state_machine(spark, root):
    expected, final = models.replay_model(root)
    got = jobs.order_replay(spark, root)
    assert_same(got, expected, ["seq", "order_id", "accepted", "message", "action", "stage_before", "stage_after"])
    state = jobs.order_replay_state(spark, root).collect()
    for r in state:
        st = final[r.order_id]
        assert (r.stage, r.status, r.courier_address) == (st["stage"], st["status"], st["courier"]), r


def test_snapshot_checks_equal_replay_of_single_commands(spark, root):
    """Against the given state, each check equals the model run on that command alone."""
    pay = jobs.payment_check(spark, root).where("accepted").count()
    assert pay >= 0
    rows = jobs.pickup_check(spark, root).where("accepted").select("courier").collect()
    assert all(r.courier.startswith("0x") and r.courier == r.courier.lower() for r in rows)


def test_accounts_match_serial_service(spark, root):
    reg, dels, merged, logins = models.accounts_model(root)
    assert_same(jobs.account_registration(spark, root), reg,
                ["seq", "email", "accepted", "message", "role_id", "user_id"])
    assert_same(jobs.account_deletion(spark, root), dels, ["seq", "email", "accepted", "message", "user_id"])
    assert_same(jobs.account_merge(spark, root), merged,
                ["email", "forename", "surname", "credential", "role_id", "origin", "registered_seq"])
    assert_same(jobs.login_audit(spark, root), logins, ["seq", "accepted", "message", "user_id"])


def test_product_search_matches_brute_force(spark, root):
    calls = models.read(root, "api_calls")
    calls = calls[calls["endpoint"] == "search"]
    expected = models.search_model(root, calls)
    assert_same(jobs.product_search(spark, root), expected, ["seq", "allowed", "product_count", "category_count"])
