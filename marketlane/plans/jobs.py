"""Runnable jobs over a folder of shop tables.

Each function takes a SparkSession and the folder holding ``<table>.parquet``
and returns the job's result as a lazy DataFrame.  They are the entry points a
scheduler or notebook calls; the operators they chain live in
:mod:`marketlane.operators`.

Jobs that change the shop publish the whole tables that they change as one version
in ``target`` (see :mod:`marketlane.sources.snapshot`), together with their verdicts,
and return their result as stored there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import work_dir
from marketlane.operators import accounts as A
from marketlane.operators import catalog as C
from marketlane.operators import customers
from marketlane.operators import lifecycle as L
from marketlane.operators import orders as O
from marketlane.operators import reports as R
from marketlane.operators import search as S
from marketlane.operators.rollforward import control_totals, escrow_merge, roll_forward
from marketlane.sources.schemas import LOG_TABLES, STORED_TABLES
from marketlane.sources.snapshot import latest_version, publish, read_snapshot
from marketlane.sources.tables import conform, read_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _work(spark: SparkSession, name: str, root: str) -> str:
    return f"{work_dir(spark, name)}/{hashlib.sha1(root.encode()).hexdigest()[:12]}"


def _published(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame],
               target: str | None) -> dict[str, DataFrame]:
    """Publish ``tables`` as one version and read them back."""
    target = target or _work(spark, name, root)
    version = publish(spark, tables, target)
    return {table: read_snapshot(spark, target, table, version) for table in tables}


# Reports -------------------------------------------------------------------

def product_statistics(spark: SparkSession, root: str) -> DataFrame:
    return R.product_statistics(*_t(spark, root, "shop_orders", "order_lines", "products"))


def product_statistics_json(spark: SparkSession, root: str) -> DataFrame:
    return R.product_statistics_json(product_statistics(spark, root))


def category_statistics(spark: SparkSession, root: str) -> DataFrame:
    return R.category_statistics(*_t(spark, root, "shop_orders", "order_lines", "categories", "product_categories"))


def category_ranking_json(spark: SparkSession, root: str) -> DataFrame:
    return R.category_ranking_json(category_statistics(spark, root))


def product_backlog(spark: SparkSession, root: str) -> DataFrame:
    return R.product_backlog(*_t(spark, root, "shop_orders", "order_lines", "products"))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.category_revenue(*_t(spark, root, "shop_orders", "order_lines", "categories", "product_categories"))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sales(*_t(spark, root, "shop_orders", "order_lines"))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_per_category(*_t(spark, root, "shop_orders", "order_lines", "product_categories"))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_order_summary(*_t(spark, root, "shop_orders", "accounts"))


def orphan_order_emails(spark: SparkSession, root: str) -> DataFrame:
    return R.orphan_order_emails(*_t(spark, root, "shop_orders", "accounts"))


# Catalog and search ----------------------------------------------------------

def _catalog(spark, root):
    return _t(spark, root, "products", "categories", "product_categories")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return S.product_catalog(*_catalog(spark, root))


def search_products(spark: SparkSession, root: str, name_term: str | None = None,
                    category_term: str | None = None) -> DataFrame:
    return S.search_products(*_catalog(spark, root), name_term=name_term, category_term=category_term)


def search_categories(spark: SparkSession, root: str, name_term: str | None = None,
                      category_term: str | None = None) -> DataFrame:
    return S.search_categories(*_catalog(spark, root), name_term=name_term, category_term=category_term)


def product_search(spark: SparkSession, root: str) -> DataFrame:
    return S.product_search(read_table(spark, root, "api_calls"), *_catalog(spark, root))


def search_term_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.search_term_stats(read_table(spark, root, "api_calls"), *_catalog(spark, root))


def duplicate_category_names(spark: SparkSession, root: str) -> DataFrame:
    products, categories, links = _catalog(spark, root)
    return S.duplicate_category_names(categories, products, links)


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    products, categories, links = _catalog(spark, root)
    return S.category_product_counts(categories, links, products)


def catalog_line_parse(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_catalog_lines(read_table(spark, root, "catalog_lines")).select(
        "upload_id", "line_no", "field_count", "categories", "name", "price")


def catalog_line_check(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_line_check(*_t(spark, root, "catalog_lines", "products"))


def catalog_import(spark: SparkSession, root: str) -> C.CatalogImport:
    return C.judge_uploads(read_table(spark, root, "catalog_lines"), *_catalog(spark, root))


def _import_catalog(spark: SparkSession, root: str, target: str | None) -> dict[str, DataFrame]:
    done = catalog_import(spark, root)
    return _published(spark, root, "catalog_imports", {
        "uploads": done.uploads, "products": done.products, "categories": done.categories,
        "product_categories": done.product_categories}, target)


def catalog_upload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Verdict of each upload; publishes the grown products, categories and links."""
    return _import_catalog(spark, root, target)["uploads"]


def catalog_upload_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every row of the catalog published by :func:`catalog_upload`; ``is_new`` marks what the import added."""
    products, categories, links = _catalog(spark, root)
    out = _import_catalog(spark, root, target)
    rows = C.catalog_rows(out["products"], out["categories"], out["product_categories"])
    new_product = F.col("product_id") >= C.next_id("product_id", products, links)
    new_category = F.col("category_id") >= C.next_id("category_id", categories, links)
    return rows.withColumn("is_new", F.when(F.col("table") == "categories", new_category).otherwise(new_product))


def catalog_new_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog_import(spark, root).new_products


def category_upsert(spark: SparkSession, root: str) -> DataFrame:
    return catalog_import(spark, root).new_categories


def category_links(spark: SparkSession, root: str) -> DataFrame:
    return catalog_import(spark, root).new_links


def catalog_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The catalog as upload lines, also written to text files in a new folder under ``target``."""
    target = target or _work(spark, "catalog_exports", root)
    version = publish(spark, {"catalog": C.catalog_export(product_catalog(spark, root))}, target)
    exported = read_snapshot(spark, target, "catalog", version)
    exported.where("record is not null").select("record").write.text(f"{target}/v={version}/lines")
    return exported


def resent_uploads(spark: SparkSession, root: str) -> DataFrame:
    return C.resent_uploads(read_table(spark, root, "catalog_lines"))


# Orders -------------------------------------------------------------------------

def order_request_parse(spark: SparkSession, root: str) -> DataFrame:
    return O.order_request_parse(read_table(spark, root, "order_requests"))


def order_placement_result(spark: SparkSession, root: str) -> O.Placement:
    requests, products, *orders = _t(spark, root, "order_requests", "products", *O.ORDER_TABLES)
    return O.place_orders(requests, products, orders[0], O.next_order_id(*orders))


def _place_orders(spark: SparkSession, root: str, target: str | None) -> dict[str, DataFrame]:
    placed = order_placement_result(spark, root)
    new = dict(zip(O.ORDER_TABLES, (placed.new_orders, placed.new_lines, placed.new_escrow)))
    grown = {name: read_table(spark, root, name).unionByName(conform(rows, name)) for name, rows in new.items()}
    return _published(spark, root, "placed_orders", {"verdicts": placed.verdicts} | grown, target)


def order_placement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Verdict of each request; publishes the orders, lines and escrow rows with the new ones."""
    return _place_orders(spark, root, target)["verdicts"]


def order_placement_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every order published by :func:`order_placement`, with its lines and escrow state."""
    out = _place_orders(spark, root, target)
    first = O.next_order_id(*_t(spark, root, *O.ORDER_TABLES))
    return O.orders_with_lines(*[out[name] for name in O.ORDER_TABLES]).withColumn("is_new", F.col("order_id") >= first)


def order_line_pricing(spark: SparkSession, root: str) -> DataFrame:
    return order_placement_result(spark, root).order_lines


def escrow_opening(spark: SparkSession, root: str) -> DataFrame:
    return O.escrow_opening(read_table(spark, root, "shop_orders"))


def order_status(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    shop_orders, order_lines = _t(spark, root, "shop_orders", "order_lines")
    return O.order_status(shop_orders, order_lines, product_catalog(spark, root), email=email)


def order_status_json(spark: SparkSession, root: str) -> DataFrame:
    return O.order_status_json(order_status(spark, root))


def order_history_documents(spark: SparkSession, root: str) -> DataFrame:
    return O.order_history_documents(order_status(spark, root))


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    return O.open_orders(read_table(spark, root, "shop_orders"))


def order_total_audit(spark: SparkSession, root: str) -> DataFrame:
    return O.order_total_audit(*_t(spark, root, "shop_orders", "order_lines"))


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    return O.price_drift(*_t(spark, root, "order_lines", "products"))


def stale_unpaid_orders(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    shop_orders, escrow = _t(spark, root, "shop_orders", "escrow_contracts")
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else None
    return O.stale_unpaid_orders(shop_orders, escrow, as_of=as_of_col, days=days)


# Lifecycle ------------------------------------------------------------------------

def _check(spark, root, action):
    out = L.check_commands(*_t(spark, root, "order_commands", "shop_orders", "escrow_contracts"), action)
    return out


def payment_check(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, "pay").select("seq", "order_id", "accepted", "message")


def pickup_check(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, "pickup").select("seq", "order_id", "accepted", "message", "courier")


def delivery_check(spark: SparkSession, root: str) -> DataFrame:
    return _check(spark, root, "deliver").select("seq", "order_id", "accepted", "message")


def replay(spark: SparkSession, root: str) -> L.Replay:
    return L.replay_orders(*_t(spark, root, "order_commands", "shop_orders", "escrow_contracts"))


def order_replay(spark: SparkSession, root: str) -> DataFrame:
    return L.replay_rows(replay(spark, root))


def order_replay_state(spark: SparkSession, root: str) -> DataFrame:
    return replay(spark, root).state


def escrow_settlement(spark: SparkSession, root: str) -> DataFrame:
    return L.escrow_settlement(replay(spark, root), read_table(spark, root, "accounts"))


def wallet_statement(spark: SparkSession, root: str) -> DataFrame:
    return L.wallet_statement(L.escrow_transfers(replay(spark, root), read_table(spark, root, "accounts")))


def order_status_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Orders after all commands; publishes them with the replayed escrow state."""
    state = replay(spark, root).state
    shop_orders, escrow_contracts = _t(spark, root, "shop_orders", "escrow_contracts")
    return _published(spark, root, "order_versions", {
        "shop_orders": L.order_status_merge(shop_orders, state),
        "escrow_contracts": escrow_merge(escrow_contracts, state)}, target)["shop_orders"]


def courier_earnings(spark: SparkSession, root: str) -> DataFrame:
    r = replay(spark, root)
    return L.courier_earnings(L.escrow_settlement(r, read_table(spark, root, "accounts")), r.state)


def command_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return L.command_rejection_summary(order_replay(spark, root))


def delivery_times(spark: SparkSession, root: str) -> DataFrame:
    return L.delivery_times(replay(spark, root))


def escrow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    r = replay(spark, root)
    return L.escrow_reconciliation(L.escrow_settlement(r, read_table(spark, root, "accounts")), r.state)


def payment_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    return L.payment_shortfalls(replay(spark, root))


# Accounts -----------------------------------------------------------------------

def account_registration(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Verdict of each sign-up; publishes the accounts with the new ones."""
    requests, accounts = _t(spark, root, "auth_requests", "accounts")
    verdicts, added = A.account_registration(requests, accounts)
    grown = accounts.unionByName(conform(added, "accounts"))
    return _published(spark, root, "registrations", {"verdicts": verdicts, "accounts": grown}, target)["verdicts"]


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.login_audit(*_t(spark, root, "auth_requests", "accounts"))


def account_deletion(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Verdict of each deletion; publishes the accounts that remain."""
    verdicts, remaining = A.account_deletion(*_t(spark, root, "auth_requests", "accounts"))
    return _published(spark, root, "deletions",
                      {"verdicts": verdicts, "accounts": conform(remaining, "accounts")}, target)["verdicts"]


def account_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Accounts after all sign-ups and deletions, with their origin; publishes them."""
    merged = A.account_merge(*_t(spark, root, "auth_requests", "accounts"))
    stored = _published(spark, root, "account_versions", {"accounts": merged}, target)["accounts"]
    return stored.select("email", "forename", "surname", "credential", "role_id", "origin", "registered_seq")


def role_check(spark: SparkSession, root: str) -> DataFrame:
    return A.role_check(read_table(spark, root, "api_calls"))


def endpoint_denials(spark: SparkSession, root: str) -> DataFrame:
    return A.endpoint_denials(read_table(spark, root, "api_calls"))


# Approximate aggregates and samples --------------------------------------------

def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import sketches
    return sketches.approx_distinct_buyers(*_t(spark, root, "order_lines", "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import sketches
    return sketches.approx_order_value_quantiles(read_table(spark, root, "shop_orders"))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import sketches
    return sketches.heavy_hitter_products(read_table(spark, root, "order_lines"))


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import sketches
    return sketches.approx_daily_active_customers(read_table(spark, root, "order_requests"))


def sampled_order_audit(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    from marketlane.operators import sketches
    return sketches.sampled_order_audit(read_table(spark, root, "shop_orders"), seed=seed)


# Graphs and learning -----------------------------------------------------------------

def copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import graph
    return graph.copurchase_rank(read_table(spark, root, "order_lines"))


def basket_pairs(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    from marketlane.operators import graph
    return graph.basket_pairs(read_table(spark, root, "order_lines"), min_orders=min_orders)


def shared_wallet_groups(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import graph
    return graph.shared_wallet_groups(*_t(spark, root, "shop_orders", "accounts"))


def category_suggestion(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import learning
    return learning.category_suggestion(*_t(spark, root, "products", "product_categories"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(read_table(spark, root, "shop_orders"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return customers.product_recommendations(*_t(spark, root, "shop_orders", "order_lines", "products"))


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators import learning
    return learning.weekly_demand_forecast(*_t(spark, root, "order_lines", "shop_orders"))


# Table maintenance -----------------------------------------------------------------

def shop_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    from marketlane.operators.integrity import shop_integrity_check as check
    return check({n: read_table(spark, root, n) for n in STORED_TABLES})


def shop_snapshot_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from marketlane.sources.snapshot import write_snapshot
    names = STORED_TABLES + LOG_TABLES
    return write_snapshot(spark, {n: read_table(spark, root, n) for n in names},
                          target or _work(spark, "snapshots", root))


def shop_roll_forward(spark: SparkSession, root: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Apply all logs to the stored tables, publish them as one snapshot and count what changed.

    ``resume`` starts from the newest snapshot in ``target`` instead of the tables in ``root``.
    """
    target = target or _work(spark, "roll_forward", root)
    version = latest_version(spark, target) if resume else None
    before = {name: conform(read_snapshot(spark, target, name, version), name) if version else read_table(spark, root, name)
              for name in STORED_TABLES}
    logs = {name: read_table(spark, root, name) for name in LOG_TABLES if name != "api_calls"}
    after = _published(spark, root, "roll_forward", roll_forward(before, logs), target)
    return control_totals(before, after)


def incremental_product_statistics(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    from marketlane.operators.incremental import refresh_product_statistics
    return refresh_product_statistics(spark, *_t(spark, root, "shop_orders", "order_lines", "products"),
                                      report_path or _work(spark, "product_report", root))


# Streams -------------------------------------------------------------------------------

def _stream(spark, root, name):
    from marketlane.sources.tables import stream_table
    return stream_table(spark, root, name)


def order_lifecycle_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.lifecycle_stream import order_lifecycle_stream as job
    return job(spark, _stream(spark, root, "order_commands"), *_t(spark, root, "shop_orders", "escrow_contracts"),
               work or _work(spark, "order_lifecycle_stream", root))


def order_request_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.request_stream import order_request_stream as job
    return job(spark, _stream(spark, root, "order_requests"), *_t(spark, root, "products", "shop_orders"),
               work or _work(spark, "order_request_stream", root))


def catalog_stream_import(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.catalog_stream import catalog_stream_import as job
    return job(spark, _stream(spark, root, "catalog_lines"), *_catalog(spark, root),
               work or _work(spark, "catalog_stream_import", root))


def product_statistics_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.report_stream import product_statistics_stream as job
    return job(spark, _stream(spark, root, "shop_orders"), *_t(spark, root, "order_lines", "products"),
               work or _work(spark, "product_statistics_stream", root))


def hourly_request_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.request_windows import hourly_request_stream as job
    return job(spark, _stream(spark, root, "order_requests"), work or _work(spark, "hourly_request_stream", root))


def failed_login_bursts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from marketlane.streaming.request_windows import failed_login_bursts as job
    return job(spark, _stream(spark, root, "auth_requests"), read_table(spark, root, "accounts"),
               work or _work(spark, "failed_login_bursts", root))
