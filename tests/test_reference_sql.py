"""DataFrame queries equal their reference SQL run in DuckDB."""

import duckdb
import pandas as pd
import pytest

from marketlane.operators.sql import available, reference_sql
from marketlane.plans import jobs

from helpers import assert_same, data_root

TABLES = ["products", "categories", "product_categories", "shop_orders", "order_lines", "escrow_contracts",
          "accounts", "catalog_lines", "order_requests", "order_commands", "auth_requests", "api_calls"]


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_equals_reference_sql(spark, sf, name):
    root = data_root(sf)
    cur = duck(root).execute(reference_sql(name))
    columns = [d[0] for d in cur.description]
    expected = pd.DataFrame.from_records(cur.fetchall(), columns=columns)
    got = getattr(jobs, name)(spark, root)
    assert columns == got.columns
    assert_same(got, expected, got.columns)
