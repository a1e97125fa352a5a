"""Order bodies and catalog lines as a careless or hostile client may send them; all are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlane.operators.catalog import parse_catalog_lines
from marketlane.operators.orders import order_request_parse, place_orders

NOW = dt.datetime(2024, 5, 1)
HOME = "0x" + "ab" * 20


def requests(spark, bodies):
    return spark.createDataFrame([(i, NOW, "kim@example.org", body) for i, body in enumerate(bodies)],
                                 "seq long, ts timestamp_ntz, email string, body string")


def order(items):
    return f'{{"requests":[{items}],"address":"{HOME}"}}'


@pytest.mark.parametrize("body", ['{"requests":[]} garbage', '{"requests":[]},{}', '{"requests":[]}]', '{"a":1},"b"]x', "", "[]",
                                  '{"requests":[]', None])
def test_only_a_single_json_object_is_accepted(spark, body):
    row = order_request_parse(requests(spark, [body])).first()
    assert (row.json_ok, row.requests_kind, row["items"]) == (False, None, None)


def test_integers_are_told_by_how_they_are_written(spark):
    numbers = {"7": "integer", "7.0": "number", "7e2": "number", "12345678901234567890": "integer",
               "12345678901234567890.0": "number", "-12345678901234567890": "integer", "1" * 50: "integer",
               "1" * 50 + ".5": "number", "0." + "1" * 30: "number"}
    found = order_request_parse(requests(spark, [order(",".join(f'{{"id":{n},"quantity":1}}' for n in numbers)),
                                                 f'{{"requests":{"1" * 50},"address":{"1" * 50}.0}}'])).orderBy("seq").collect()
    assert [item.id_kind for item in found[0]["items"]] == list(numbers.values())
    assert [item.id for item in found[0]["items"]] == [7] + [None] * 8
    assert (found[1].requests_kind, found[1].address_kind) == ("integer", "number")


def test_quantities_beyond_what_an_order_holds_are_refused(spark):
    products = spark.createDataFrame([(1, "lamp", Decimal("2.50")), (2, "desk", Decimal("1.00"))],
                                     "product_id long, name string, price decimal(18,2)")
    no_orders = spark.createDataFrame([], "order_id long")
    bodies = [order('{"id":1,"quantity":4}'), order('{"id":1,"quantity":10000000000000000001}'),
              order('{"id":2,"quantity":1},{"id":1,"quantity":9000000000000000000}'),
              order('{"id":2,"quantity":9999999999999999}'),
              order('{"id":2,"quantity":9999999999999999},{"id":1,"quantity":2}'), order("")]
    placed = place_orders(requests(spark, bodies), products, no_orders)
    assert [(r.message, r.order_id, r.price) for r in placed.verdicts.orderBy("seq").collect()] == [
        (None, 0, Decimal("10.00")),
        ("Invalid product quantity for request number 0.", None, None),
        ("Invalid product quantity for request number 1.", None, None),
        (None, 1, Decimal("9999999999999999.00")),
        ("Order total is too large.", None, None),
        (None, 2, Decimal("0.00"))]
    assert placed.new_lines.count() == 2


def test_long_quoted_catalog_fields(spark):
    name = 'x,"' * 350_000
    quoted = name.replace('"', '""')
    lines = spark.createDataFrame([("u", 0, f'tools|garden,"{quoted}",2.5', NOW), ("u", 1, f'tools,"{quoted},2.5', NOW)],
                                  "upload_id string, line_no long, raw string, received_at timestamp_ntz")
    whole, unclosed = parse_catalog_lines(lines).orderBy("line_no").collect()
    assert (whole.field_count, whole.categories, whole.name, whole.price) == (3, ["tools", "garden"], name, "2.5")
    assert unclosed.field_count == quoted.count(",") + 3
