"""Fixed schemas of the stored shop tables and the raw request logs."""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
WEI = T.DecimalType(38, 0)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "products": _struct(("product_id", _L), ("name", _S), ("price", MONEY)),
    "categories": _struct(("category_id", _L), ("name", _S)),
    "product_categories": _struct(("product_id", _L), ("category_id", _L)),
    "shop_orders": _struct(
        ("order_id", _L), ("created_at", _TS), ("price", MONEY), ("status", _S),
        ("email", _S), ("address", _S),
    ),
    "order_lines": _struct(("order_id", _L), ("product_id", _L), ("price", MONEY), ("quantity", _L)),
    "escrow_contracts": _struct(
        ("order_id", _L), ("stage", T.IntegerType()), ("customer_address", _S),
        ("courier_address", _S), ("deployed_at", _TS),
    ),
    "accounts": _struct(
        ("user_id", _L), ("email", _S), ("credential", _S), ("forename", _S),
        ("surname", _S), ("wallet", _S), ("role_id", _L),
    ),
    "catalog_lines": _struct(("upload_id", _S), ("line_no", _L), ("raw", _S), ("received_at", _TS)),
    "order_requests": _struct(("seq", _L), ("ts", _TS), ("email", _S), ("body", _S)),
    "order_commands": _struct(
        ("seq", _L), ("ts", _TS), ("action", _S), ("body", _S), ("has_keys", T.BooleanType()),
        ("has_passphrase", T.BooleanType()), ("signer", _S), ("balance_wei", WEI), ("fee_wei", WEI),
    ),
    "auth_requests": _struct(
        ("seq", _L), ("ts", _TS), ("action", _S), ("forename", _S), ("surname", _S),
        ("email", _S), ("password", _S), ("credential", _S),
    ),
    "api_calls": _struct(
        ("seq", _L), ("ts", _TS), ("endpoint", _S), ("roles", T.ArrayType(_S)),
        ("name", _S), ("category", _S),
    ),
}

# Role ids of the account table and their claim names.
ROLE_NAMES = {1: "owner", 2: "customer", 3: "courier"}

STORED_TABLES = (
    "products", "categories", "product_categories", "shop_orders", "order_lines",
    "escrow_contracts", "accounts",
)
LOG_TABLES = ("catalog_lines", "order_requests", "order_commands", "auth_requests", "api_calls")
