"""Typed access to untrusted JSON bodies through Spark's VARIANT type.

``kind`` separates absent keys, JSON null and each JSON type.  A number is an
``integer`` when it was written without a point or an exponent.  The variant
parser stores such literals as BIGINT if they fit a long.  Beyond that the type
does not tell ``1.0`` from ``1``, so ``literals`` reads numbers as written.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("absent", "null", "string", "integer", "number", "boolean", "array", "object")


def enable_json_parsing(spark: SparkSession) -> None:
    """Let repeated JSON keys parse, the last one winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(body: Column) -> Column:
    """The body as a variant; null unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows.  Inside an
    array that ends with the body's own digest, any text after the value either
    fails to parse or keeps the digest from being the second element.
    """
    digest = F.sha2(body, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", "variant"))


def literals(body: Column, fields: str) -> Column:
    """Struct of top-level fields (``"a string, b string"``) with numbers as written.

    Null for bodies without 19 digits in a row, whose integers all fit a long.
    """
    return F.from_json(F.when(body.rlike("[0-9]{19}"), body), fields)


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


_KIND_OF_TYPE = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "BIGINT": "integer",
                 "DOUBLE": "number", "FLOAT": "number", "DECIMAL": "number",
                 "ARRAY": "array", "OBJECT": "object"}


def kind(v: Column, literal: Column) -> Column:
    """JSON kind of a variant value and its text from ``literals``; ``absent`` for SQL null."""
    return kind_of_type(F.schema_of_variant(v), v.isNotNull(), literal)


def as_long(v: Column) -> Column:
    """The value as bigint when it is an integer literal that fits, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def is_nonnegative_integer(v: Column, literal: Column) -> Column:
    """Integer literal (any size) that is not negative."""
    text = F.try_variant_get(v, "$", "string")
    return (kind(v, literal) == "integer") & ~text.startswith("-")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def kind_of_type(s: Column, present: Column, literal: Column) -> Column:
    """:func:`kind` from a precomputed ``schema_of_variant`` string."""
    head = F.regexp_extract(s, r"^[A-Z]+", 0)
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    long_integer = head.isin("DECIMAL", "DOUBLE") & F.coalesce(literal.rlike(r"^-?[0-9]+\z"), F.lit(False))
    return F.when(~present, F.lit("absent")).when(long_integer, F.lit("integer")) \
        .otherwise(F.coalesce(lookup[head], F.lit("other")))


def typed(v: Column, literal: Column) -> Column:
    """struct(present, type, text, long, literal) for one variant value, each computed once."""
    return F.struct(v.isNotNull().alias("present"), F.schema_of_variant(v).alias("type"),
                    F.try_variant_get(v, "$", "string").alias("text"),
                    F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint")).alias("long"),
                    literal.alias("literal"))
