"""JSON text in the exact form report clients expect.

Members are separated by ``', '`` and keys followed by ``': '``; integers
are plain digits; strings escape ``"`` and ``\\`` and write every character
outside printable ASCII as ``\\uXXXX`` in lower-case hex, with surrogate pairs
beyond U+FFFF.  Built from native string functions so it stays in codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char(c: Column) -> Column:
    utf16 = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    escaped = F.regexp_replace(utf16, "(.{4})", "\\\\u$1")
    return (
        F.when(c == '"', F.lit('\\"'))
        .when(c == "\\", F.lit("\\\\"))
        .when(c.rlike("^[\\x20-\\x7e]$"), c)
        .otherwise(escaped)
    )


def json_string(col: Column) -> Column:
    """A JSON string literal for ``col``; ``null`` for SQL null."""
    chars = F.split(col, "", -1)
    body = F.array_join(F.transform(chars, _char), "")
    # split('') yields [''] for the empty string, which joins back to ''.
    return F.when(col.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_integer(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def json_object(*members) -> Column:
    """``{"k": v, ...}`` from (key, rendered value) pairs."""
    parts = []
    for i, (key, value) in enumerate(members):
        prefix = ("{" if i == 0 else ", ") + '"' + key + '": '
        parts.extend([F.lit(prefix), value])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def json_array(rendered: Column) -> Column:
    """``[a, b]`` from an array of already rendered values."""
    return F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]"))


def _broken(opening: str, parts: list[Column] | Column, closing: str, depth: int) -> Column:
    """Parts on lines of their own, four spaces deeper than the brackets at ``depth``."""
    inner, outer = "\n" + " " * 4 * (depth + 1), "\n" + " " * 4 * depth
    joined = F.array_join(parts, "," + inner) if isinstance(parts, Column) else F.concat_ws("," + inner, *parts)
    return F.concat(F.lit(opening + inner), joined, F.lit(outer + closing))


def indented_object(depth: int, **members: Column) -> Column:
    """An object of rendered values over several lines, keys in alphabetical order."""
    return _broken("{", [F.concat(F.lit(f'"{key}": '), members[key]) for key in sorted(members)], "}", depth)


def indented_array(depth: int, rendered: Column) -> Column:
    """An array of rendered values over several lines; ``[]`` if there are none."""
    return F.when(F.size(rendered) == 0, "[]").otherwise(_broken("[", rendered, "]", depth))


def json_price(price: Column) -> Column:
    """A price with two decimals as a number without trailing zeros, but with one decimal at least."""
    return F.regexp_replace(price.cast("decimal(18,2)").cast("string"), r"0\z", "")
