"""Ordered validation rules turned into one ``CASE WHEN`` chain.

A rule list is a sequence of ``(condition, code, message)``; the first rule
whose condition holds decides the row.  A null condition counts as not
failing, so a rule can rely on columns that earlier rules already vetted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def first_failure(rules) -> tuple[Column, Column]:
    """Return ``(code, message)`` columns of the first failing rule, null if none."""
    code = None
    message = None
    for cond, rule_code, rule_message in rules:
        hit = F.coalesce(cond, F.lit(False))
        if code is None:
            code = F.when(hit, _lit(rule_code))
            message = F.when(hit, _lit(rule_message))
        else:
            code = code.when(hit, _lit(rule_code))
            message = message.when(hit, _lit(rule_message))
    return code, message


def numbered(template: str, index: Column) -> Column:
    """Message with ``{i}`` replaced by an integer column."""
    head, _, tail = template.partition("{i}")
    return F.concat(F.lit(head), index.cast("string"), F.lit(tail))


def is_blank(col: Column) -> Column:
    """True for null or the empty string (a single space is present)."""
    return col.isNull() | (col == F.lit(""))
