"""Comparison helpers for Spark results and pandas expectations."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pandas as pd


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return (v + 0).normalize() if v == v else None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return norm(v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df_or_pdf, cols):
    if hasattr(df_or_pdf, "toPandas"):
        records = [tuple(r[c] for c in cols) for r in df_or_pdf.select(*cols).collect()]
    else:
        records = list(df_or_pdf[cols].itertuples(index=False, name=None))
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(actual, expected, cols):
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    if a != e:
        sa, se = set(a), set(e)
        only_a = sorted(sa - se, key=repr)[:5]
        only_e = sorted(se - sa, key=repr)[:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; only actual: {only_a}; only expected: {only_e}")
