"""Comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    """Comparable form of a result value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def assert_same_rows(spark_df, duck_result):
    cols, rows = duck_result
    got = rows_of(spark_df, cols)
    want = sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
