"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 10):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, digits: int = 10):
    """Multiset equality with floats compared to ``digits`` significant digits."""
    a, e = normalize(actual, digits), normalize(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
