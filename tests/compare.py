"""Comparing a Spark result with rows from another engine, ignoring row order.

Rows are sorted on a coarse form (floats rounded) and then compared value by
value, floats with a relative tolerance.
"""

from __future__ import annotations

import math


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.5e}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, other_rows, rel: float = 1e-9):
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in other_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert _same(x, y, rel), f"first difference: {x} != {y}"
