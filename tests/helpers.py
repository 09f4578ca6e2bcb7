"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    fixed = tuple(repr(v) for v in row if not isinstance(v, float))
    floats = tuple(round(v, 6) for v in row if isinstance(v, float) and not math.isnan(v))
    return fixed, floats


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compare two row lists as multisets (or in order), floats with tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x} != {y}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                        f"row {i} col {j}: {x} != {y}\n{ra}\n{re_}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
