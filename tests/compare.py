"""Order-independent comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _rounded(row):
    out = []
    for x in row:
        if x is not None and x[0] == "n":
            out.append(("n", round(x[1], 4)))
        else:
            out.append(x)
    return tuple(out)


def assert_same_rows(actual_rows, expected_rows, columns=None):
    """Rows equal as multisets; numbers within a small tolerance."""
    a = sorted((_rounded(tuple(_norm(v) for v in r)) for r in actual_rows), key=_key)
    b = sorted((_rounded(tuple(_norm(v) for v in r)) for r in expected_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    raw_a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=lambda r: _key(_rounded(r)))
    raw_b = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=lambda r: _key(_rounded(r)))
    for i, (ra, rb) in enumerate(zip(raw_a, raw_b)):
        assert len(ra) == len(rb), f"column count differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: {ra} != {rb}"
