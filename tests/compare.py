"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(got_rows, want_rows) -> None:
    got, want = multiset(got_rows), multiset(want_rows)
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    assert got == want, f"extra={extra} missing={missing}"
