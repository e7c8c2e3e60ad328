"""Comparison of Spark results with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or as sequences when `ordered`); doubles to 10 significant digits."""
    a, e = normalized(actual), normalized(expected)
    if ordered:
        assert a == e
    else:
        missing = Counter(e) - Counter(a)
        extra = Counter(a) - Counter(e)
        assert not missing and not extra, f"missing {list(missing)[:5]}, extra {list(extra)[:5]}"


def plan_text(df) -> str:
    """The physical plan as `DataFrame.explain()` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
