"""Comparison helpers: results are compared as multisets of normalised rows."""

from collections import Counter
from datetime import date, datetime


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def as_counter(rows):
    return Counter(norm(tuple(r)) for r in rows)


def assert_same(actual: Counter, expected: Counter, label: str = ""):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
