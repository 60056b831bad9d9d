"""Helpers to compare a Spark result with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_same_rows(spark_rows, ref_rows, digits: int = 9):
    a, b = as_multiset(spark_rows, digits), as_multiset(ref_rows, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs reference {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
