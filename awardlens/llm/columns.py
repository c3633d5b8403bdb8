"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def run(start: int, end: Column) -> Column:
    """Integers from ``start`` to ``end``; none if ``end`` is smaller."""
    return F.when(end >= start, F.sequence(F.lit(start), end)).otherwise(F.array().cast("array<int>"))
