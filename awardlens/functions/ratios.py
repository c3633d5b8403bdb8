"""Exact means, comparisons and half-up rounding without floating-point drift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def exact_mean(total: Column, count: Column) -> Column:
    """The double nearest to ``total / count``, from exact cents; null when count is 0."""
    return F.try_divide((total * 100).cast(_WIDE).cast("double"), (count * 100).cast("double"))


def exceeds(amount: Column, factor: float | int | Decimal, total: Column, count: Column) -> Column:
    """``amount > factor * (total / count)``, exactly, as ``amount * count > factor * total``.

    Works in decimals, so a tie such as an amount of exactly three times the mean
    is never flagged by rounding. False (not null) when any input is null.
    """
    factor_lit = F.lit(Decimal(str(factor)))
    return F.coalesce(amount * count.cast("decimal(20,0)") > factor_lit * total, F.lit(False))


def half_up_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two places, as double (integer arithmetic)."""
    num = part.cast("long") * 20000 + whole.cast("long")
    return (F.call_function("div", num, whole.cast("long") * 2) / F.lit(100.0)).cast("double")


def half_up_ratio(amount: Column, total: Column, count: Column) -> Column:
    """``amount / (total / count)`` rounded half up to two places; null when the mean is 0.

    ``amount`` and ``total`` are cent-exact decimals, so the ratio is
    ``amount * count / total`` and its half-up rounding is an integer division
    on unscaled cents.
    """
    a = (amount * 100).cast(_WIDE)
    t = (total * 100).cast(_WIDE)
    n = count.cast(_WIDE)
    num = a * n * 200 + t
    den = t * 2
    return F.when(t != 0, F.call_function("div", num, den).cast("double") / F.lit(100.0))
