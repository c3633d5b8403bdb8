"""Reading amounts written as decimal numerals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.schemas import MONEY

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, and blanks around. NaN, Infinity, hex floats,
# digit separators and type suffixes are not numerals.
DECIMAL_NUMERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_decimal_numeral(text: Column) -> Column:
    """True when ``text`` is a decimal numeral; null for null text."""
    return text.rlike(DECIMAL_NUMERAL)


def to_money(text: Column) -> Column:
    """The numeral rounded half up to cents as decimal(18,2); null if unreadable or too large."""
    return F.when(is_decimal_numeral(text), text.try_cast(MONEY))
