"""Column expressions shared by the award jobs (all JVM-side, no Python UDFs)."""

from awardlens.functions.dates import iso_week, parse_iso_utc, parse_ymd, utc_date, week_start
from awardlens.functions.numerals import DECIMAL_NUMERAL, is_decimal_numeral, to_money
from awardlens.functions.ratios import exact_mean, exceeds, half_up_pct, half_up_ratio

__all__ = [
    "DECIMAL_NUMERAL", "exact_mean", "exceeds", "half_up_pct", "half_up_ratio", "is_decimal_numeral",
    "iso_week", "parse_iso_utc", "parse_ymd", "to_money", "utc_date", "week_start",
]
