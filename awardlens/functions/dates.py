"""Dates and times of award records. Landing dates and times are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a four-digit year and one- or two-digit month and day.
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# An ISO time of day that already carries a zone (Z or an offset).
ZONED_TIME = r"[T ][0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_ymd(text: Column) -> Column:
    """A real calendar date written ``yyyy-M-d``; null for anything else."""
    return F.when(text.rlike(YEAR_MONTH_DAY), F.call_function("try_to_date", text, F.lit("yyyy-M-d")))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text read as a UTC instant; text without a zone is taken as UTC."""
    zoned = F.when(text.rlike(ZONED_TIME), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the jobs run with a UTC session zone)."""
    return F.to_date(ts)


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``; weeks run Monday to Sunday across year ends."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def iso_week(date: Column) -> Column:
    """ISO-8601 week number (1 to 53), ignoring the year."""
    return F.weekofyear(date)
