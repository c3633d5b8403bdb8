"""Column functions: numerals, dates, exact comparisons, half-up rounding and number spelling."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from awardlens.functions import (exceeds, half_up_pct, half_up_ratio, iso_week, parse_iso_utc, parse_ymd,
                                 to_money, week_start)
from awardlens.functions.json_text import json_object


def _one(spark, expr, schema, *values):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_money_rounds_half_up_and_rejects_non_numerals(spark):
    got = _one(spark, to_money(F.col("s")), "s string",
               "1.005", "0.125", " 12.5 ", "1.250000e+06", "+5", ".5", "5.", "-0.004",
               "NaN", "Infinity", "1_000", "12d", "0x1p3", "1,000", "", None, "1e30")
    assert got == [Decimal("1.01"), Decimal("0.13"), Decimal("12.50"), Decimal("1250000.00"), Decimal("5.00"),
                   Decimal("0.50"), Decimal("5.00"), Decimal("0.00"), None, None, None, None, None, None, None,
                   None, None]


def test_dates(spark):
    got = _one(spark, parse_ymd(F.col("s")), "s string",
               "2024-5-7", "2024-05-07", "2025-02-30", "2024-005-01", "05/05/2025", "2024-05-07T00:00:00", None)
    assert got == [dt.date(2024, 5, 7), dt.date(2024, 5, 7), None, None, None, None, None]
    ts = _one(spark, parse_iso_utc(F.col("s")), "s string", "2023-01-03T22:56:25.992590", "2023-01-03T22:56:25",
              "2023-01-03T22:56:25Z", "bad")
    assert ts[:3] == [dt.datetime(2023, 1, 3, 22, 56, 25, 992590), dt.datetime(2023, 1, 3, 22, 56, 25),
                      dt.datetime(2023, 1, 3, 22, 56, 25)]
    assert ts[3] is None


def test_weeks(spark):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2024, 1, 1)]
    assert _one(spark, week_start(F.col("d")), "d date", *days) == [
        dt.date(2024, 12, 30), dt.date(2024, 12, 30), dt.date(2025, 1, 6), dt.date(2024, 1, 1)]
    assert _one(spark, iso_week(F.col("d")), "d date", *days) == [1, 1, 2, 1]


def test_exceeds_is_exact_and_strict(spark):
    df = spark.createDataFrame([(Decimal("30.00"), Decimal("40.00"), 4), (Decimal("30.01"), Decimal("40.00"), 4),
                                (Decimal("15.00"), Decimal("20.00"), 2), (None, Decimal("1.00"), 1)],
                               "a decimal(18,2), t decimal(28,2), n long")
    got = [r[0] for r in df.select(exceeds(F.col("a"), 3, F.col("t"), F.col("n"))).collect()]
    assert got == [False, True, False, False]
    got = [r[0] for r in df.select(exceeds(F.col("a"), 1.5, F.col("t"), F.col("n"))).collect()]
    assert got == [True, True, False, False]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 5)], "k long, n long")
    assert [r[0] for r in df.select(half_up_pct(F.col("k"), F.col("n"))).collect()] == [12.5, 33.33, 66.67, 0.0, 100.0]
    money = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"), 1), (Decimal("10.05"), Decimal("2.00"), 1),
                                   (Decimal("2.00"), Decimal("3.00"), 1)], "a decimal(18,2), t decimal(28,2), n long")
    assert [r[0] for r in money.select(half_up_ratio(F.col("a"), F.col("t"), F.col("n"))).collect()] == [
        None, 5.03, 0.67]


@pytest.mark.parametrize("value,want", [
    ("12.50", "12.50"), ("1E3", "1E3"), ("0.00001", "0.00001"), ("1234567890123456.78", "1234567890123456.78"),
    ('"3E10"', "3E10"), ('"1.5E7 \\" 2"', '1.5E7 " 2'), ("-7", "-7"), ("true", "true"), ("null", None), ("NaN", "NaN"),
])
def test_json_values_keep_their_text(spark, value, want):
    text = f'{{"a 1": -Infinity, "v": {value}, "w": [1, 2]}}'
    assert _one(spark, json_object(F.col("s"))["v"], "s string", text) == [want]


@pytest.mark.parametrize("value", ["01", "1.", "1 2", "--1", "1x"])
def test_malformed_numbers_are_no_json(spark, value):
    assert _one(spark, json_object(F.col("s")), "s string", f'{{"v": {value}}}') == [None]


def test_long_json_strings(spark):
    assert _one(spark, F.length(json_object(F.col("s"))["v"]), "s string", '{"v": "' + 'a\\n' * 200_000 + '"}') == [400_000]
