"""Baselines over dates that slide: agencies in any seven days, and an agency's typical amount.

Both are computed from one row for each vendor or agency and date, so that the
windows and merges grow with the calendar and not with the number of awards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from awardlens.operators.cleaning import CLEAN_AWARDS_SQL

SKETCH_SIZE = 800  # a rank is off by more than a hundredth about once in 10**12 sketches; up to 800 values are exact


def vendor_any_week_agencies(cleaned: DataFrame, min_agencies: int = 3, span_days: int = 7) -> DataFrame:
    """Per vendor and award date, the most distinct agencies in any ``span_days`` days that hold the date.

    An agency counts for a vendor in every span that starts up to six days
    before one of its awards. Overlapping stretches of such starts are merged, so
    each agency is counted once, and their ends change the running number of
    agencies. ``span_start`` is the earliest span with the largest number.
    """
    reach = span_days - 1
    dated = cleaned.where("vendor_name IS NOT NULL AND award_date IS NOT NULL")
    dates = dated.select("vendor_name", "agency_name", F.unix_date("award_date").alias("day")).distinct()
    own = Window.partitionBy("vendor_name", "agency_name").orderBy("day")
    opens = F.coalesce(F.col("day") - F.lag("day").over(own) > reach, F.lit(True))
    closes = F.coalesce(F.lead("day").over(own) - F.col("day") > reach, F.lit(True))
    known = F.col("agency_name").isNotNull()
    dates = dates.withColumns({"opens": F.when(known & opens, 1).otherwise(0), "closes": F.when(known & closes, -1).otherwise(0)})

    def turn(day, change, asked: bool):
        return F.struct(day.alias("start"), change.alias("change"), F.lit(asked).alias("asked"))

    turns = F.array(turn(F.col("day") - reach, F.col("opens"), True), turn(F.col("day") + 1, F.col("closes"), False))
    turned = (dates.select("vendor_name", F.inline(turns)).groupBy("vendor_name", "start")
              .agg(F.sum("change").alias("change"), F.max("asked").alias("asked")))
    vendor = Window.partitionBy("vendor_name").orderBy("start")
    counted = turned.withColumn("agencies", F.sum("change").over(vendor.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max(F.struct("agencies", (-F.col("start")).alias("from"))).over(vendor.rangeBetween(0, reach))
    found = counted.withColumn("best", best).where("asked")
    return found.select(
        "vendor_name", F.date_from_unix_date(F.col("start") + reach).alias("award_date"), F.col("best.agencies").alias("max_agencies"),
        F.date_from_unix_date(-F.col("best.from")).alias("span_start"), (F.col("best.agencies") >= min_agencies).alias("concentrated"))


def agency_rolling_median(cleaned: DataFrame, frame_days: int = 90) -> DataFrame:
    """Per agency and award date, the number of awards and their median amount over the frame ending that day.

    Each agency's day is summed up once in a quantile sketch of bounded size. A
    frame merges the sketches of its days, so its cost does not depend on how
    many awards they hold. A null date's frame is the agency's null-dated awards.
    """
    cents = (F.col("award_amount") * 100).cast("long")
    days = cleaned.groupBy("agency_name", "award_date").agg(
        F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"), F.count("*").alias("rows"))
    frames = F.when(F.col("award_date").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence("award_date", F.date_add("award_date", frame_days)))
    spread = days.select("agency_name", "award_date", F.explode(frames).alias("frame"), "sketch", "rows")
    framed = spread.groupBy("agency_name", F.col("frame").alias("award_date")).agg(
        F.max(F.col("award_date").eqNullSafe(F.col("frame"))).alias("present"),
        F.sum("rows").alias("awards"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    median = F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("decimal(20,0)") / 100
    return framed.where("present").select("agency_name", "award_date", "awards", median.cast("decimal(18,2)").alias("median_amount"))


# Expected-result SQL (DuckDB, over ``raw_awards``): each of the seven spans counted on its own.
VENDOR_ANY_WEEK_AGENCIES_SQL = f"""WITH dated AS (
  SELECT DISTINCT vendor_name, agency_name, award_date FROM ({CLEAN_AWARDS_SQL}) WHERE vendor_name IS NOT NULL AND award_date IS NOT NULL),
spans AS (
  SELECT DISTINCT vendor_name, award_date, award_date - CAST(b AS INTEGER) AS span_start FROM dated, range(7) t(b)),
counted AS (
  SELECT s.vendor_name, s.award_date, s.span_start, COUNT(DISTINCT d.agency_name) AS n
  FROM spans s JOIN dated d ON d.vendor_name = s.vendor_name AND d.award_date BETWEEN s.span_start AND s.span_start + 6
  GROUP BY ALL)
SELECT vendor_name, award_date, n AS max_agencies, span_start, n >= 3 AS concentrated
FROM counted QUALIFY row_number() OVER (PARTITION BY vendor_name, award_date ORDER BY n DESC, span_start) = 1"""
