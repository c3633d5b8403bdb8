"""Stored daily summaries of who won from whom, to tell for any period how many vendors agencies share.

One summary for each agency and award date: a theta sketch of its vendors, of
bounded size. Sketches of several days merge into that of a period, and two
agencies' sketches give the number of vendors that they share. A vendor counts
once however often it is added, so new awards only need a further summary of
their own; nothing stored is read or rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.cleaning import CLEAN_AWARDS_SQL

LOG_ENTRIES = 14  # 16,384 entries a sketch: numbers are off by about 0.8 % of the vendors of either agency


def add_vendor_summaries(cleaned: DataFrame, summaries_dir: str) -> None:
    """Add the summaries of ``cleaned`` awards to those stored; awards added again change no answer."""
    known = cleaned.where("agency_name IS NOT NULL AND vendor_name IS NOT NULL AND award_date IS NOT NULL")
    days = known.groupBy("agency_name", "award_date").agg(F.theta_sketch_agg("vendor_name", LOG_ENTRIES).alias("vendors"))
    days.write.mode("append").parquet(summaries_dir)


def agency_shared_vendors(spark: SparkSession, summaries_dir: str, from_date: _dt.date | None = None, to_date: _dt.date | None = None) -> DataFrame:
    """For every two agencies with awards in the period (both ends included), the vendors of either and of both.

    Reads only summaries of the period. The result has one row for each pair by
    definition; each agency enters it as one sketch.
    """
    days = spark.read.parquet(summaries_dir)
    days = days.where(F.col("award_date") >= F.lit(from_date)) if from_date else days
    days = days.where(F.col("award_date") <= F.lit(to_date)) if to_date else days
    agencies = days.groupBy("agency_name").agg(F.theta_union_agg("vendors", LOG_ENTRIES).alias("vendors"))
    a, b = (agencies.select(F.col("agency_name").alias(f"agency_{side}"), F.col("vendors").alias(side)) for side in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", LOG_ENTRIES))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, F.col("agency_a") < F.col("agency_b")).select("agency_a", "agency_b", either.alias("vendors_either"), F.least(both, either).alias("shared_vendors"))


# The exact numbers (DuckDB, over ``raw_awards``), for all dates.
AGENCY_SHARED_VENDORS_SQL = f"""WITH won AS (
  SELECT DISTINCT agency_name, vendor_name FROM ({CLEAN_AWARDS_SQL}) WHERE agency_name IS NOT NULL AND vendor_name IS NOT NULL AND award_date IS NOT NULL),
agencies AS (SELECT agency_name, list(vendor_name) AS v FROM won GROUP BY ALL)
SELECT a.agency_name AS agency_a, b.agency_name AS agency_b, len(list_distinct(a.v || b.v)) AS vendors_either, len(list_intersect(a.v, b.v)) AS shared_vendors
FROM agencies a JOIN agencies b ON a.agency_name < b.agency_name"""
