"""Learn what awards normally cost, and measure how far newer awards depart from it.

The expected amount is a product: the usual amount of all awards, times a
factor for the award's agency, vendor, industry, type and month. Each factor is
learned from what the ones before it leave unexplained, and drawn towards 1
where few awards support it, so rare and unknown values change little. The
model is a small table for each factor; learning is one aggregate for each.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ALL = "all_awards"
FACTORS = [_ALL, "agency_name", "vendor_name", "naics_code", "contract_type", "award_month"]


def _described(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns({_ALL: F.lit(""), "award_month": F.month("award_date").cast("string")})


def _with_factor(rows: DataFrame, model_dir: str, name: str) -> DataFrame:
    """Add the logarithm of one stored factor to ``expected_log``. Without a model, no rows are left."""
    stored = rows.sparkSession.read.parquet(f"{model_dir}/{name}")
    joined = rows.join(stored, F.col(name) == F.col("value"), "inner" if name == _ALL else "left")
    return joined.withColumn("expected_log", F.col("expected_log") + F.coalesce("effect", F.lit(0.0))).drop("value", "effect")


def learn_amounts(cleaned: DataFrame, model_dir: str, weight: int = 20) -> None:
    """Learn all factors from ``cleaned`` awards and store them under ``model_dir``.

    A factor counts in full only if far more than ``weight`` awards support it.
    """
    rows = _described(cleaned).select(*FACTORS, F.log(F.col("award_amount").cast("double")).alias("log"), F.lit(0.0).alias("expected_log"))
    for name in FACTORS:
        support = F.count("*") + (0 if name == _ALL else weight)
        effect = F.sum(F.col("log") - F.col("expected_log")) / support
        known = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(effect.alias("effect"))
        known.write.mode("overwrite").parquet(f"{model_dir}/{name}")
        rows = _with_factor(rows, model_dir, name)


def amount_surprises(cleaned: DataFrame, model_dir: str) -> DataFrame:
    """Each award with its expected amount and ``surprise``, the logarithm of actual over expected."""
    rows = _described(cleaned).withColumn("expected_log", F.lit(0.0))
    for name in FACTORS:
        rows = _with_factor(rows, model_dir, name)
    actual = F.log(F.col("award_amount").cast("double"))
    return rows.select(
        "contract_id", "agency_name", "vendor_name", "contract_type", "naics_code", "award_date", "award_amount",
        F.exp("expected_log").alias("expected_amount"), (actual - F.col("expected_log")).alias("surprise"))


def award_amount_model(spark: SparkSession, cleaned: DataFrame, model_dir: str, split: _dt.date = _dt.date(2025, 7, 1)) -> DataFrame:
    """Learn from the awards dated before ``split`` and judge the others; awards without a date are in neither."""
    learn_amounts(cleaned.where(F.col("award_date") < F.lit(split)), model_dir)
    return amount_surprises(cleaned.where(F.col("award_date") >= F.lit(split)), model_dir)
