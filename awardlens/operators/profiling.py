"""Profiles of the award data: sketches for very large volumes and audits of the raw layer.

The approximate aggregates are mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles): every task builds a partial
sketch and only sketches are shuffled, so a group holding a third of all rows
never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions import parse_iso_utc, parse_ymd, utc_date
from awardlens.schemas import RAW_COLUMNS

# Relative accuracy of the quantile summaries: 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def distinct_vendors_per_agency_approx(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per agency: exact row count and approximate number of distinct vendors."""
    return cleaned.groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("vendor_name", rsd).alias("vendors"))


def agency_amount_quantiles(cleaned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per agency: row count and approximate median, 90th and 99th percentile amounts."""
    q = F.percentile_approx("award_amount", [0.5, 0.9, 0.99], accuracy)
    return (cleaned.groupBy("agency_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("agency_name", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_vendors(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``share`` of all cleaned awards, with their row counts.

    Counts are exact: a per-vendor count is itself a partial aggregate (one row
    per vendor per task before the shuffle), and the total is a scalar subquery.
    """
    total = cleaned.select(F.count(F.lit(1))).scalar()
    per_vendor = cleaned.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("approx_rows"))
    return per_vendor.where(F.col("approx_rows") >= F.lit(share) * total)


def ingest_latency_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per shard and landing date: latencies from arrival to landing, with approximate quantiles."""
    arrived = parse_iso_utc(F.col("ingestion_timestamp"))
    landed = parse_iso_utc(F.col("processing_timestamp"))
    latency = (F.unix_micros(landed) - F.unix_micros(arrived)) / F.lit(1e6)
    rows = (raw.select("shard", utc_date(landed).alias("landing_date"), latency.alias("latency"))
            .where(F.col("latency").isNotNull()))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("shard", "landing_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("shard", "landing_date", "rows", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))


def duplicate_contracts(raw: DataFrame) -> DataFrame:
    """Award ids with more than one raw row: copies, distinct versions and distinct amount texts.

    Two-level aggregation: identical rows collapse per version first, so a hot
    id reaches the second level as one row per version, not per copy.
    """
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("contract_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("award_amount").alias("distinct_amounts"))
            .where(F.col("rows") > 1))


def late_arrivals(raw: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per landing date: rows, rows landed more than ``lag_days`` after their award date, rows dated
    after landing, and the largest lag in days."""
    landing = utc_date(parse_iso_utc(F.col("processing_timestamp")))
    award = parse_ymd(F.col("award_date"))
    rows = raw.select(landing.alias("landing_date"), F.datediff(landing, award).alias("lag"))
    return (rows.where(F.col("landing_date").isNotNull()).groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > lag_days).alias("late_rows"),
                 F.count_if(F.col("lag") < 0).alias("future_rows"),
                 F.max("lag").alias("max_lag_days")))


def raw_partition_inventory(raw: DataFrame) -> DataFrame:
    """Per landing partition: rows, distinct awards, first and last landing time text."""
    return raw.groupBy("year", "month", "day", "shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("contract_id").alias("distinct_contracts"),
        F.min("processing_timestamp").alias("first_processed"),
        F.max("processing_timestamp").alias("last_processed"))


def shard_load(batches: DataFrame) -> DataFrame:
    """Per shard and UTC delivery date: deliveries, envelopes, distinct partition keys, largest batch.

    Partition keys are de-duplicated inside each batch row before exploding,
    and the distinct count is a partial aggregate per task.
    """
    per_batch = batches.select(
        "shard_id", utc_date(F.col("invoked_at")).alias("delivery_date"),
        F.coalesce(F.size("records"), F.lit(0)).alias("n"),
        F.array_distinct(F.transform("records", lambda r: r["partition_key"])).alias("keys"))
    counts = per_batch.groupBy("shard_id", "delivery_date").agg(
        F.count(F.lit(1)).alias("batches"), F.sum(F.col("n").cast("long")).alias("envelopes"),
        F.max("n").alias("max_batch_size"))
    keys = (per_batch.select("shard_id", "delivery_date", F.explode("keys").alias("k"))
            .groupBy("shard_id", "delivery_date").agg(F.count_distinct("k").alias("partition_keys")))
    return (counts.join(keys, ["shard_id", "delivery_date"], "left")
            .select("shard_id", "delivery_date", "batches", "envelopes",
                    F.coalesce(F.col("partition_keys"), F.lit(0).cast("long")).alias("partition_keys"),
                    "max_batch_size"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

DUPLICATE_CONTRACTS_SQL = """
WITH versions AS (
  SELECT contract_id, award_amount, COUNT(*) AS copies
  FROM raw_awards
  GROUP BY contract_id, vendor_name, award_amount, agency_name, award_date, contract_type, naics_code,
           ingestion_timestamp, source, pipeline_version, validation_status, processing_timestamp,
           year, month, day, shard, sequence_number)
SELECT contract_id, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       COUNT(DISTINCT award_amount) AS distinct_amounts
FROM versions GROUP BY contract_id HAVING SUM(copies) > 1
"""

RAW_PARTITION_INVENTORY_SQL = """
SELECT year, month, day, shard, COUNT(*) AS rows, COUNT(DISTINCT contract_id) AS distinct_contracts,
       MIN(processing_timestamp) AS first_processed, MAX(processing_timestamp) AS last_processed
FROM raw_awards GROUP BY year, month, day, shard
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT CAST(TRY_CAST(processing_timestamp AS TIMESTAMP) AS DATE) AS landing_date,
         CASE WHEN regexp_full_match(award_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(award_date, '%Y-%m-%d') AS DATE) END AS award_day
  FROM raw_awards)
SELECT landing_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE landing_date - award_day > 30) AS late_rows,
       COUNT(*) FILTER (WHERE landing_date - award_day < 0) AS future_rows,
       CAST(MAX(landing_date - award_day) AS INTEGER) AS max_lag_days
FROM r WHERE landing_date IS NOT NULL GROUP BY landing_date
"""

SHARD_LOAD_SQL = """
WITH b AS (
  SELECT shard_id, CAST(timezone('UTC', invoked_at) AS DATE) AS delivery_date, batch_id,
         CAST(COALESCE(len(records), 0) AS INTEGER) AS n, records
  FROM delivery_batches),
keys AS (
  SELECT shard_id, delivery_date, COUNT(DISTINCT k) AS partition_keys
  FROM (SELECT shard_id, delivery_date, unnest(list_transform(records, lambda r: r.partition_key)) AS k FROM b)
  GROUP BY shard_id, delivery_date)
SELECT b.shard_id, b.delivery_date, COUNT(*) AS batches, CAST(SUM(n) AS BIGINT) AS envelopes,
       COALESCE(MAX(k.partition_keys), 0) AS partition_keys, MAX(n) AS max_batch_size
FROM b LEFT JOIN keys k ON k.shard_id = b.shard_id AND k.delivery_date = b.delivery_date
GROUP BY b.shard_id, b.delivery_date
"""
