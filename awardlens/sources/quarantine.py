"""The quarantine table: rejected events with their error and original data.

The table holds every rejected envelope of every delivery, by batch and
position, so storing a delivery again adds nothing. Reading it gives each
event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.validation import ENVELOPES_CTE, validate_route
from awardlens.session import path_exists

_PLACE = ["batch_id", "position"]


def store_rejected(batches: DataFrame, table_dir: str) -> None:
    """Validate delivery batches and append the rejected envelopes that the table does not hold yet."""
    spark = batches.sparkSession
    rejected = validate_route(batches).where(~F.col("valid")).select(
        *_PLACE, "invoked_at", "event_id", "data", "error", "sequence_number", "partition_key").dropDuplicates(_PLACE)
    if path_exists(spark, table_dir):
        stored = spark.read.schema(rejected.schema).parquet(table_dir).select(*_PLACE)
        rejected = rejected.join(stored, _PLACE, "left_anti")
    rejected.write.mode("append").parquet(table_dir)


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct (event id, data) with its error, its first delivery and how often it was delivered."""
    first = F.min(F.struct("invoked_at", *_PLACE, "sequence_number", "partition_key")).alias("first")
    found = spark.read.parquet(table_dir).groupBy("event_id", "data").agg(
        first, F.min("error").alias("error"), F.count("*").alias("deliveries"))
    return found.select(
        "event_id", "data", "error", "first.sequence_number", "first.partition_key",
        F.col("first.batch_id").alias("first_batch_id"), F.col("first.invoked_at").alias("first_invoked_at"), "deliveries")


# Expected-result SQL (DuckDB, over ``delivery_batches``).
QUARANTINE_STORE_SQL = f"""WITH {ENVELOPES_CTE}, rejected AS (
  SELECT r.event_id, r.records_data AS data, r.error, r.sequence_number, r.partition_key, r.batch_id, r.invoked_at,
         row_number() OVER (PARTITION BY r.event_id, r.records_data ORDER BY r.invoked_at, r.batch_id, r.position) AS n,
         COUNT(*) OVER (PARTITION BY r.event_id, r.records_data) AS deliveries
  FROM (SELECT v.*, e.r.data AS records_data FROM routed v JOIN env e USING (batch_id, position) WHERE v.error IS NOT NULL) r)
SELECT event_id, data, error, sequence_number, partition_key, batch_id AS first_batch_id,
       timezone('UTC', invoked_at) AS first_invoked_at, deliveries
FROM rejected WHERE n = 1"""
