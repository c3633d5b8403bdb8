"""Streaming jobs over delivery batches read from a folder of Parquet files.

Landing (``stream_ingest``) decodes and validates each envelope, tags the valid
events and lands them in the raw layer exactly as a batch landing does, so both
can feed one layer, and it can be compacted in between. A replayed micro-batch
rewrites its own rows; rejected envelopes and per-batch counts are written
under ``epoch=`` folders, which a replay overwrites too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from awardlens.operators import validation
from awardlens.schemas import DELIVERY_SCHEMA
from awardlens.sources.raw_layer import land_events
from awardlens.streaming.changelog import epoch_writer, read_latest, read_log

PERIOD_SECONDS = 300
ALARM_PERIOD = f"{PERIOD_SECONDS} seconds"


def read_delivery_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery batches arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class IngestOutputs:
    raw_dir: str
    quarantine_dir: str
    outcomes_dir: str
    checkpoint_dir: str


def _land_batch(out: IngestOutputs):
    write_rejects, write_outcomes = epoch_writer(out.quarantine_dir), epoch_writer(out.outcomes_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        routed = validation.validate_route(batch, keep_empty=True).persist()
        land_events(validation.tag_records(routed), out.raw_dir)
        write_rejects(validation.quarantine(routed), epoch_id)
        write_outcomes(validation.count_outcomes(routed), epoch_id)
        routed.unpersist()
    return write


def start_ingest(batches: DataFrame, out: IngestOutputs, available_now: bool = True) -> StreamingQuery:
    """Start landing the stream; every envelope is validated once for all three outputs."""
    writer = batches.writeStream.foreachBatch(_land_batch(out)).option("checkpointLocation", out.checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_ingest(batches: DataFrame, out: IngestOutputs) -> None:
    """Process everything available now and stop; restarting later resumes from the checkpoint."""
    start_ingest(batches, out).awaitTermination()


# ------------------------------------------------------------------ final-result aggregations

VALID_COUNTS_SCHEMA = StructType([
    StructField("shard", StringType()), StructField("hour_start", TimestampType()),
    StructField("envelopes", LongType()), StructField("valid", LongType()), StructField("rejected", LongType()),
])

FIRST_DELIVERY_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("first_batch_id", LongType()),
    StructField("first_invoked_at", TimestampType()), StructField("deliveries", LongType()),
])

REJECT_WINDOWS_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("errors", LongType()),
])


def valid_counts_updates(batches: DataFrame) -> DataFrame:
    """Distinct events per shard and arrival hour, split into valid and rejected (update mode)."""
    routed = validation.validate_route(batches).dropDuplicates(["event_id"])
    return (routed.groupBy("shard", F.date_trunc("hour", "arrival_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.count_if(F.col("valid")).alias("valid"),
                 F.count_if(~F.col("valid")).alias("rejected")))


def first_delivery_updates(batches: DataFrame) -> DataFrame:
    """Per event id: its earliest delivery (by invocation time, then batch id) and delivery count."""
    env = validation.envelopes(batches)
    agg = env.groupBy("event_id").agg(
        F.min(F.struct(F.col("invoked_at"), F.col("batch_id"))).alias("first"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("event_id", F.col("first.batch_id").alias("first_batch_id"),
                      F.col("first.invoked_at").alias("first_invoked_at"), "deliveries")


def reject_window_updates(batches: DataFrame) -> DataFrame:
    """Rejected envelopes per 300-second period of delivery time (each delivery counts)."""
    routed = validation.validate_route(batches).where(~F.col("valid"))
    agg = routed.groupBy(F.window("invoked_at", ALARM_PERIOD).alias("w")).agg(F.count(F.lit(1)).alias("errors"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")


def run_to_changelog(updates: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run a streaming aggregation over everything available now into an epoch changelog."""
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(epoch_writer(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_valid_counts(spark: SparkSession, batches: DataFrame, work_dir: str) -> DataFrame:
    run_to_changelog(valid_counts_updates(batches), f"{work_dir}/updates", f"{work_dir}/checkpoint")
    return read_latest(spark, f"{work_dir}/updates", VALID_COUNTS_SCHEMA, ["shard", "hour_start"])


def stream_dedup_events(spark: SparkSession, batches: DataFrame, work_dir: str) -> DataFrame:
    run_to_changelog(first_delivery_updates(batches), f"{work_dir}/updates", f"{work_dir}/checkpoint")
    return read_latest(spark, f"{work_dir}/updates", FIRST_DELIVERY_SCHEMA, ["event_id"])


def validator_reject_alarm(spark: SparkSession, batches: DataFrame, work_dir: str, threshold: int = 5) -> DataFrame:
    run_to_changelog(reject_window_updates(batches), f"{work_dir}/updates", f"{work_dir}/checkpoint")
    latest = read_latest(spark, f"{work_dir}/updates", REJECT_WINDOWS_SCHEMA, ["window_start"])
    return latest.select("window_start", "window_end", "errors",
                         F.when(F.col("errors") > threshold, "ALARM").otherwise("OK").alias("state"))


QUARANTINE_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("position", IntegerType()), StructField("event_id", StringType()),
    StructField("shard", StringType()), StructField("sequence_number", StringType()),
    StructField("invoked_at", TimestampType()), StructField("payload", StringType()),
    StructField("error", StringType()),
])

OUTCOMES_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("shard_id", StringType()), StructField("records", LongType()),
    StructField("success_count", LongType()), StructField("error_count", LongType()),
])



# Expected-result SQL (DuckDB, over ``delivery_batches``): the final results equal these batch statements.

STREAM_VALID_COUNTS_SQL = f"""WITH {validation.ENVELOPES_CTE}, firsts AS (
  SELECT shard, arrival_ts, error,
         row_number() OVER (PARTITION BY event_id ORDER BY batch_id, position) AS rn
  FROM routed)
SELECT shard, date_trunc('hour', arrival_ts) AS hour_start, COUNT(*) AS envelopes,
       COUNT(*) FILTER (WHERE error IS NULL) AS valid, COUNT(*) FILTER (WHERE error IS NOT NULL) AS rejected
FROM firsts WHERE rn = 1 GROUP BY ALL"""

STREAM_DEDUP_EVENTS_SQL = f"""WITH {validation.ENVELOPES_CTE}
SELECT event_id, arg_min(batch_id, (invoked_at, batch_id)) AS first_batch_id,
       timezone('UTC', min(invoked_at)) AS first_invoked_at, COUNT(*) AS deliveries
FROM decoded GROUP BY event_id"""

VALIDATOR_REJECT_ALARM_SQL = f"""WITH {validation.ENVELOPES_CTE}, w AS (
  SELECT to_timestamp(floor(epoch(invoked_at) / 300) * 300) AS ws FROM routed WHERE error IS NOT NULL)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       COUNT(*) AS errors, CASE WHEN COUNT(*) > 5 THEN 'ALARM' ELSE 'OK' END AS state
FROM w GROUP BY ws"""


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All rejected envelopes written by the lander, with the micro-batch (``epoch``) that wrote them."""
    return read_log(spark, quarantine_dir, QUARANTINE_SCHEMA)


def read_outcomes(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Per-delivery success and error counts written by the lander."""
    return read_log(spark, outcomes_dir, OUTCOMES_SCHEMA)
