"""The error alarm: errors per function summed over five-minute periods, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from awardlens.schemas import ERROR_METRIC_SCHEMA
from awardlens.streaming.changelog import read_latest, read_log
from awardlens.streaming.delivery import ALARM_PERIOD, PERIOD_SECONDS, run_to_changelog

ERROR_WINDOWS_SCHEMA = StructType([
    StructField("source", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("errors", LongType()),
])


def read_error_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(ERROR_METRIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def error_window_updates(metrics: DataFrame) -> DataFrame:
    """Sum of non-null errors per source and 300-second period (0 when all are null).

    No watermark: every datapoint counts, however late, so the state keeps one
    row per source and period.
    """
    agg = metrics.groupBy("source", F.window("ts", ALARM_PERIOD).alias("w")).agg(
        F.coalesce(F.sum("errors"), F.lit(0).cast("long")).alias("errors"))
    return agg.select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")


def _state(errors, threshold: int):
    return F.when(errors > threshold, "ALARM").otherwise("OK")


def error_alarm(spark: SparkSession, metrics: DataFrame, work_dir: str, threshold: int = 5) -> DataFrame:
    """Run the alarm over everything available now; return one row per source and period."""
    run_to_changelog(error_window_updates(metrics), f"{work_dir}/updates", f"{work_dir}/checkpoint")
    latest = read_latest(spark, f"{work_dir}/updates", ERROR_WINDOWS_SCHEMA, ["source", "window_start"])
    return latest.withColumn("state", _state(F.col("errors"), threshold))


def alarm_state_changes(spark: SparkSession, work_dir: str, threshold: int = 5) -> DataFrame:
    """Every change of a period's alarm state as updates arrived (a period is OK until first seen).

    Partitioned by (source, period), so each window holds only that period's updates.
    """
    log = read_log(spark, f"{work_dir}/updates", ERROR_WINDOWS_SCHEMA)
    states = log.withColumn("state", _state(F.col("errors"), threshold))
    by_key = Window.partitionBy("source", "window_start").orderBy("epoch")
    previous = F.coalesce(F.lag("state").over(by_key), F.lit("OK"))
    return (states.withColumn("previous_state", previous)
            .where(F.col("state") != F.col("previous_state"))
            .select("source", "window_start", "window_end", "errors", "previous_state", "state", "epoch"))


def silent_functions(spark: SparkSession, metrics: DataFrame, work_dir: str) -> DataFrame:
    """Read everything available now; return the stretches of periods in which a function sent nothing."""
    run_to_changelog(error_window_updates(metrics), f"{work_dir}/updates", f"{work_dir}/checkpoint")
    return silent_periods(spark, work_dir)


def silent_periods(spark: SparkSession, work_dir: str) -> DataFrame:
    """Unbroken runs of periods without data, from the periods that the stream has stored so far.

    It may be asked for at any time, also for an alarm's ``work_dir``. The clock
    is the latest period of any function, so a silence shows as soon as another
    function reports after it, and a late datapoint shortens, splits or ends it.
    A function is judged from its own first period on.
    """
    seen = read_latest(spark, f"{work_dir}/updates", ERROR_WINDOWS_SCHEMA, ["source", "window_start"])
    now = seen.agg(F.max("window_start").alias("now"))  # one row
    following = F.lead("window_start").over(Window.partitionBy("source").orderBy("window_start"))
    gaps = seen.withColumn("following", following).crossJoin(now).select(
        "source", F.col("window_end").alias("silent_from"), F.coalesce("following", "now").alias("silent_until"),
        F.col("following").isNull().alias("ongoing")).where("silent_until > silent_from")
    seconds = F.unix_timestamp("silent_until") - F.unix_timestamp("silent_from")
    return gaps.select("source", "silent_from", "silent_until", (seconds / PERIOD_SECONDS).cast("long").alias("periods"), "ongoing")


# Expected-result SQL (DuckDB, over ``error_metrics``): every period of the calendar is looked up.
SILENT_FUNCTIONS_SQL = """
WITH p AS (SELECT DISTINCT source, CAST(floor(epoch(ts) / 300) AS BIGINT) AS n FROM error_metrics),
missing AS (
  SELECT s.source, t.n, s.last FROM (SELECT source, MIN(n) AS first, MAX(n) AS last FROM p GROUP BY source) s,
         (SELECT unnest(range((SELECT MIN(n) FROM p), (SELECT MAX(n) FROM p))) AS n) t
  WHERE t.n > s.first AND NOT EXISTS (FROM p WHERE p.source = s.source AND p.n = t.n)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY source ORDER BY n) AS run FROM missing)
SELECT source, timezone('UTC', to_timestamp(MIN(n) * 300)) AS silent_from, timezone('UTC', to_timestamp((MAX(n) + 1) * 300)) AS silent_until,
       COUNT(*) AS periods, MIN(n) > ANY_VALUE(last) AS ongoing
FROM runs GROUP BY source, run"""

# Expected-result SQL (DuckDB, over ``error_metrics``): the final result equals this batch statement.
ERROR_ALARM_SQL = """
WITH w AS (SELECT source, errors, to_timestamp(floor(epoch(ts) / 300) * 300) AS ws FROM error_metrics)
SELECT source, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       CAST(COALESCE(SUM(errors), 0) AS BIGINT) AS errors,
       CASE WHEN COALESCE(SUM(errors), 0) > 5 THEN 'ALARM' ELSE 'OK' END AS state
FROM w GROUP BY source, ws
"""
