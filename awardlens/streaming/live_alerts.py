"""Score every award event on its own as it is delivered, and store an alert if it is high-risk.

Each event is judged as if it were the only award added to the landed history,
so other delivered events never change its score. The history's totals are
stored once before the stream starts; a micro-batch joins them by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.functions import exact_mean, exceeds, week_start
from awardlens.operators import scoring, validation
from awardlens.operators.cleaning import CLEAN_AWARDS_SQL, clean_awards
from awardlens.schemas import SCORED_SCHEMA
from awardlens.sources.raw_layer import LANDED_CTE, first_landing
from awardlens.streaming.changelog import epoch_writer, read_log

EVENT_KEY = ["shard", "sequence_number"]
_SCORES = [f for f in SCORED_SCHEMA.fields if f.name not in ("contract_type", "naics_code", "ingestion_timestamp")]
ALERT_COLUMNS = [*EVENT_KEY, "contract_id", "agency_name", "vendor_name", "award_amount", "award_date", "anomaly_score",
                 "flag_award_spike", "flag_vendor_concentration", "flag_modification_inflation", "agency_90day_avg",
                 "vendor_agency_count"]
_TYPES = {f.name: f.dataType.simpleString() for f in _SCORES}
ALERT_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in ALERT_COLUMNS)


def store_history(cleaned: DataFrame, history_dir: str) -> None:
    """Totals by agency and day and by vendor, and the agencies of each vendor's weeks."""
    amount, rows = F.sum("award_amount"), F.count("*")
    cleaned.groupBy("agency_name", "award_date").agg(amount.alias("day_total"), rows.alias("day_rows")).write.parquet(f"{history_dir}/days")
    cleaned.groupBy("vendor_name").agg(amount.alias("vendor_total"), rows.alias("vendor_rows")).write.parquet(f"{history_dir}/vendors")
    weeks = cleaned.select("vendor_name", week_start(F.col("award_date")).alias("week_start"), "agency_name")
    weeks.dropna().distinct().write.parquet(f"{history_dir}/weeks")


def score_alone(events: DataFrame, history_dir: str, frame_days: int = scoring.FRAME_DAYS) -> DataFrame:
    """Cleaned events (with agency, vendor and date) with the scores each would get as the only addition to the history."""
    spark = events.sparkSession
    days, vendors, weeks = (spark.read.parquet(f"{history_dir}/{name}") for name in ("days", "vendors", "weeks"))
    frame = F.explode(F.sequence(F.date_sub("award_date", frame_days), F.col("award_date")))
    framed = (events.select("agency_name", "award_date").distinct()
              .select("agency_name", F.col("award_date").alias("event_date"), frame.alias("award_date"))
              .join(days, ["agency_name", "award_date"])
              .groupBy("agency_name", F.col("event_date").alias("award_date"))
              .agg(F.sum("day_total").alias("frame_total"), F.sum("day_rows").alias("frame_rows")))
    week = ["vendor_name", "week_start"]
    rows = (events.withColumn("week_start", week_start(F.col("award_date")))
            .join(framed, ["agency_name", "award_date"], "left")
            .join(vendors, "vendor_name", "left")
            .join(weeks.groupBy(week).agg(F.count("*").alias("agencies")), week, "left")
            .join(weeks.withColumn("known", F.lit(1)), [*week, "agency_name"], "left"))

    def with_own(total: str, own):
        return F.coalesce(total, F.lit(0)) + own

    amount = F.col("award_amount")
    rows = rows.withColumns({
        "frame_total": with_own("frame_total", amount), "frame_rows": with_own("frame_rows", F.lit(1)),
        "vendor_total": with_own("vendor_total", amount), "vendor_rows": with_own("vendor_rows", F.lit(1)),
        "vendor_agency_count": with_own("agencies", F.when(F.col("known").isNull(), 1).otherwise(0)),
    })
    flags = scoring.score_columns(
        exceeds(amount, scoring.SPIKE_FACTOR, F.col("frame_total"), F.col("frame_rows")),
        F.col("vendor_agency_count") >= scoring.MIN_AGENCIES,
        exceeds(amount, scoring.INFLATION_FACTOR, F.col("vendor_total"), F.col("vendor_rows")))
    return rows.select("*", *flags, exact_mean(F.col("frame_total"), F.col("frame_rows")).alias("agency_90day_avg"))


def run_alerts(batches: DataFrame, history_dir: str, alerts_dir: str, checkpoint_dir: str,
               min_score: int = scoring.HIGH_RISK_SCORE) -> None:
    """Judge everything delivered until now; a later run goes on from the checkpoint.

    A micro-batch that is repeated after a stop rewrites its own alerts, and an
    event delivered again raises none.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        landed = first_landing(validation.tag_records(validation.validate_route(batch)))
        events = clean_awards(landed.withColumn("award_amount", F.col("award_amount").cast("string")), carry=tuple(EVENT_KEY))
        alerts = score_alone(events, history_dir).where(F.col("anomaly_score") >= min_score).select(*ALERT_COLUMNS)
        earlier = read_log(batch.sparkSession, alerts_dir, _alert_schema(batch.sparkSession)).where(F.col("epoch") != epoch_id)
        epoch_writer(alerts_dir)(alerts.join(earlier.select(*EVENT_KEY), EVENT_KEY, "left_anti"), epoch_id)

    (batches.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def _alert_schema(spark: SparkSession):
    return spark.createDataFrame([], ALERT_SCHEMA).schema


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_log(spark, alerts_dir, _alert_schema(spark)).select(*ALERT_COLUMNS)


# Expected-result SQL (DuckDB, over ``delivery_batches`` and ``raw_awards``): every event meets the whole history.
_EVENTS_SQL = scoring.LANDED_CLEAN_SQL.replace("SELECT contract_id", "SELECT shard, sequence_number, contract_id")

LIVE_AWARD_ALERTS_SQL = f"""WITH {LANDED_CTE}, events AS ({_EVENTS_SQL}), history AS ({CLEAN_AWARDS_SQL}),
frame AS (
  SELECT e.shard, e.sequence_number, COALESCE(SUM(h.award_amount), 0) + ANY_VALUE(e.award_amount) AS total, COUNT(h.contract_id) + 1 AS n
  FROM events e LEFT JOIN history h ON h.agency_name = e.agency_name AND h.award_date BETWEEN e.award_date - 90 AND e.award_date
  GROUP BY ALL),
vendor AS (
  SELECT e.shard, e.sequence_number, COALESCE(SUM(h.award_amount), 0) + ANY_VALUE(e.award_amount) AS total, COUNT(h.contract_id) + 1 AS n,
         len(list_distinct(list_append(COALESCE(list(h.agency_name) FILTER (
           date_trunc('week', h.award_date) = date_trunc('week', e.award_date)), []), ANY_VALUE(e.agency_name)))) AS agencies
  FROM events e LEFT JOIN history h ON h.vendor_name = e.vendor_name GROUP BY ALL),
flagged AS (
  SELECT e.*, CAST(e.award_amount * f.n > 3 * f.total AS INTEGER) AS spike, CAST(v.agencies >= 3 AS INTEGER) AS concentration,
         CAST(e.award_amount * v.n > 1.5 * v.total AS INTEGER) AS inflation, CAST(f.total AS DOUBLE) / f.n AS agency_mean, v.agencies
  FROM events e JOIN frame f USING (shard, sequence_number) JOIN vendor v USING (shard, sequence_number))
SELECT shard, sequence_number, contract_id, agency_name, vendor_name, award_amount, award_date, spike + concentration + inflation AS score,
       spike, concentration, inflation, agency_mean, agencies
FROM flagged WHERE spike + concentration + inflation >= 2"""
