"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function reads its input tables from ``tables_dir`` (one Parquet dataset
per table name), runs the job as Spark DataFrame operations and returns the
result as a DataFrame, without collecting it. Jobs that write layers write them
under a fresh folder in the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from awardlens.operators import changes, cleaning, profiling, rate_shifts, scoring, search, sliding, validation
from awardlens.plans import amount_model, backtest, search_job
from awardlens.plans.scoring_job import ScoringRun, run_scoring
from awardlens.schemas import SCORED_COLUMNS
from awardlens.session import apply_job_conf, fresh_dir
from awardlens.sources import catalog, processed_layer, quarantine, raw_layer, vendor_sketches
from awardlens.sources.tables import read_table, stream_source
from awardlens.streaming import alarms, delivery, live_alerts


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "raw_awards")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_awards(_raw(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.anomaly_score(_cleaned(spark, tables_dir))


# ------------------------------------------------------------------ cleaning

def clean_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned awards; rows before and after cleaning are counted as observed metrics of the run."""
    return cleaning.clean_awards(_raw(spark, tables_dir), observation=Observation("clean_awards_counts"))


def raw_award_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every award (resent and amended awards count once), with its sequence number."""
    return cleaning.latest_award_versions(_raw(spark, tables_dir))


# ------------------------------------------------------------------ scoring

def agency_rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned award with its agency's mean amount over the 91 award dates ending on its date."""
    return scoring.agency_rolling_avg(_cleaned(spark, tables_dir))


def agency_rolling_avg_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned award with its agency's mean over all dates (the literal first form of rule 1's baseline)."""
    return scoring.agency_rolling_avg_as_written(_cleaned(spark, tables_dir))


def vendor_avg_award(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned award with its vendor's mean over all of the vendor's awards."""
    return scoring.vendor_avg_award(_cleaned(spark, tables_dir))


def vendor_week_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct awarding agencies per vendor and Monday-to-Sunday week."""
    return scoring.vendor_week_agencies(_cleaned(spark, tables_dir))


def vendor_week_agencies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agencies per vendor and week from HyperLogLog++ sketches, for very large volumes."""
    return scoring.vendor_week_agencies_approx(_cleaned(spark, tables_dir))


def vendor_week_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned award with the distinct-agency count of its vendor's week (0 without vendor or date)."""
    return scoring.vendor_week_join(_cleaned(spark, tables_dir))


def vendor_week_join_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal weekly join: year-less week numbers joined on vendor alone, repeating awards."""
    return scoring.vendor_week_join_as_written(_cleaned(spark, tables_dir))


def rule_award_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1: flag awards above three times their agency's 90-day mean."""
    return scoring.rule_award_spike(_cleaned(spark, tables_dir))


def rule_vendor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 2: flag awards whose vendor won from three or more agencies in the week."""
    return scoring.rule_vendor_concentration(_cleaned(spark, tables_dir))


def rule_modification_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3: flag awards above one and a half times their vendor's mean."""
    return scoring.rule_modification_inflation(_cleaned(spark, tables_dir))


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned award scored on the three rules, as the fourteen processed columns."""
    return _scored(spark, tables_dir)


def anomaly_score_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from the literal first form of the rules (all-time agency mean, vendor-only weekly join)."""
    return scoring.anomaly_score_as_written(_cleaned(spark, tables_dir))


def high_risk_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-risk awards (score 2 or more): the curated layer's rows."""
    return scoring.high_risk_filter(_scored(spark, tables_dir))


def flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards that became high-risk, or ceased to be, since the scoring run of 1 December 2025."""
    return changes.flag_changes(_raw(spark, tables_dir))


def daily_flag_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landing day, how many of the awards landed until then a scoring run would have flagged."""
    return backtest.daily_flag_backtest(_raw(spark, tables_dir))


def vendor_any_week_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and award date, the most distinct agencies within any seven days around it."""
    return sliding.vendor_any_week_agencies(_cleaned(spark, tables_dir))


def agency_rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency and award date, the awards of the last 90 days and their median amount."""
    return sliding.agency_rolling_median(_cleaned(spark, tables_dir))


def anomaly_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of dates in which an agency's share of high-risk awards stayed the same."""
    return rate_shifts.anomaly_rate_shifts(_scored(spark, tables_dir))


def agency_shared_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores daily summaries of each agency's vendors; returns how many vendors every two agencies share."""
    out = fresh_dir(spark, "vendor_summaries")
    vendor_sketches.add_vendor_summaries(_cleaned(spark, tables_dir), out)
    return vendor_sketches.agency_shared_vendors(spark, out)


def award_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an award's amount between its successive landings."""
    return changes.award_amendments(_raw(spark, tables_dir))


def award_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns usual award amounts from older awards; returns newer ones with how far they depart from it."""
    return amount_model.award_amount_model(spark, _cleaned(spark, tables_dir), fresh_dir(spark, "amount_model"))


# ------------------------------------------------------------------ reports


# ------------------------------------------------------------------ deliveries and validation

def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "delivery_batches")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered envelopes unnested and decoded (base64, UTF-8, JSON) with shard and sequence number."""
    return validation.decode_envelopes(_batches(spark, tables_dir)).select(
        "batch_id", "position", "event_id", "shard", "sequence_number", "partition_key", "arrival_ts",
        "payload", "decode_ok")


def validate_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered envelope's verdict: valid, or its first failing check.

    Verdicts are stored once; those with ``valid=false`` are the quarantine, with the rejected payloads.
    """
    out = fresh_dir(spark, "verdicts")
    routed = validation.validate_route(_batches(spark, tables_dir))
    payload = F.when(~F.col("valid"), F.col("payload")).alias("payload")
    stored = routed.select("batch_id", "position", "event_id", "shard", "sequence_number", "invoked_at", payload, "error", "valid")
    stored.write.partitionBy("valid").parquet(out)
    return spark.read.schema(stored.schema).parquet(out).select("batch_id", "position", "event_id", "valid", "error")


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first missing or empty required field of each decoded event."""
    return validation.validate_required(_batches(spark, tables_dir))


def validate_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount check of each decoded event."""
    return validation.validate_amount(_batches(spark, tables_dir))


def validate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The award date check of each decoded event."""
    return validation.validate_date(_batches(spark, tables_dir))


def tag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid delivered events with the pipeline's tags, ready to land."""
    tagged = validation.tag_records(validation.validate_route(_batches(spark, tables_dir)))
    return tagged.drop("shard", "sequence_number")


def batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: envelopes, landed and failed."""
    return validation.batch_outcomes(_batches(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected envelopes per reason: deliveries and distinct events."""
    return validation.reject_summary(validation.validate_route(_batches(spark, tables_dir)))


# ------------------------------------------------------------------ search responses

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "search_pages")


def response_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored search responses as one row per returned award, fields kept as text."""
    return search.response_unnest(_pages(spark, tables_dir))


def normalize_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search result renamed and defaulted into the nine-field award event."""
    return search.normalize_awards(_pages(spark, tables_dir))


def publishable_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised events with a non-empty award id and a positive amount."""
    return search.publishable_filter(search.normalize_awards(_pages(spark, tables_dir)))


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable events as UTF-8 JSON bytes keyed by agency."""
    return search.envelope_encode(search.publishable_filter(search.normalize_awards(_pages(spark, tables_dir))))


def search_award_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per award id among publishable search results, with how often it was seen."""
    return search.search_award_dedup(_pages(spark, tables_dir))


def search_page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day: stored responses by outcome, results and publishable results."""
    return search.search_page_outcomes(_pages(spark, tables_dir))


def award_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of last month's awards of the chosen types, largest first (as the search service pages them)."""
    return search.award_search(_cleaned(spark, tables_dir))


# ------------------------------------------------------------------ layers

def _score_into(spark: SparkSession, raw: DataFrame, name: str) -> ScoringRun:
    out = fresh_dir(spark, name)
    return run_scoring(spark, raw, f"{out}/processed", f"{out}/curated", run_log_dir=f"{out}/runs")


def score_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the raw awards, writes processed and curated layers, returns the processed rows."""
    run = _score_into(spark, _raw(spark, tables_dir), "score_awards")
    return processed_layer.read_scored_layer(spark, run.processed_dir)


def processed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the scored awards as the processed layer, registers it as ``contracts`` and reads it back."""
    out = fresh_dir(spark, "processed")
    processed_layer.write_scored_layer(_scored(spark, tables_dir), out)
    return processed_layer.register_contracts(spark, out)


def curated_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the high-risk awards as the curated layer (cleared when there are none) and reads it back."""
    out = fresh_dir(spark, "curated")
    processed_layer.write_curated_layer(_scored(spark, tables_dir), out)
    return processed_layer.read_scored_layer(spark, out)


def processed_scan(spark: SparkSession, tables_dir: str, start: _dt.date = _dt.date(2025, 1, 1),
                   end: _dt.date = _dt.date(2025, 3, 31)) -> DataFrame:
    """Writes the processed layer, then reads only the award dates in range (partition pruning)."""
    out = fresh_dir(spark, "processed")
    processed_layer.write_scored_layer(_scored(spark, tables_dir), out)
    return processed_layer.read_scored_layer(spark, out, start, end)


def _land_deliveries(spark: SparkSession, batches: DataFrame) -> str:
    raw_dir = fresh_dir(spark, "raw")
    routed = validation.validate_route(batches).persist()  # validated once for both outputs
    raw_layer.land_events(validation.tag_records(routed), raw_dir)
    validation.quarantine(routed).write.parquet(fresh_dir(spark, "quarantine"))
    routed.unpersist()
    return raw_dir


def raw_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the valid delivered events as JSON by landing day and shard; returns the read-back."""
    return raw_layer.read_landed(spark, _land_deliveries(spark, _batches(spark, tables_dir)))


def ingest_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the deliveries, then scores everything landed; returns the processed rows."""
    raw_dir = _land_deliveries(spark, _batches(spark, tables_dir))
    run = _score_into(spark, raw_layer.read_raw_layer(spark, raw_dir), "ingest_and_score")
    return processed_layer.read_scored_layer(spark, run.processed_dir)


def search_to_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the stored search responses' awards, lands them as deliveries and scores everything landed."""
    events = fresh_dir(spark, "award_events")
    search_job.search_ingest(_pages(spark, tables_dir), events)
    raw_dir = _land_deliveries(spark, search_job.as_deliveries(spark.read.parquet(events)))
    run = _score_into(spark, raw_layer.read_raw_layer(spark, raw_dir), "search_to_scores")
    return processed_layer.read_scored_layer(spark, run.processed_dir)


def quarantine_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every rejected delivered event with its error and data; returns each one once."""
    out = fresh_dir(spark, "quarantine")
    quarantine.store_rejected(_batches(spark, tables_dir), out)
    return quarantine.read_rejected(spark, out)


# ------------------------------------------------------------------ streaming

def _delivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return delivery.read_delivery_stream(spark, *stream_source(spark, tables_dir, "delivery_batches"))


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the delivery stream (restartable); returns the landed rows read back."""
    work = fresh_dir(spark, "stream_ingest")
    out = delivery.IngestOutputs(f"{work}/raw", f"{work}/quarantine", f"{work}/outcomes", f"{work}/checkpoint")
    delivery.run_ingest(_delivery_stream(spark, tables_dir), out)
    return raw_layer.read_landed(spark, out.raw_dir)


def stream_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivered events per shard and arrival hour, valid and rejected, from the delivery stream."""
    return delivery.stream_valid_counts(spark, _delivery_stream(spark, tables_dir), fresh_dir(spark, "valid_counts"))


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered event's first delivery and delivery count, from the delivery stream."""
    return delivery.stream_dedup_events(spark, _delivery_stream(spark, tables_dir), fresh_dir(spark, "dedup_events"))


def validator_reject_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected envelopes per five-minute period of deliveries, with the alarm state."""
    return delivery.validator_reject_alarm(spark, _delivery_stream(spark, tables_dir), fresh_dir(spark, "reject_alarm"))


def error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per function and five-minute period from the error stream, with the alarm state."""
    apply_job_conf(spark)
    metrics = alarms.read_error_stream(spark, *stream_source(spark, tables_dir, "error_metrics"))
    return alarms.error_alarm(spark, metrics, fresh_dir(spark, "error_alarm"))


def error_alarm_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the error alarm over the stream and returns every change of a period's alarm state."""
    apply_job_conf(spark)
    work = fresh_dir(spark, "error_alarm")
    alarms.error_alarm(spark, alarms.read_error_stream(spark, *stream_source(spark, tables_dir, "error_metrics")), work)
    return alarms.alarm_state_changes(spark, work)


def silent_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of five-minute periods in which a function sent no error datapoints, from the error stream."""
    apply_job_conf(spark)
    metrics = alarms.read_error_stream(spark, *stream_source(spark, tables_dir, "error_metrics"))
    return alarms.silent_functions(spark, metrics, fresh_dir(spark, "silent_functions"))


def live_award_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores each delivered award against the landed history as it arrives; returns the high-risk ones."""
    work = fresh_dir(spark, "live_alerts")
    live_alerts.store_history(_cleaned(spark, tables_dir), f"{work}/history")
    live_alerts.run_alerts(_delivery_stream(spark, tables_dir), f"{work}/history", f"{work}/alerts", f"{work}/checkpoint")
    return live_alerts.read_alerts(spark, f"{work}/alerts")


# ------------------------------------------------------------------ profiles and audits

def distinct_vendors_per_agency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: rows and approximate distinct vendors."""
    return profiling.distinct_vendors_per_agency_approx(_cleaned(spark, tables_dir))


def agency_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: rows and approximate median, 90th and 99th percentile amounts."""
    return profiling.agency_amount_quantiles(_cleaned(spark, tables_dir))


def top_vendors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors holding at least one percent of all cleaned awards."""
    return profiling.top_vendors(_cleaned(spark, tables_dir))


def ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and landing day: arrival-to-landing latency quantiles."""
    return profiling.ingest_latency_quantiles(_raw(spark, tables_dir))


def duplicate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award ids with several raw rows: copies, distinct versions and distinct amounts."""
    return profiling.duplicate_contracts(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows landed long after their award date or before it."""
    return profiling.late_arrivals(_raw(spark, tables_dir))


def raw_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing partition: rows, distinct awards, first and last landing time."""
    return profiling.raw_partition_inventory(_raw(spark, tables_dir))


def shard_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and delivery day: deliveries, envelopes, partition keys and the largest batch."""
    return profiling.shard_load(_batches(spark, tables_dir))


# ------------------------------------------------------------------ search ingest, catalog, upserts

def search_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the stored search responses' events to a fresh event stream; returns them as published."""
    return search_job.search_ingest(_pages(spark, tables_dir), fresh_dir(spark, "award_events"))


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, changed and deprecated between successive catalog crawls."""
    apply_job_conf(spark)
    return catalog.refresh_catalog(spark, read_table(spark, tables_dir, "crawl_snapshots"), fresh_dir(spark, "catalog"))


def catalog_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog after all crawls: every column ever listed, vanished ones marked deprecated."""
    apply_job_conf(spark)
    return catalog.apply_crawls(spark, read_table(spark, tables_dir, "crawl_snapshots"), fresh_dir(spark, "catalog"))
