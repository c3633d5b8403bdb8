"""Stored tables that grow run by run, vendors under several spellings, and learned amounts."""

import datetime as dt
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from awardlens import queries
from awardlens.operators import cleaning, scoring, search, validation
from awardlens.plans import amount_model
from awardlens.schemas import CLEANED_SCHEMA
from awardlens.sources import catalog, quarantine, raw_layer
from awardlens.streaming import delivery, live_alerts


def _rows(df):
    return sorted(map(str, df.collect()))


def test_quarantine_is_the_same_in_any_number_of_runs(spark, sf0001, tmp_path):
    batches = spark.read.parquet(f"{sf0001}/delivery_batches.parquet")
    quarantine.store_rejected(batches, f"{tmp_path}/once")
    late, early = batches.where("batch_id % 2 = 0"), batches.where("batch_id % 2 = 1")
    for part in (late, early, late):
        quarantine.store_rejected(part, f"{tmp_path}/parts")
    once = quarantine.read_rejected(spark, f"{tmp_path}/once")
    assert once.count() > 0 and _rows(once) == _rows(quarantine.read_rejected(spark, f"{tmp_path}/parts"))
    again = once.select(F.monotonically_increasing_id().alias("batch_id"), F.lit("s").alias("shard_id"), F.col("first_invoked_at").alias("invoked_at"),
                        F.array(F.struct("event_id", "sequence_number", "partition_key", F.col("first_invoked_at").alias("arrival_ts"), "data")).alias("records"))
    assert _rows(validation.validate_route(again).select("event_id", "error")) == _rows(once.select("event_id", "error"))


def test_catalog_is_the_same_in_any_number_of_runs(spark, sf0001, tmp_path):
    crawls = spark.read.parquet(f"{sf0001}/crawl_snapshots.parquet")
    once = _rows(catalog.apply_crawls(spark, crawls, f"{tmp_path}/once"))
    middle = crawls.select(F.median("crawl_id")).first()[0]
    catalog.apply_crawls(spark, crawls.where(F.col("crawl_id") <= middle), f"{tmp_path}/parts")
    assert _rows(catalog.apply_crawls(spark, crawls, f"{tmp_path}/parts")) == once
    assert _rows(catalog.apply_crawls(spark, crawls, f"{tmp_path}/parts")) == once
    assert catalog.apply_crawls(spark, crawls.limit(0), f"{tmp_path}/none").count() == 0


def _awards(spark, rows):
    full = [(str(i), agency, vendor, amount, date, "A", None, None, "feed") for i, (agency, vendor, amount, date) in enumerate(rows)]
    return spark.createDataFrame(full, "contract_id string, agency_name string, vendor_name string, award_amount double, award_date date, "
                                       "contract_type string, naics_code string, ingestion_timestamp timestamp, source string").select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEANED_SCHEMA.fields])


def test_alerts_survive_batches_and_redeliveries(spark, sf0001, tmp_path):
    cleaned = cleaning.clean_awards(spark.read.parquet(f"{sf0001}/raw_awards.parquet"))
    live_alerts.store_history(cleaned, f"{tmp_path}/history")
    batches = spark.read.parquet(f"{sf0001}/delivery_batches.parquet")

    def deliver(part):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/deliveries")

    def run():
        stream = delivery.read_delivery_stream(spark, f"{tmp_path}/deliveries", max_files_per_trigger=1)
        live_alerts.run_alerts(stream, f"{tmp_path}/history", f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")

    deliver(batches.where("batch_id % 2 = 0"))
    run()
    deliver(batches.where("batch_id % 2 = 1"))
    deliver(batches.withColumn("batch_id", F.col("batch_id") + 1_000_000))
    run()
    want = queries.live_award_alerts(spark, sf0001)
    assert want.count() > 0 and _rows(live_alerts.read_alerts(spark, f"{tmp_path}/alerts")) == _rows(want)


def test_amounts_are_learned_from_older_awards_only(spark, sf001, tmp_path):
    cleaned = cleaning.clean_awards(spark.read.parquet(f"{sf001}/raw_awards.parquet")).cache()
    split = dt.date(2025, 7, 1)
    judged = amount_model.award_amount_model(spark, cleaned, f"{tmp_path}/a", split).cache()
    assert judged.count() == cleaned.where(F.col("award_date") >= split).count()
    assert judged.where("expected_amount is null or expected_amount <= 0").count() == 0
    log = F.log(F.col("award_amount").cast("double"))
    mean = cleaned.where(F.col("award_date") < split).agg(F.avg(log)).first()[0]
    error, plain = judged.agg(F.avg(F.col("surprise") ** 2), F.avg((log - mean) ** 2)).first()
    assert math.sqrt(error) <= 0.96 * math.sqrt(plain)
    dearer = cleaned.withColumn("award_amount", F.when(F.col("award_date") >= split, F.lit(5)).otherwise(F.col("award_amount")).cast("decimal(18,2)"))
    expected = lambda df: sorted((r.contract_id, r.expected_amount) for r in df.collect())
    changed = amount_model.award_amount_model(spark, dearer, f"{tmp_path}/b", split)
    assert [e for _, e in expected(changed)] == pytest.approx([e for _, e in expected(judged)])
    assert amount_model.award_amount_model(spark, cleaned, f"{tmp_path}/c", dt.date(1990, 1, 1)).count() == 0


def test_search_results_are_scored_once_landed(spark, sf0001):
    events = search.publishable_filter(search.normalize_awards(spark.read.parquet(f"{sf0001}/search_pages.parquet")))
    valid = events.where(validation.date_error(F.col("award_date")).isNull() & (F.col("agency_name") != "") & (F.col("vendor_name") != ""))
    want = scoring.anomaly_score(cleaning.clean_awards(valid.withColumn("award_amount", F.col("award_amount").cast("string"))))
    found = queries.search_to_scores(spark, sf0001)
    assert want.count() > 0 and _rows(found.drop("ingestion_timestamp")) == _rows(want.drop("ingestion_timestamp"))


def test_compaction_leaves_compact_partitions_alone(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/raw_awards.parquet").where("year = 2025 and month = 3")
    raw_dir = f"{tmp_path}/raw"
    raw_layer.write_raw_layer(rows, raw_dir)
    assert raw_layer.scattered_partitions(spark, raw_dir, 1 << 27).count() == 0
    files = lambda: {r.path: r.modificationTime for r in spark.read.format("binaryFile").load(raw_dir).select("path", "modificationTime").collect()}
    before = files()
    raw_layer.compact_raw_layer(spark, raw_dir)
    assert files() == before
