"""Writing and reading the raw, processed, curated and warehouse layers; incremental runs and upserts.

Inputs are the landings of a few months from the small and odd tables, so each
test writes a modest number of partition folders.
"""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from awardlens.operators import cleaning, scoring, validation
from awardlens.plans import incremental
from awardlens.plans.scoring_job import run_scoring
from awardlens.schemas import RAW_COLUMNS, SCORED_COLUMNS
from awardlens.sources import processed_layer, raw_layer


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw_small(spark, sf0001, odd):
    window = (F.col("year") == 2025) & (F.col("month") <= 3)
    small = spark.read.parquet(f"{sf0001}/raw_awards.parquet").where(window)
    odd_rows = spark.read.parquet(f"{odd}/raw_awards.parquet").where(window & (F.col("day") <= 10))
    return small.unionByName(odd_rows).select(*RAW_COLUMNS).cache()


@pytest.fixture(scope="module")
def scored_small(raw_small):
    return scoring.anomaly_score(cleaning.clean_awards(raw_small)).cache()


def test_processed_round_trip_and_rerun(spark, scored_small):
    path = tempfile.mkdtemp(prefix="processed-")
    processed_layer.write_scored_layer(scored_small, path)
    processed_layer.write_scored_layer(scored_small, path)
    back = processed_layer.read_scored_layer(spark, path)
    assert back.columns == SCORED_COLUMNS
    assert _rows(back) == _rows(scored_small)


def test_processed_scan_prunes_partitions(spark, scored_small):
    import datetime as dt
    path = tempfile.mkdtemp(prefix="processed-")
    processed_layer.write_scored_layer(scored_small, path)
    start, end = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    scan = processed_layer.read_scored_layer(spark, path, start, end)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(award_date" in plan
    want = scored_small.where(F.col("award_date").between(start, end))
    assert _rows(scan) == _rows(want)


def test_curated_layer_and_clearing(spark, scored_small):
    path = tempfile.mkdtemp(prefix="curated-")
    assert processed_layer.write_curated_layer(scored_small, path)
    assert _rows(processed_layer.read_scored_layer(spark, path)) == _rows(scored_small.where("anomaly_score >= 2"))
    assert not processed_layer.write_curated_layer(scored_small, path, min_score=4)
    assert processed_layer.read_scored_layer(spark, path).count() == 0
    assert not glob.glob(f"{path}/**/*.parquet", recursive=True)


def test_scoring_job_counts(spark, raw_small):
    out = tempfile.mkdtemp(prefix="score-")
    run = run_scoring(spark, raw_small, f"{out}/p", f"{out}/c")
    cleaned = cleaning.clean_awards(raw_small)
    assert run.raw_rows == raw_small.count()
    assert run.cleaned_rows == cleaned.count() == run.scored_rows
    assert run.anomalous_rows == processed_layer.read_scored_layer(spark, f"{out}/c").count()
    again = run_scoring(spark, raw_small, f"{out}/p", f"{out}/c")
    assert again.scored_rows == run.scored_rows
    assert processed_layer.read_scored_layer(spark, f"{out}/p").count() == run.scored_rows


def test_raw_layer_round_trip_and_compaction(spark, raw_small):
    path = tempfile.mkdtemp(prefix="raw-")
    (raw_small.repartition(16).select(*[c for c in RAW_COLUMNS if c not in ("year", "month", "day")],
                                      F.col("year").cast("string").alias("year"),
                                      F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
                                      F.lpad(F.col("day").cast("string"), 2, "0").alias("day"))
     .write.mode("overwrite").option("ignoreNullFields", "false")
     .partitionBy("year", "month", "day", "shard").json(path))
    assert glob.glob(f"{path}/year=2025/month=01/day=*/shard=*")
    before = len(glob.glob(f"{path}/**/*.json", recursive=True))
    assert _rows(raw_layer.read_raw_layer(spark, path)) == _rows(raw_small)
    compacted = raw_layer.compact_raw_layer(spark, path)
    after = len(glob.glob(f"{path}/**/*.json", recursive=True))
    assert after < before
    assert _rows(compacted) == _rows(raw_small)
    assert _rows(raw_layer.compact_raw_layer(spark, path)) == _rows(raw_small)


def test_incremental_runs_equal_full_scoring(spark, raw_small):
    work = tempfile.mkdtemp(prefix="incr-")
    raw_layer.write_raw_layer(raw_small, f"{work}/raw")
    args = (spark, f"{work}/raw", f"{work}/state", f"{work}/p", f"{work}/c")
    runs = incremental.run_in_steps(*args, runs=3)
    assert len([r for r in runs if r.days_read]) >= 3
    read = [d for r in runs for d in r.days_read]
    assert len(read) == len(set(read)) == len(incremental.landing_days(spark, f"{work}/raw"))
    full = scoring.anomaly_score(cleaning.clean_awards(raw_small))
    assert _rows(processed_layer.read_scored_layer(spark, f"{work}/p")) == _rows(full)
    assert not incremental.run_increment(*args).days_read


def test_landing_deliveries_is_idempotent(spark, sf0001):
    batches = spark.read.parquet(f"{sf0001}/delivery_batches.parquet")
    path = tempfile.mkdtemp(prefix="landed-")
    tagged = validation.tag_records(validation.validate_route(batches))
    raw_layer.land_events(tagged, path)
    first = _rows(raw_layer.read_landed(spark, path))
    raw_layer.land_events(tagged, path)
    assert _rows(raw_layer.read_landed(spark, path)) == first
    keys = {(r[0], r[1]) for r in first}
    assert len(keys) == len(first)
    assert len(first) == tagged.select("shard", "sequence_number").distinct().count()
    # Landing the deliveries in two runs keeps the first run's rows in shared partitions.
    halves = tempfile.mkdtemp(prefix="landed-")
    early = batches.where(F.col("batch_id") % 2 == 0)
    late = batches.where(F.col("batch_id") % 2 == 1)
    for part in (early, late):
        raw_layer.land_events(validation.tag_records(validation.validate_route(part)), halves)
    assert _rows(raw_layer.read_landed(spark, halves)) == first
