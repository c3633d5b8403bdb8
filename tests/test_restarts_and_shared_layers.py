"""One raw layer fed by streams, batches and compaction; incremental runs after stops and late landings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from awardlens.operators import cleaning, scoring, search, validation
from awardlens.plans import incremental, search_job
from awardlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from awardlens.sources import catalog, processed_layer, raw_layer
from awardlens.streaming import delivery


def _rows(df):
    return sorted(map(str, df.collect()))


def _ingest(spark, source, work):
    out = delivery.IngestOutputs(f"{work}/raw", f"{work}/quarantine", f"{work}/outcomes", f"{work}/checkpoint")
    delivery.run_ingest(delivery.read_delivery_stream(spark, source), out)
    return out.raw_dir


def test_streams_compaction_and_batches_share_a_layer(spark, sf0001, tmp_path):
    batches = spark.read.parquet(f"{sf0001}/delivery_batches.parquet").where("invoked_at < '2025-03-01'")
    third = F.col("batch_id") % 3
    batches.where(third == 0).write.parquet(f"{tmp_path}/source")
    raw_dir = _ingest(spark, f"{tmp_path}/source", tmp_path)
    raw_layer.compact_raw_layer(spark, raw_dir)
    batches.where(third == 1).write.mode("append").parquet(f"{tmp_path}/source")
    _ingest(spark, f"{tmp_path}/source", tmp_path)
    # All deliveries once more, a day late: only those not landed yet are new.
    late = batches.withColumn("invoked_at", F.col("invoked_at") + F.expr("INTERVAL 1 DAY"))
    raw_layer.land_events(validation.tag_records(validation.validate_route(late)), raw_dir)
    keys = ["shard", "sequence_number"]
    want = validation.tag_records(validation.validate_route(batches)).select(*keys).distinct()
    assert _rows(raw_layer.read_landed(spark, raw_dir).select(*keys)) == _rows(want)


@pytest.fixture(scope="module")
def january(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/raw_awards.parquet").where("year = 2025 and month = 1").select(*RAW_COLUMNS)


def test_incremental_run_after_a_stop_and_late_rows(spark, january, tmp_path, monkeypatch):
    raw_dir, processed = f"{tmp_path}/raw", f"{tmp_path}/processed"
    args = (spark, raw_dir, f"{tmp_path}/state", processed, f"{tmp_path}/curated")
    late = F.abs(F.hash("contract_id")) % 5 == 0
    raw_layer.write_raw_layer(january.where(~late), raw_dir)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "score_cleaned", stop)
        with pytest.raises(InterruptedError):
            incremental.run_increment(*args)

    def scored(rows):
        return _rows(scoring.anomaly_score(cleaning.clean_awards(rows)))

    assert incremental.run_increment(*args).days_read
    assert _rows(processed_layer.read_scored_layer(spark, processed)) == scored(january.where(~late))
    raw_layer.write_raw_layer(january, raw_dir)
    assert incremental.run_increment(*args).days_read
    assert _rows(processed_layer.read_scored_layer(spark, processed)) == scored(january)
    assert not incremental.run_increment(*args).days_read


def test_incremental_history_is_written_as_it_is_read(spark, tmp_path):
    """Its files follow the tasks that read the raw layer; a shuffle to one file per landing day is not needed."""
    fixed = {"award_amount": "5", "award_date": "2025-01-01", "year": 2025, "sequence_number": "1", "shard": "s"}
    rows = [tuple({**fixed, "month": 1 + i // 28, "day": 1 + i % 28}.get(c, f"{c} {i}") for c in RAW_COLUMNS) for i in range(56)]
    raw_layer.write_raw_layer(spark.createDataFrame(rows, RAW_SCHEMA), f"{tmp_path}/raw")
    args = (spark, f"{tmp_path}/raw", f"{tmp_path}/state", f"{tmp_path}/processed", f"{tmp_path}/curated")
    assert len(incremental.run_increment(*args).days_read) == 56
    assert processed_layer.read_scored_layer(spark, f"{tmp_path}/processed").count() == 56
    assert len(list((tmp_path / "state").rglob("*.parquet"))) < 56


def test_search_results_reach_the_raw_layer(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    events = search_job.search_ingest(pages, f"{tmp_path}/events", F.lit(dt.datetime(2025, 1, 1)))
    search_job.as_deliveries(spark.read.parquet(f"{tmp_path}/events")).write.parquet(f"{tmp_path}/source")
    landed = raw_layer.read_landed(spark, _ingest(spark, f"{tmp_path}/source", tmp_path))
    fields = ["contract_id", "vendor_name", "award_amount", "agency_name", "award_date", "naics_code"]
    complete = F.lit(True)
    for name in ("vendor_name", "agency_name"):
        complete = complete & F.col(name).isNotNull() & (F.col(name) != "")
    want = events.where(complete & validation.date_error(F.col("award_date")).isNull())
    assert landed.count() > 0
    assert _rows(landed.select(*fields)) == _rows(want.select(*fields))


def test_catalog_keeps_deprecated_columns(spark, tmp_path):
    # Two made-up crawls; the second no longer lists column b.
    rows = [(1, "t", "a", "int", False, 1), (1, "t", "b", "int", False, 2), (2, "t", "a", "int", False, 1)]
    crawls = spark.createDataFrame(rows, "crawl_id long, table_name string, column_name string, data_type string, is_partition boolean, position int")
    catalog.refresh_catalog(spark, crawls, f"{tmp_path}/catalog")
    stored = spark.read.parquet(f"{tmp_path}/catalog")
    assert {r.column_name: r.deprecated for r in stored.collect()} == {"a": False, "b": True}
