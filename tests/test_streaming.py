"""Streaming jobs equal their batch definitions, and a restart neither loses nor repeats rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from awardlens.operators import validation
from awardlens.schemas import DELIVERY_SCHEMA
from awardlens.sources import raw_layer
from awardlens.streaming import alarms, delivery

OPEN = {"processing_timestamp", "year", "month", "day"}


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def _outputs(work):
    return delivery.IngestOutputs(f"{work}/raw", f"{work}/quarantine", f"{work}/outcomes", f"{work}/checkpoint")


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/delivery_batches.parquet")


def test_stream_landing_equals_batch_landing(spark, sf0001, batches):
    work = tempfile.mkdtemp(prefix="stream-")
    out = _outputs(work)
    delivery.run_ingest(delivery.read_delivery_stream(spark, sf0001, "delivery_batches.parquet"), out)
    streamed = raw_layer.read_landed(spark, out.raw_dir)
    landed = tempfile.mkdtemp(prefix="landed-")
    raw_layer.land_events(validation.tag_records(validation.validate_route(batches)), landed)
    assert _rows(streamed, OPEN) == _rows(raw_layer.read_landed(spark, landed), OPEN)
    rejects = delivery.read_quarantine(spark, out.quarantine_dir)
    assert rejects.count() == validation.validate_route(batches).where(~F.col("valid")).count()
    outcomes = delivery.read_outcomes(spark, out.outcomes_dir)
    assert _rows(outcomes.drop("epoch")) == _rows(validation.batch_outcomes(batches))


def test_restart_lands_nothing_twice(spark, batches):
    source = tempfile.mkdtemp(prefix="deliveries-")
    ordered = batches.withColumn("part", F.ntile(4).over(Window.orderBy("invoked_at", "batch_id")))
    parts = [ordered.where(F.col("part") == i).drop("part") for i in range(1, 5)]
    work = tempfile.mkdtemp(prefix="restart-")
    out = _outputs(work)

    def add(i):
        parts[i].coalesce(1).write.parquet(f"{source}/part{i}")
        for name in os.listdir(f"{source}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{source}/part{i}/{name}", f"{source}/deliveries-{i}.parquet")

    add(0)
    add(1)
    stream = delivery.read_delivery_stream(spark, source, "deliveries-*.parquet", max_files_per_trigger=1)
    delivery.run_ingest(stream, out)
    add(2)
    add(3)
    delivery.run_ingest(delivery.read_delivery_stream(spark, source, "deliveries-*.parquet",
                                                      max_files_per_trigger=1), out)
    delivery.run_ingest(delivery.read_delivery_stream(spark, source, "deliveries-*.parquet"), out)
    landed = raw_layer.read_landed(spark, out.raw_dir)
    keys = landed.select("shard", "sequence_number")
    assert keys.count() == keys.distinct().count()
    want = validation.tag_records(validation.validate_route(batches)).select("shard", "sequence_number").distinct()
    assert _rows(keys) == _rows(want)
    assert spark.read.parquet(out.quarantine_dir).count() == \
        validation.validate_route(batches).where(~F.col("valid")).count()


def test_final_aggregates_equal_batch(spark, sf0001, batches):
    stream = delivery.read_delivery_stream(spark, sf0001, "delivery_batches.parquet")
    routed = validation.validate_route(batches)

    counts = delivery.stream_valid_counts(spark, stream, tempfile.mkdtemp(prefix="vc-"))
    first = routed.dropDuplicates(["event_id"])
    want = (first.groupBy("shard", F.date_trunc("hour", "arrival_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)), F.count_if("valid"), F.count_if(~F.col("valid"))))
    assert _rows(counts) == _rows(want)

    dedup = delivery.stream_dedup_events(spark, stream, tempfile.mkdtemp(prefix="dd-"))
    env = validation.envelopes(batches)
    want = env.groupBy("event_id").agg(F.min(F.struct("invoked_at", "batch_id")).alias("f"), F.count(F.lit(1)))
    want = want.select("event_id", "f.batch_id", "f.invoked_at", "count(1)")
    assert _rows(dedup) == _rows(want)

    alarm = delivery.validator_reject_alarm(spark, stream, tempfile.mkdtemp(prefix="ra-"), threshold=1)
    rejected = routed.where(~F.col("valid"))
    want = (rejected.groupBy(F.window("invoked_at", "5 minutes").alias("w")).count()
            .select("w.start", "w.end", "count", F.when(F.col("count") > 1, "ALARM").otherwise("OK")))
    assert _rows(alarm) == _rows(want)


def test_error_alarm_equals_batch_and_reports_changes(spark, sf0001):
    work = tempfile.mkdtemp(prefix="alarm-")
    metrics = spark.read.parquet(f"{sf0001}/error_metrics.parquet")
    got = alarms.error_alarm(spark, alarms.read_error_stream(spark, sf0001, "error_metrics.parquet"), work,
                             threshold=2)
    want = (metrics.groupBy("source", F.window("ts", "5 minutes").alias("w"))
            .agg(F.coalesce(F.sum("errors"), F.lit(0).cast("long")).alias("e"))
            .select("source", "w.start", "w.end", "e", F.when(F.col("e") > 2, "ALARM").otherwise("OK")))
    assert _rows(got) == _rows(want)
    changes = alarms.alarm_state_changes(spark, work, threshold=2)
    assert changes.count() == got.where("state = 'ALARM'").count()


def test_alarm_threshold_is_strict(spark):
    import datetime as dt
    folder = tempfile.mkdtemp(prefix="metrics-")
    # Error datapoints made up for the test: 5 errors stay OK, 6 raise the alarm, null counts as 0.
    t0 = dt.datetime(2025, 1, 1, 0, 0, 30)
    rows = [("fn", t0, 5), ("fn", t0 + dt.timedelta(minutes=5), 5), ("fn", t0 + dt.timedelta(minutes=6), 1),
            ("fn", t0 + dt.timedelta(minutes=11), None)]
    spark.createDataFrame(rows, "source string, ts timestamp, errors long").write.parquet(f"{folder}/m")
    got = {r.window_start.minute: r for r in
           alarms.error_alarm(spark, alarms.read_error_stream(spark, f"{folder}/m"), tempfile.mkdtemp()).collect()}
    assert (got[0].errors, got[0].state) == (5, "OK")
    assert (got[5].errors, got[5].state) == (6, "ALARM")
    assert (got[10].errors, got[10].state) == (0, "OK")


def test_schema_of_delivery_source_matches_tables(batches):
    assert [f.name for f in batches.schema.fields] == DELIVERY_SCHEMA.fieldNames()
