"""Payloads made up for the test: malformed ones are rejected, and values keep their text."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from awardlens.operators import search, validation

EVENT = {"contract_id": "A1", "vendor_name": "V", "award_amount": 5, "agency_name": "G", "award_date": "2025-01-02",
         "ingestion_timestamp": "2025-01-02T00:00:00"}
GOOD = json.dumps(EVENT)


def batches(spark, payloads):
    data = [("s:1", "1", "G", None, base64.b64encode(p.encode()).decode()) for p in payloads]
    envelope = "event_id string, sequence_number string, partition_key string, arrival_ts timestamp, data string"
    return spark.createDataFrame([(1, "s", None, data)], f"batch_id long, shard_id string, invoked_at timestamp, records array<struct<{envelope.replace(' ', ':').replace(',:', ',')}>>")


@pytest.fixture(scope="module")
def routed(spark):
    def route(*payloads):
        return sorted(validation.validate_route(batches(spark, payloads)).collect(), key=lambda r: r.position)
    return route


def test_only_whole_objects_decode(routed):
    malformed = [GOOD + "] trailing", GOOD + "]", GOOD + "} trailing", GOOD + '},"v":{"a":1', GOOD + "],[" + GOOD, "{1:2}", '{"a" 1}',
                 "{'a': 1}", '{"a": 01}', GOOD[:-1], "[" + GOOD + "]", "null", "5", ""]
    for row in routed(*malformed):
        assert (row.valid, row.error, row.decode_ok) == (False, "Decode error", False), malformed[row.position]
    assert [r.error for r in routed(GOOD, f" {GOOD}\n", '{"x": NaN}', "{}")] == [
        None, None, "Missing required field: contract_id", "Missing required field: contract_id"]


@pytest.mark.parametrize("value,text", [
    ("[1,2]", "[1,2]"), ('{"x":1.50}', '{"x":1.50}'), ('[{"a":[-1.5E+3,"7",NaN]},true]', '[{"a":[-1.5E+3,"7",NaN]},true]'),
    ("12.50", "12.50"), ('"12.50"', "12.50"), ('"[1,2]"', "[1,2]"), ("true", "true"), ('"a\\"1"', 'a"1'), ("null", None),
    ("123456789012345678901234567890.10", "123456789012345678901234567890.10")])
def test_values_keep_their_text(routed, value, text):
    (row,) = routed(GOOD[:-1] + f', "contract_type": {value}}}')
    assert row.valid and row.f.contract_type == text


def test_filters_on_verdicts_hold_no_json_parse(spark):
    df = validation.reject_summary(validation.validate_route(batches(spark, [GOOD])))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    assert plan.count("from_json") <= 6


def test_search_results_keep_their_text(spark):
    bodies = ['{"results": [{"Award ID": "A", "Award Amount": 1.50, "NAICS Code": [1, {"y": 2.0}]}], "limit": 1}', '{"results": 5}', '{"results": "x"}', '{"results": []}',
              '{"results": [{"Award ID": "A"}]}] more', '{"results": null}']
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "page_id long, http_status int, body string").withColumn("fetched_at", F.current_timestamp())
    assert [(r.page_id, r.award_id, r.award_amount, r.naics_code) for r in search.response_unnest(pages).collect()] == [(0, "A", "1.50", '[1,{"y":2.0}]')]
    (row,) = search.search_page_outcomes(pages).collect()
    assert (row.ok_pages, row.empty_pages, row.malformed_pages, row.publishable) == (1, 4, 1, 1)
