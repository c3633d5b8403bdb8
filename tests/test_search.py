"""Search responses: unnesting, normalising, publishing filter, envelopes and page outcomes.

The response bodies below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from awardlens.operators import search
from awardlens.schemas import SEARCH_PAGE_SCHEMA

FETCHED = dt.datetime(2025, 6, 1, 23, 30, tzinfo=dt.timezone.utc)


def body(results, **extra):
    return json.dumps({"limit": 100, "results": results, "page_metadata": {"page": 1, "total": 3}, **extra})


FULL = {"Award ID": "X1", "Recipient Name": "Vendor", "Award Amount": 10737527.7, "Awarding Agency": "Agency",
        "Award Date": "2025-05-01", "Contract Award Type": "A", "NAICS Code": "541511", "internal_id": 7}
PAGES = [
    (1, FETCHED, 1, 200, body([
        FULL,
        {"Award ID": "X2", "Award Amount": "12.5", "Award Date": "", "period_of_performance_start_date": "2025-04-02",
         "NAICS Code": 541512},
        {"Award ID": None, "Award Amount": 5},
        {"Award ID": "X4", "Award Amount": 0, "Recipient Name": None},
        {"Award ID": " ", "Award Amount": "n/a"},
        {"Award ID": "X6", "Award Amount": -3, "action_date": "2025-03-03"},
        {"Award ID": 123, "Award Amount": 7},
    ])),
    (2, FETCHED + dt.timedelta(days=1), 2, 200, body([], messages=[])),
    (3, FETCHED, 3, 200, '{"limit": 100, "results": [{"Award ID": "X1"'),
    (4, FETCHED, 4, 500, None),
    (5, FETCHED, 5, 429, body([FULL])),
    (6, FETCHED, 6, 200, json.dumps({"detail": "error"})),
    (7, FETCHED, 7, 200, json.dumps([FULL])),
    (8, FETCHED + dt.timedelta(days=1), 8, 200, body([dict(FULL, **{"Award Amount": 99.0})])),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, SEARCH_PAGE_SCHEMA)


def test_unnest_keeps_text(pages):
    rows = {(r.page_id, r.result_index): r for r in search.response_unnest(pages).collect()}
    assert sorted(rows) == [(1, i) for i in range(7)] + [(5, 0), (8, 0)]
    assert rows[(1, 0)].award_amount == "10737527.7"
    assert rows[(1, 1)].naics_code == "541512"
    assert rows[(1, 2)].award_id is None and rows[(1, 2)].recipient_name is None


def test_normalize_defaults(pages):
    clock = F.lit(dt.datetime(2025, 6, 2, 0, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    rows = {(r.page_id, r.result_index): r for r in search.normalize_awards(pages, clock).collect()}
    x1, x2, x3, x4, x5, x6, x7 = (rows[(1, i)] for i in range(7))
    assert x1.award_amount == 10737527.7 and x1.award_date == "2025-05-01"
    assert x1.source == "public-award-search" and x1.ingestion_timestamp == "2025-06-02T00:00:00.000000"
    assert x2.vendor_name == "" and x2.award_amount == 12.5 and x2.award_date == "2025-04-02"
    assert x2.naics_code == "541512"
    assert x3.contract_id is None and x3.agency_name == ""
    assert x4.vendor_name is None and x4.award_amount == 0.0
    assert x5.award_amount == 0.0
    assert x6.award_date == "2025-03-03"
    assert x7.contract_id == "123"
    assert rows[(1, 2)].award_date == "2025-06-01"  # no date at all: the UTC fetch date


def test_publishable(pages):
    kept = search.publishable_filter(search.normalize_awards(pages))
    assert sorted((r.page_id, r.result_index) for r in kept.collect()) == [(1, 0), (1, 1), (1, 6), (5, 0), (8, 0)]


def test_encode_then_decode_is_identity(pages):
    events = search.publishable_filter(search.normalize_awards(pages)).cache()
    encoded = search.envelope_encode(events)
    assert all(r.partition_key is not None for r in encoded.collect())
    decoded = search.envelope_decode_events(encoded)
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, events.collect()))
    one = json.loads(encoded.where("page_id = 1 and result_index = 1").first().data.decode("utf-8"))
    assert set(one) == {"contract_id", "vendor_name", "award_amount", "agency_name", "award_date",
                        "contract_type", "naics_code", "ingestion_timestamp", "source"}
    events.unpersist()


def test_dedup_prefers_latest_fetch(pages):
    rows = {r.contract_id: r for r in search.search_award_dedup(pages).collect()}
    assert rows["X1"].last_page_id == 8 and rows["X1"].award_amount == 99.0
    assert rows["X1"].pages_seen == 3


def test_page_outcomes(pages):
    rows = {r.fetch_date: r for r in search.search_page_outcomes(pages).collect()}
    day1 = rows[dt.date(2025, 6, 1)]
    assert (day1.pages, day1.ok_pages, day1.empty_pages, day1.malformed_pages, day1.error_pages) == (6, 1, 1, 2, 2)
    assert (day1.results, day1.publishable) == (7, 4)
    day2 = rows[dt.date(2025, 6, 2)]
    assert (day2.pages, day2.ok_pages, day2.empty_pages, day2.results, day2.publishable) == (2, 1, 1, 1, 1)


def test_award_search_pages(spark, sf001):
    from awardlens.operators.cleaning import clean_awards
    cleaned = clean_awards(spark.read.parquet(f"{sf001}/raw_awards.parquet")).cache()
    first = search.award_search(cleaned, limit=10).collect()
    second = search.award_search(cleaned, limit=10, page=2).collect()
    both = search.award_search(cleaned, limit=20).collect()
    assert first + second == both
    assert all(a.award_amount >= b.award_amount for a, b in zip(both, both[1:]))
    assert search.award_search(cleaned, page=10_000).count() == 0
    cleaned.unpersist()
