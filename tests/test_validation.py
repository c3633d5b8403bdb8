"""Validator verdicts for one envelope per rejection path, plus per-batch counts.

All award events below are made up for the test.
"""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from awardlens.operators import validation
from awardlens.schemas import DELIVERY_SCHEMA

VALID = {
    "contract_id": "C1", "vendor_name": "Vendor One", "award_amount": 1250.5, "agency_name": "Agency",
    "award_date": "2025-05-05", "contract_type": "A", "naics_code": "541511",
    "ingestion_timestamp": "2025-05-06T10:00:00.000001", "source": "public-award-search",
}


def changed(**kw):
    event = dict(VALID)
    for key, value in kw.items():
        if value is _ABSENT:
            event.pop(key)
        else:
            event[key] = value
    return json.dumps(event)


_ABSENT = object()

MISSING = "Missing required field: {}"
EMPTY = "Empty value for required field: {}"

CASES = [
    ("valid", json.dumps(VALID), None),
    ("optional absent", changed(naics_code=_ABSENT, contract_type=_ABSENT), None),
    ("vendor absent", changed(vendor_name=_ABSENT), MISSING.format("vendor_name")),
    ("agency null", changed(agency_name=None), EMPTY.format("agency_name")),
    ("agency empty", changed(agency_name=""), EMPTY.format("agency_name")),
    ("agency blank", changed(agency_name=" "), None),
    ("field order", changed(contract_id="", vendor_name=_ABSENT), EMPTY.format("contract_id")),
    ("ingestion empty", changed(ingestion_timestamp=""), EMPTY.format("ingestion_timestamp")),
    ("amount zero", changed(award_amount=0), validation.INVALID_AMOUNT),
    ("amount negative", changed(award_amount=-5), validation.INVALID_AMOUNT),
    ("amount text", changed(award_amount="12.5"), None),
    ("amount exponent text", changed(award_amount=" 1e3 "), None),
    ("amount n/a", changed(award_amount="n/a"), validation.NOT_A_NUMBER),
    ("amount grouped", changed(award_amount="1,000"), validation.NOT_A_NUMBER),
    ("amount nan text", changed(award_amount="nan"), validation.NOT_A_NUMBER),
    ("amount inf text", changed(award_amount="inf"), validation.NOT_A_NUMBER),
    ("amount underscores", changed(award_amount="1_000"), validation.NOT_A_NUMBER),
    ("amount boolean", changed(award_amount=True), validation.NOT_A_NUMBER),
    ("amount NaN token", changed(award_amount=float("nan")), validation.NOT_A_NUMBER),
    ("amount Infinity token", changed(award_amount=float("inf")), validation.NOT_A_NUMBER),
    ("date not real", changed(award_date="2026-02-30"), validation.INVALID_DATE),
    ("date slashes", changed(award_date="05/05/2026"), validation.INVALID_DATE),
    ("date with time", changed(award_date="2026-05-05T00:00:00"), validation.INVALID_DATE),
    ("date unpadded", changed(award_date="2026-5-5"), None),
    ("date number", changed(award_date=20260505), validation.INVALID_DATE),
    ("amount and date bad", changed(award_amount="n/a", award_date="bad"), validation.NOT_A_NUMBER),
    ("extra field", changed(extra={"x": 1}), None),
    ("json array", json.dumps([VALID]), validation.DECODE_ERROR),
    ("truncated json", json.dumps(VALID)[:-5], validation.DECODE_ERROR),
]


def _b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def _envelope(i: int, data: str):
    ts = dt.datetime(2025, 5, 6, 12, 0, i, tzinfo=dt.timezone.utc)
    return (f"shardId-000000000001:{1000 + i}", str(1000 + i), "Agency", ts, data)


@pytest.fixture(scope="module")
def batches(spark):
    payloads = [_b64(p) for _, p, _ in CASES]
    payloads += ["not base64 at all!", base64.b64encode(b"\xff\xfe{}").decode()]
    records = [_envelope(i, d) for i, d in enumerate(payloads)]
    when = dt.datetime(2025, 5, 6, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "shardId-000000000001", when, records), (2, "shardId-000000000001", when, [])]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_each_case_gets_its_verdict(batches):
    got = {r.position: r for r in validation.validate_route(batches).collect()}
    for i, (name, _, error) in enumerate(CASES):
        assert got[i].error == error, name
        assert got[i].valid == (error is None), name
    n = len(CASES)
    assert got[n].error == validation.DECODE_ERROR
    assert got[n + 1].error == validation.DECODE_ERROR


def test_decode_keeps_shard_and_sequence(batches):
    rows = validation.decode_envelopes(batches).where(F.col("position") == 0).collect()
    assert rows[0].shard == "shardId-000000000001"
    assert rows[0].sequence_number == "1000"
    assert rows[0].decode_ok


def test_batch_outcomes_add_up(batches):
    got = {r.batch_id: r for r in validation.batch_outcomes(batches).collect()}
    n = len(CASES) + 2
    valid = sum(1 for _, _, e in CASES if e is None)
    assert (got[1].records, got[1].success_count, got[1].error_count) == (n, valid, n - valid)
    assert (got[2].records, got[2].success_count, got[2].error_count) == (0, 0, 0)


def test_tags_and_landed_values(batches):
    tagged = {r.position: r for r in validation.tag_records(validation.validate_route(batches)).collect()}
    first = tagged[0]
    assert first.pipeline_version == "1.0" and first.validation_status == "passed"
    assert first.award_amount == 1250.5 and first.award_date == "2025-05-05"
    assert tagged[10].award_amount == 12.5
    assert tagged[1].naics_code is None


def test_valid_plus_rejected_is_input(spark, sf001):
    batches = spark.read.parquet(f"{sf001}/delivery_batches.parquet")
    routed = validation.validate_route(batches)
    total = batches.select(F.sum(F.size("records"))).first()[0]
    assert routed.count() == total
    assert routed.where("valid").count() + validation.quarantine(routed).count() == total
    summary = validation.reject_summary(routed).agg(F.sum("rejected")).first()[0]
    assert summary == routed.where(~F.col("valid")).count()
