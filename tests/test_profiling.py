"""Sketch-based profiles stay within their error bounds; audits equal brute-force counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from awardlens.operators import cleaning, profiling, scoring
from awardlens.sources import catalog


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/raw_awards.parquet").cache()


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean_awards(raw).cache()


def _within(rank, n, target):
    return abs(rank - target) <= max(1, math.floor(0.01 * n))


def test_amount_quantiles_within_rank_bound(cleaned):
    groups = defaultdict(list)
    for r in cleaned.select("agency_name", "award_amount").collect():
        groups[r.agency_name].append(r.award_amount)
    for r in profiling.agency_amount_quantiles(cleaned).collect():
        values = sorted(groups[r.agency_name])
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(_within(k, len(values), target) for k in ranks), (r.agency_name, q)


def test_distinct_counts_within_five_percent(cleaned):
    exact = {r.agency_name: r.n for r in cleaned.groupBy("agency_name")
             .agg(F.count_distinct("vendor_name").alias("n")).collect()}
    got = profiling.distinct_vendors_per_agency_approx(cleaned).collect()
    close = sum(1 for r in got if abs(r.vendors - exact[r.agency_name]) <= 0.05 * exact[r.agency_name])
    assert close >= 0.95 * len(got)
    weekly = {(r.vendor_name, r.week_start): r.vendor_agency_count
              for r in scoring.vendor_week_agencies(cleaned).collect()}
    approx = scoring.vendor_week_agencies_approx(cleaned).collect()
    assert len(approx) == len(weekly)
    assert all(r.vendor_agency_count >= 1 for r in approx)
    close = sum(1 for r in approx if abs(r.vendor_agency_count - weekly[(r.vendor_name, r.week_start)])
                <= round(0.05 * weekly[(r.vendor_name, r.week_start)]))
    assert close >= 0.95 * len(approx)


def test_top_vendors(cleaned):
    names = [r.vendor_name for r in cleaned.select("vendor_name").collect()]
    n = len(names)
    counts = Counter(v for v in names if v is not None)
    got = {r.vendor_name: r.approx_rows for r in profiling.top_vendors(cleaned).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.009 * n and abs(got[v] - counts[v]) <= 0.001 * n for v in got)


def test_duplicates_match_brute_force(raw):
    rows = [tuple(r) for r in raw.collect()]
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    want = {cid: (len(rs), len(set(rs)), len({r[2] for r in rs})) for cid, rs in by_id.items() if len(rs) > 1}
    got = {r.contract_id: (r.rows, r.distinct_rows, r.distinct_amounts)
           for r in profiling.duplicate_contracts(raw).collect()}
    assert got == want


def test_partition_inventory_and_late_arrivals_cover_all_rows(raw):
    inv = profiling.raw_partition_inventory(raw)
    assert inv.agg(F.sum("rows")).first()[0] == raw.count()
    late = profiling.late_arrivals(raw).collect()
    assert sum(r.rows for r in late) == raw.count()
    assert all(r.late_rows + r.future_rows <= r.rows for r in late)


def test_latency_quantiles_count_every_readable_row(raw):
    got = profiling.ingest_latency_quantiles(raw)
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    assert got.where("p50_s > p99_s").count() == 0


def test_shard_load(spark, sf001):
    batches = spark.read.parquet(f"{sf001}/delivery_batches.parquet")
    got = profiling.shard_load(batches)
    assert got.agg(F.sum("batches")).first()[0] == batches.count()
    assert got.agg(F.sum("envelopes")).first()[0] == batches.select(F.sum(F.size("records"))).first()[0]


def test_catalog_changes(spark):
    # Three made-up crawls: a column appears, one changes type, a table goes missing and comes back.
    rows = [
        (1, "raw", "a", "string", False), (1, "raw", "b", "double", False), (1, "proc", "x", "int", False),
        (2, "raw", "a", "string", False), (2, "raw", "b", "decimal(18,2)", False), (2, "raw", "c", "int", True),
        (2, "raw", "c", "int", True),
        (3, "raw", "a", "string", False), (3, "proc", "x", "int", False),
    ]
    crawls = spark.createDataFrame(rows, "crawl_id long, table_name string, column_name string, data_type string, "
                                         "is_partition boolean").withColumn("position", F.lit(1))
    got = sorted(tuple(r) for r in catalog.catalog_changes(crawls).collect())
    assert got == sorted([
        (1, "raw", "a", "added", None, "string"), (1, "raw", "b", "added", None, "double"),
        (1, "proc", "x", "added", None, "int"),
        (2, "raw", "b", "changed", "double", "decimal(18,2)"), (2, "raw", "c", "added", None, "int"),
        (2, "proc", "x", "deprecated", "int", None),
        (3, "raw", "b", "deprecated", "decimal(18,2)", None), (3, "raw", "c", "deprecated", "int", None),
        (3, "proc", "x", "added", None, "int"),
    ])
    state = {(r.table_name, r.column_name): r.deprecated for r in catalog.catalog_state(crawls).collect()}
    assert state == {("raw", "a"): False, ("raw", "b"): True, ("raw", "c"): True, ("proc", "x"): False}
