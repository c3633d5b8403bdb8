"""Sliding baselines, rate shifts, industries, similar names and shared vendors against plain definitions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from awardlens import queries
from awardlens.operators import rate_shifts, scoring, sliding
from awardlens.operators.cleaning import clean_awards
from awardlens.sources import vendor_sketches
from awardlens.sources.tables import read_table
from tests.compare import duck_rows


def awards(spark, rows):
    return spark.createDataFrame([(a, v, Decimal(m), d and dt.date.fromisoformat(d)) for a, v, m, d in rows],
                                 "agency_name string, vendor_name string, award_amount decimal(18,2), award_date date")


def test_any_week_crosses_weekends_and_ignores_unnamed_agencies(spark):
    rows = [("A", "V", 1, "2025-01-03"), ("B", "V", 1, "2025-01-05"), ("C", "V", 1, "2025-01-09"), (None, "V", 1, "2025-02-01"),
            ("A", "V", 1, None), ("A", None, 1, "2025-01-03")]
    got = {r.award_date.day: (r.max_agencies, str(r.span_start), r.concentrated)
           for r in sliding.vendor_any_week_agencies(awards(spark, rows)).collect()}
    assert got == {3: (3, "2025-01-03", True), 5: (3, "2025-01-03", True), 9: (3, "2025-01-03", True), 1: (0, "2025-01-26", False)}
    ids = awards(spark, rows).selectExpr("*", "'x' AS contract_id")
    flagged = scoring.rule_vendor_concentration(ids, any_week=True).where("flag_vendor_concentration = 1").count()
    assert (flagged, scoring.rule_vendor_concentration(ids).where("flag_vendor_concentration = 1").count()) == (3, 0)


def test_median_has_half_of_the_frame_on_each_side(spark, sf001):
    cleaned = clean_awards(read_table(spark, sf001, "raw_awards"))
    rows = defaultdict(list)
    for r in cleaned.select("agency_name", "award_date", "award_amount").collect():
        rows[r.agency_name].append((r.award_date, r.award_amount))
    found = sliding.agency_rolling_median(cleaned).collect()
    assert {(r.agency_name, r.award_date) for r in found} == {(a, d) for a, own in rows.items() for d, _ in own}
    for r in found:
        if r.award_date is None:
            frame = [m for d, m in rows[r.agency_name] if d is None]
        else:
            frame = [m for d, m in rows[r.agency_name] if d and 0 <= (r.award_date - d).days <= 90]
        share = Decimal("0.5") if len(frame) < 50 else Decimal("0.49")
        assert r.awards == len(frame)
        assert sum(m <= r.median_amount for m in frame) >= share * len(frame) <= sum(m >= r.median_amount for m in frame)


def test_one_huge_award_no_longer_hides_the_next(spark):
    rows = [("A", "V", 100, "2025-01-01")] * 5 + [("A", "V", 1_000_000, "2025-01-02"), ("A", "V", 900, "2025-01-03")]
    df = awards(spark, rows).selectExpr("*", "'x' AS contract_id")
    amounts = [sorted(int(r.award_amount) for r in scoring.rule_award_spike(df, median=m).where("flag_award_spike = 1").collect()) for m in (False, True)]
    assert amounts == [[1_000_000], [900, 1_000_000]]


def test_pruned_search_equals_all_cuts():
    rng = random.Random(3)

    def cost(n, k):
        return -sum(x * math.log(x / n) for x in (k, n - k) if x)

    for _ in range(60):
        n = [rng.randrange(1, 30) for _ in range(9)]
        rate = rng.choice([0.1, 0.5, 0.9])
        k = [round(x * (rate if i < 5 else 1 - rate)) if rng.random() < 0.8 else rng.randrange(x + 1) for i, x in enumerate(n)]
        penalty = rng.choice([0.5, 2, 5])
        cuts = [(0, *own) for size in range(9) for own in itertools.combinations(range(1, 9), size)]
        totals = {c: sum(penalty + cost(sum(n[a:b]), sum(k[a:b])) for a, b in zip(c, (*c[1:], 9))) for c in cuts}
        least = min(totals.values())
        want = min((len(c), c) for c in cuts if totals[c] <= least + 1e-9)[1]
        assert tuple(rate_shifts.best_cut(np.array(n), np.array(k), penalty)) == want


def test_rate_shift_rows(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(i), 2 if i >= 20 or i == 3 else 0) for i in range(40) for _ in range(5)]
    df = spark.createDataFrame([(None, d, s) for d, s in days] + [("A", None, 3), ("A", dt.date(2025, 1, 1), 0)], "agency_name string, award_date date, anomaly_score int")
    got = [(r.agency_name, r.segment_no, r.first_date.day, r.last_date.day, r.total_contracts, r.flagged_contracts, r.anomaly_rate_pct)
           for r in rate_shifts.anomaly_rate_shifts(df).orderBy("agency_name", "segment_no").collect()]
    assert got[0][:2] == (None, 1) and got[-2][4:] == (100, 100, 100.0) and got[-1] == ("A", 1, 1, 1, 1, 0, 0.0)


def test_shared_vendors_of_any_period(spark, sf001, tmp_path):
    cleaned = clean_awards(read_table(spark, sf001, "raw_awards"))
    early = cleaned.where("award_date < '2024-06-01'")
    vendor_sketches.add_vendor_summaries(early, f"{tmp_path}/s")
    first = vendor_sketches.agency_shared_vendors(spark, f"{tmp_path}/s").collect()
    vendor_sketches.add_vendor_summaries(cleaned.where("award_date >= '2024-05-01'"), f"{tmp_path}/s")
    want = {(a, b): (e, s) for a, b, e, s in duck_rows(sf001, vendor_sketches.AGENCY_SHARED_VENDORS_SQL)}
    got = {(r.agency_a, r.agency_b): (r.vendors_either, r.shared_vendors) for r in vendor_sketches.agency_shared_vendors(spark, f"{tmp_path}/s").collect()}
    assert got == want  # few vendors: the sketches are exact
    assert sorted(vendor_sketches.agency_shared_vendors(spark, f"{tmp_path}/s", to_date=dt.date(2024, 4, 30)).collect()) != sorted(first)
    assert sorted(vendor_sketches.agency_shared_vendors(spark, f"{tmp_path}/s", to_date=dt.date(2024, 5, 31)).collect()) == sorted(first)
