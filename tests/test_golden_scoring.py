"""A hand-made set of 21 awards covering every score, the 90-day frame edge, an exact
3x tie, same-day peers, weeks across New Year and week numbers a year apart."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from awardlens.operators import cleaning, scoring

# id, agency, vendor, amount, date, 90-day avg, agencies in week, vendor avg, flags, score, scores as written
GOLDEN = [
    ("G01", "A", "V1", "100", "2024-01-01", 100, 1, 100, "000", 0, [0]),
    ("G02", "A", "V2", "100", "2024-03-31", 100, 1, 200, "000", 0, [0, 0, 0]),
    ("G03", "A", "V2", "100", "2024-04-01", 100, 1, 200, "000", 0, [0, 0, 0]),
    ("G04", "B", "V3", "10", "2024-12-02", 10, 1, 175, "000", 0, [0, 0, 1]),
    ("G05", "B", "V3", "10", "2024-12-02", 10, 1, 175, "000", 0, [0, 0, 1]),
    ("G06", "B", "V4", "10", "2024-12-03", 10, 1, 10, "000", 0, [0]),
    ("G07", "B", "V3", "1000", "2024-12-30", 257.5, 3, 175, "111", 3, [2, 2, 3]),
    ("G08", "C", "V3", "10", "2025-01-02", 10, 3, 175, "010", 1, [0, 0, 1]),
    ("G09", "D", "V3", "10", "2025-01-05", 10, 3, 175, "010", 1, [0, 0, 1]),
    ("G10", "E", "V3", "10", "2025-01-06", 10, 1, 175, "000", 0, [0, 0, 1]),
    ("G11", "F", "V5", "10", "2024-06-03", 30, 1, 50, "000", 0, [0]),
    ("G12", "F", "V6", "10", "2024-06-03", 30, 1, 10, "000", 0, [0]),
    ("G13", "F", "V6", "10", "2024-06-03", 30, 1, 10, "000", 0, [0]),
    ("G14", "F", "V5", "90", "2024-06-03", 30, 1, 50, "001", 1, [1]),
    ("G15", "G", "V7", "10", "2024-01-02", 10, 2, 10, "000", 0, [1]),
    ("G16", "H", "V7", "10", "2024-01-03", 10, 2, 10, "000", 0, [1]),
    ("G17", "I", "V7", "10", "2024-12-31", 10, 1, 10, "000", 0, [1]),
    ("G18", "A", "V2", "400", "2024-06-30", 250, 1, 200, "001", 1, [1, 1, 1]),
    ("G19", "J", "V8", "10", "2024-09-02", 10, 3, 40, "010", 1, [1]),
    ("G20", "K", "V8", "10", "2024-09-03", 10, 3, 40, "010", 1, [1]),
    ("G21", "L", "V8", "100", "2024-09-08", 100, 3, 40, "011", 2, [2]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(g[0], g[2], g[3], g[1], g[4], "A", "541000", "2025-02-01T00:00:00", "fixture") for g in GOLDEN]
    raw = spark.createDataFrame(rows, "contract_id string, vendor_name string, award_amount string, agency_name string, "
                                      "award_date string, contract_type string, naics_code string, "
                                      "ingestion_timestamp string, source string")
    return cleaning.clean_awards(raw)


def test_default_scores(cleaned):
    scored = scoring.score_with_baselines(cleaned).collect()
    assert len(scored) == len(GOLDEN)
    by_id = {r.contract_id: r for r in scored}
    for gid, _, _, _, _, avg, weekly, vendor_avg, flags, score, _ in GOLDEN:
        r = by_id[gid]
        assert r.agency_90day_avg == pytest.approx(avg), gid
        assert r.vendor_agency_count == weekly, gid
        assert r.vendor_avg_award == pytest.approx(vendor_avg), gid
        assert f"{r.flag_award_spike}{r.flag_vendor_concentration}{r.flag_modification_inflation}" == flags, gid
        assert r.anomaly_score == score, gid


def test_score_is_sum_of_flags_and_keeps_rows(cleaned):
    scored = scoring.anomaly_score(cleaned)
    assert scored.count() == cleaned.count()
    bad = scored.where(F.col("anomaly_score") != F.col("flag_award_spike") + F.col("flag_vendor_concentration")
                       + F.col("flag_modification_inflation"))
    assert bad.count() == 0


def test_as_written_scores(cleaned):
    scored = scoring.anomaly_score_as_written(cleaned).collect()
    assert len(scored) == 39
    got = {}
    for r in scored:
        got.setdefault(r.contract_id, Counter())[r.anomaly_score] += 1
    for g in GOLDEN:
        assert got[g[0]] == Counter(g[10]), g[0]


def test_as_written_agency_mean_is_all_time(cleaned):
    rows = {r.contract_id: r for r in scoring.agency_rolling_avg_as_written(cleaned).collect()}
    assert rows["G18"].agency_90day_avg == pytest.approx(175)


def test_frame_days_parameter(cleaned):
    narrow = {r.contract_id: r for r in scoring.agency_rolling_avg(cleaned, frame_days=0).collect()}
    assert narrow["G18"].agency_90day_avg == pytest.approx(400)
