import pytest

from awardlens import queries
from awardlens.plans import backtest
from awardlens.plans.backtest import DAILY_FLAG_BACKTEST_SQL, daily_flag_backtest
from tests.compare import assert_same_rows


def test_sweep_equals_a_scoring_for_each_day(spark, sf0001):
    assert_same_rows(queries.daily_flag_backtest(spark, sf0001), sf0001, DAILY_FLAG_BACKTEST_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_flags_that_come_and_go(spark, tmp_path, seed):
    """Few agencies and vendors with widely differing amounts, so that most awards change their flags several times."""
    import random

    rng = random.Random(seed)
    rows = []
    for i in range(400):
        landed = f"2025-03-{rng.randrange(1, 29):02d}T10:00:00" if rng.random() > 0.02 else "unknown"
        date = f"2025-0{rng.randrange(1, 4)}-{rng.randrange(1, 29):02d}" if rng.random() > 0.05 else "none"
        amount = rng.choice(["10", "20.5", "30", "100", "300", "1000", "0", "n/a"])
        rows.append((str(i), rng.choice(["V1", "V2", "V3", None]), amount, rng.choice(["A", "B", "C", "D", None]), date, landed))
    raw = spark.createDataFrame(rows, "contract_id string, vendor_name string, award_amount string, agency_name string, award_date string, processing_timestamp string")
    raw = raw.selectExpr("*", "'A' AS contract_type", "'1' AS naics_code", "'2025-01-01T00:00:00' AS ingestion_timestamp", "'s' AS source").cache()
    raw.coalesce(1).write.parquet(f"{tmp_path}/t")
    import glob
    import os

    os.rename(glob.glob(f"{tmp_path}/t/*.parquet")[0], f"{tmp_path}/raw_awards.parquet")
    assert_same_rows(daily_flag_backtest(raw), str(tmp_path), DAILY_FLAG_BACKTEST_SQL)


def test_curves_go_on_where_their_awards_are_cut():
    """Awards are read in parts of some curves, in whatever batches they come; none carries its curve."""
    import pyarrow as pa

    step = pa.list_(pa.struct([("day", pa.int32()), ("limit", pa.int64())]))
    curves = [[{"day": 1, "limit": 5}, {"day": 3, "limit": 20}, {"day": 6, "limit": 8}], None, None, [{"day": 2, "limit": 1}], None]
    rows = pa.record_batch([pa.array(curves, step), pa.array([None, 1, 3, None, 2], pa.int32()), pa.array([None, 10, 10, None, 1], pa.int64())],
                           ["curve", "landed", "cents"])
    for size in (1, 2, 5):
        found = backtest._with_changes((rows.slice(i, size) for i in range(0, 5, size)), "days")
        assert [r for batch in found for r in batch.select(["landed", "days"]).to_pylist()] == [
            {"landed": 1, "days": [1, 3, 6]}, {"landed": 3, "days": [6]}, {"landed": 2, "days": []}]
