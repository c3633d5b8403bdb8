"""What the jobs shuffle: awards, not their repetitions, and small sketches."""

from awardlens import queries
from awardlens.operators.cleaning import clean_awards
from awardlens.plans import scoring_job


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_agencies_make_a_small_sketch(spark, sf0001):
    """Plain hash aggregation holds and shuffles the registers for thousands of agencies for every vendor and week."""
    plan = _plan(queries.vendor_week_agencies_approx(spark, sf0001))
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_repeated_awards_are_not_joined_again(spark, sf0001):
    """The join that repeats awards is the last one."""
    scored = queries.anomaly_score_as_written(spark, sf0001)
    joins = [line for line in scored._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert ["agency_name" in line for line in joins] == [False, True]


def test_vendors_are_not_sent_with_each_agency(spark, sf0001):
    """A task sends a vendor once with the set of its agencies, not a row for each vendor, week and agency."""
    exchanges = [line for line in _plan(queries.anomaly_score(spark, sf0001)).splitlines() if "hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "vendor_name" in line and "agency_name" in line]


def test_scoring_job_does_not_shuffle_awards_by_agency(spark, sf0001, tmp_path, monkeypatch):
    """Few agencies and dates go to the awards, even where Spark itself would broadcast nothing."""
    plans, write = [], scoring_job.write_scored_layer
    monkeypatch.setattr(scoring_job, "write_scored_layer", lambda scored, path: (plans.append(_plan(scored)), write(scored, path)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = spark.read.parquet(f"{sf0001}/raw_awards.parquet").where("year = 2025 and month = 1")
        scoring_job.score_cleaned(spark, clean_awards(few), f"{tmp_path}/processed", f"{tmp_path}/curated")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plans[0].splitlines() if "Join" in line]
    assert [("agency_name" in line, "BroadcastHashJoin" in line) for line in joins] == [(True, True), (False, False)]
