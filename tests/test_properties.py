"""Properties of the scoring and reports, and checks on their physical plans."""

import pytest

from awardlens import queries
from awardlens.operators import cleaning, scoring

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/raw_awards.parquet")


def test_scores_do_not_depend_on_input_partitioning(raw):
    def rows(df):
        return sorted(map(tuple, scoring.anomaly_score(cleaning.clean_awards(df)).collect()), key=repr)
    assert rows(raw.repartition(13)) == rows(raw.coalesce(1))
