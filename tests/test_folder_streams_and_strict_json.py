import base64
import os
import shutil

import pytest
from pyspark.sql import functions as F

from awardlens import queries
from awardlens.functions import exact_mean
from awardlens.functions.json_text import json_object
from awardlens.operators import validation


@pytest.mark.parametrize("job,table", [("stream_valid_counts", "delivery_batches"), ("error_alarm", "error_metrics")])
def test_a_folder_of_files_streams_like_one_file(spark, sf0001, tmp_path, job, table):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/folder/{table}.parquet")
    os.makedirs(f"{tmp_path}/file")
    shutil.copy(f"{sf0001}/{table}.parquet", f"{tmp_path}/file")
    one, many = (sorted(map(str, getattr(queries, job)(spark, f"{tmp_path}/{kind}").collect())) for kind in ("file", "folder"))
    assert one and one == many


def test_only_one_whole_json_object_is_valid(spark):
    # Made-up payloads, all but the first malformed.
    good = '{"contract_id": "A", "n": [1, {"x": "}"}]}'
    payloads = [good, good + " x", good + "}", good + good, good + "," + good, "{'contract_id': 'A'}", "[1]", '{"a": ', "", "null"]
    rows = [(i, base64.b64encode(p.encode()).decode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i int, data string").select("i", json_object(validation.decode_payload(F.col("data"))).alias("o"))
    assert [r.i for r in df.where("o is not null").collect()] == [0]


def test_mean_is_the_nearest_double(spark):
    df = spark.sql("SELECT CAST(a AS decimal(18,2)) a FROM VALUES (10), (10), (11) t(a)")
    assert df.agg(exact_mean(F.sum("a"), F.count("a"))).first()[0] == 31 / 3
