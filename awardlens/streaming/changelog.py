"""Exactly-once results of streaming aggregations, kept as a changelog of updated rows.

A streaming aggregation in ``update`` mode emits, per micro-batch, the groups
whose values changed. Each micro-batch's rows are written under their own
``epoch=N`` folder with overwrite, so a replayed batch after a failure rewrites
its folder with the same rows instead of appending twice. The current result
is the latest version of every key across epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def epoch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each micro-batch's updates under ``epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")
    return write


def read_latest(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The latest row of every key in the changelog (an empty result if nothing was written)."""
    with_epoch = StructType([*schema.fields, StructField("epoch", LongType())])
    log = spark.read.schema(with_epoch).parquet(out_dir) if _has_data(spark, out_dir) \
        else spark.createDataFrame([], with_epoch)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_log(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Every update with its ``epoch``."""
    with_epoch = StructType([*schema.fields, StructField("epoch", LongType())])
    if not _has_data(spark, out_dir):
        return spark.createDataFrame([], with_epoch)
    return spark.read.schema(with_epoch).parquet(out_dir)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
