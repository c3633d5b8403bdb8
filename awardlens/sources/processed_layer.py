"""The processed and curated layers: scored awards as Parquet partitioned by award date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.scoring import ANOMALY_SCORE_SQL
from awardlens.schemas import SCORED_COLUMNS, SCORED_SCHEMA
from awardlens.session import rebalanced


def write_scored_layer(scored: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write scored rows partitioned by ``award_date``.

    ``overwrite`` replaces the whole layer (earlier dates included); ``append``
    adds files. ``rebalance`` clusters rows by date while letting adaptive
    execution split a date that holds a large share of the rows.
    """
    writer = (rebalanced(scored.select(*SCORED_COLUMNS), "award_date")
              .write.mode(mode).partitionBy("award_date"))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def write_curated_layer(scored: DataFrame, path: str, min_score: int = 2, any_rows: bool | None = None) -> bool:
    """Write the high-risk rows in the processed layout, replacing the layer; with none, the
    layer is cleared and no data file is written.

    Returns whether any row was written: ``any_rows`` when the caller already
    counted them, else looked up in the written layer.
    """
    flagged = scored.where(F.col("anomaly_score") >= min_score)
    write_scored_layer(flagged, path)
    return not read_scored_layer(scored.sparkSession, path).isEmpty() if any_rows is None else any_rows


def read_scored_layer(spark: SparkSession, path: str, start: _dt.date | None = None,
                      end: _dt.date | None = None) -> DataFrame:
    """Read a scored layer, optionally only award dates from ``start`` to ``end`` (inclusive).

    The date filter is on the partition column, so folders outside the range are
    never listed into the scan (``PartitionFilters`` in the plan).
    """
    df = spark.read.schema(SCORED_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("award_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("award_date") <= F.lit(end))
    return df.select(*SCORED_COLUMNS)


def register_contracts(spark: SparkSession, path: str, name: str = "contracts") -> DataFrame:
    """Register the processed layer for ad-hoc SQL as ``name``."""
    df = read_scored_layer(spark, path)
    df.createOrReplaceTempView(name)
    return df


# Expected-result SQL (DuckDB, over ``raw_awards``) for reading the processed layer with the default date range.
PROCESSED_SCAN_SQL = f"""{ANOMALY_SCORE_SQL}
WHERE award_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""
