"""The scoring job: raw layer -> cleaned -> scored -> processed and curated layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from awardlens.operators.cleaning import CLEAN_AWARDS_SQL, clean_awards
from awardlens.operators.scoring import (
    HIGH_RISK_SCORE, LANDED_CLEAN_SQL, SCORED_CTE, SCORED_SELECT, agency_frame_totals, anomaly_score,
)
from awardlens.sources.processed_layer import read_scored_layer, write_curated_layer, write_scored_layer
from awardlens.sources.raw_layer import LANDED_CTE

# About 60 MB in each executor. A frame is an agency's award date: their number follows the calendar, not the awards.
BROADCAST_FRAMES = 500_000


@dataclass
class ScoringRun:
    processed_dir: str
    curated_dir: str
    raw_rows: int | None
    cleaned_rows: int | None
    scored_rows: int
    anomalous_rows: int
    curated_written: bool


def run_scoring(spark: SparkSession, raw: DataFrame, processed_dir: str, curated_dir: str,
                min_score: int = HIGH_RISK_SCORE, run_log_dir: str | None = None) -> ScoringRun:
    """Clean and score ``raw`` and rewrite the processed and curated layers.

    Row counts are gathered as observed metrics of the one write action, not by
    extra passes: raw and cleaned rows while the raw rows are read, scored and
    anomalous rows while the processed layer is written. The curated layer is
    then cut from the written processed layer (a Parquet read), so the scoring
    plan runs once and needs no cache. Rerunning on the same input rewrites
    both layers with the same rows. With ``run_log_dir`` the counts are also
    appended to a run log.
    """
    stages = Observation("scoring_stages")
    run = score_cleaned(spark, clean_awards(raw, observation=stages), processed_dir, curated_dir, min_score)
    run.raw_rows, run.cleaned_rows = stages.get["raw_rows"], stages.get["cleaned_rows"]
    if run_log_dir is not None:
        record_run(spark, run, run_log_dir)
    return run


def record_run(spark: SparkSession, run: ScoringRun, run_log_dir: str) -> None:
    """Append the run's stage counts, with the run time, to a small Parquet log."""
    row = [(run.raw_rows, run.cleaned_rows, run.scored_rows, run.anomalous_rows, run.curated_written)]
    (spark.createDataFrame(row, "raw_rows long, cleaned_rows long, scored_rows long, anomalous_rows long, "
                                "curated_written boolean")
     .withColumn("finished_at", F.current_timestamp())
     .write.mode("append").parquet(run_log_dir))


def score_cleaned(spark: SparkSession, cleaned: DataFrame, processed_dir: str, curated_dir: str,
                  min_score: int = HIGH_RISK_SCORE) -> ScoringRun:
    """Score already cleaned rows and rewrite both layers (raw and cleaned counts left unset).

    The agencies' frame totals are computed and counted first. Up to
    ``BROADCAST_FRAMES`` of them go to the awards, which saves a shuffle of all
    awards; more are joined like any other table.
    """
    frames = agency_frame_totals(cleaned).persist()
    few = frames.count() <= BROADCAST_FRAMES
    scored_counts = Observation("scoring_output")
    scored = anomaly_score(cleaned, frames=F.broadcast(frames) if few else frames).observe(
        scored_counts, F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("anomaly_score") >= min_score).alias("anomalous_rows"))
    write_scored_layer(scored, processed_dir)
    frames.unpersist()
    o = scored_counts.get
    processed = read_scored_layer(spark, processed_dir)
    written = write_curated_layer(processed, curated_dir, min_score, any_rows=o["anomalous_rows"] > 0)
    return ScoringRun(processed_dir, curated_dir, None, None, o["scored_rows"], o["anomalous_rows"], written)


# Expected-result SQL (DuckDB, over ``delivery_batches``): land the deliveries, then clean and
# score the landed rows as score_awards does.
INGEST_AND_SCORE_SQL = (f"WITH {LANDED_CTE}, " + SCORED_CTE.replace(CLEAN_AWARDS_SQL, LANDED_CLEAN_SQL)
                        + SCORED_SELECT)
