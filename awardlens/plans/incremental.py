"""Daily incremental scoring: read only newly landed raw partitions, rescore everything.

New awards change older scores (agency frames, vendor weeks and vendor means
all move), so every run rescores the whole cleaned history; what is
incremental is the raw read. State lives in two tables under ``state_dir``:

* ``days_read``    - every landing day read, with its files' number and bytes at that time and the run;
* ``cleaned_runs`` - the history: the cleaned rows, one folder per run, written as they are read.

A run reads the landing days that are new or have changed since they were last
read (partition pruning on the folder columns), adds their rows to the history,
rewrites the processed and curated layers from the whole history, and only then
records the days. Of a day that was read again, the history has the rows of the
last run that recorded it. So rows that land late are scored by the next run,
and a run stopped at any point is made good by the next one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from awardlens.operators.cleaning import clean_awards
from awardlens.plans.scoring_job import ScoringRun, score_cleaned
from awardlens.schemas import CLEANED_SCHEMA
from awardlens.session import path_exists
from awardlens.sources.raw_layer import read_raw_layer

LEDGER_SCHEMA = "landing_day int, files long, bytes long, run_id string"
HISTORY_SCHEMA = StructType([*CLEANED_SCHEMA.fields, StructField("landing_day", IntegerType()), StructField("run_id", StringType())])


@dataclass
class IncrementalRun:
    run_id: str
    days_read: list[int]
    scoring: ScoringRun | None


def landing_days(spark: SparkSession, raw_dir: str) -> dict[int, tuple[int, int]]:
    """Landing days (``yyyymmdd``) of the raw layer, ascending, with their number of files and bytes.

    A file-system listing of the ``year=/month=/day=`` folders, not a scan of the data.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{raw_dir.rstrip('/')}/year=*/month=*/day=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        year, month, day = (int(part.partition("=")[2]) for part in path.toString().rsplit("/", 3)[1:])
        content = fs.getContentSummary(path)
        days[year * 10000 + month * 100 + day] = (content.getFileCount(), content.getLength())
    return dict(sorted(days.items()))


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/days_read"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER_SCHEMA)


def read_history(spark: SparkSession, state_dir: str, run_of_day: dict[int, str]) -> DataFrame:
    """The cleaned rows of each landing day, as read by the run that ``run_of_day`` names for it."""
    current = F.broadcast(spark.createDataFrame(list(run_of_day.items()), "landing_day int, run_id string"))
    return (spark.read.schema(HISTORY_SCHEMA).parquet(f"{state_dir}/cleaned_runs")
            .join(current, ["landing_day", "run_id"], "left_semi").select(*CLEANED_SCHEMA.fieldNames()))


def run_increment(spark: SparkSession, raw_dir: str, state_dir: str, processed_dir: str, curated_dir: str,
                  max_days: int | None = None) -> IncrementalRun:
    """Read up to ``max_days`` new or changed landing days (oldest first) into the history and rescore.

    A run that finds none changes nothing.
    """
    # The ledger holds one row per landing day read: metadata, not data.
    ledger = sorted(read_ledger(spark, state_dir).collect(), key=lambda r: r.run_id)
    run_id = f"{len({r.run_id for r in ledger}) + 1:08d}-{uuid.uuid4().hex[:12]}"  # in the order of the runs
    done = {r.landing_day: (r.files, r.bytes) for r in ledger}
    pending = [(day, *content) for day, content in landing_days(spark, raw_dir).items() if done.get(day) != content]
    pending = pending[:max_days]
    if not pending:
        return IncrementalRun(run_id, [], None)
    days = [day for day, _, _ in pending]
    landing_day = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    fresh = read_raw_layer(spark, raw_dir).where(landing_day.isin(days)).withColumn("landing_day", landing_day)
    clean_awards(fresh, carry=("landing_day",)).write.parquet(f"{state_dir}/cleaned_runs/run_id={run_id}")
    run_of_day = {r.landing_day: r.run_id for r in ledger} | dict.fromkeys(days, run_id)
    scoring = score_cleaned(spark, read_history(spark, state_dir, run_of_day), processed_dir, curated_dir)
    (spark.createDataFrame([(*day, run_id) for day in pending], LEDGER_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{state_dir}/days_read"))
    return IncrementalRun(run_id, days, scoring)


def run_in_steps(spark: SparkSession, raw_dir: str, state_dir: str, processed_dir: str, curated_dir: str,
                 runs: int = 3) -> list[IncrementalRun]:
    """Catch up on the raw layer in ``runs`` daily runs of about equal numbers of landing days."""
    pending = len(landing_days(spark, raw_dir))
    per_run = max(1, -(-pending // runs))
    results = []
    while True:
        result = run_increment(spark, raw_dir, state_dir, processed_dir, curated_dir, max_days=per_run)
        results.append(result)
        if not result.days_read:
            return results
