"""The raw layer: landed award events as JSON under ``year=/month=/day=/shard=`` folders.

Landing dates are the UTC date of the processing time; month and day folders
are zero-padded. The sequence number is kept as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from awardlens.operators.validation import ENVELOPES_CTE
from awardlens.schemas import EVENT_FIELDS, RAW_PARTITIONS, RAW_SCHEMA
from awardlens.session import path_exists, rebalanced, shared_dir
from awardlens.sources import publishing

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# The raw layer read with typed values: amount as a number, landing time as a timestamp.
LANDED_SCHEMA = StructType([
    StructField(f.name, DoubleType()) if f.name == "award_amount"
    else StructField(f.name, TimestampType()) if f.name == "processing_timestamp"
    else f
    for f in RAW_SCHEMA.fields
])
LANDED_COLUMNS = ["shard", "sequence_number", *EVENT_FIELDS, "pipeline_version", "validation_status",
                  "processing_timestamp", "year", "month", "day"]

_JSON_OPTIONS = {"timestampFormat": ISO_MICROS, "ignoreNullFields": "false"}


def landing_partitions(tagged: DataFrame) -> DataFrame:
    """Add the zero-padded ``year``/``month``/``day`` folders of the UTC landing date."""
    ts = F.col("processing_timestamp")
    return tagged.withColumns({
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    })


def first_landing(tagged: DataFrame) -> DataFrame:
    """One row per (shard, sequence number): a redelivered envelope lands once, from its first delivery.

    A ``min`` over an ordered struct, so repeated deliveries are reduced per
    task before the shuffle.
    """
    cols = [c for c in tagged.columns if c not in ("shard", "sequence_number")]
    first = tagged.groupBy("shard", "sequence_number").agg(
        F.min(F.struct(F.col("processing_timestamp").alias("_t"), F.col("batch_id").alias("_b"),
                       *[F.col(c) for c in cols])).alias("v"))
    return first.select("shard", "sequence_number", *[F.col(f"v.{c}").alias(c) for c in cols])


def land_events(tagged: DataFrame, raw_dir: str) -> None:
    """Land tagged events in the raw layer; each (shard, sequence number) is stored once.

    The layer keeps a table of landed keys with their landing time. Keys arrive
    in about the order of their sequence numbers, by which the table is sorted, so
    only its part within the deliveries' range is read. Events that have not
    landed are added as new files; nothing that is stored is read or rewritten.
    Only if a delivery turns up that was made before the one that landed, on the
    same day, its partition is replaced, so that the first delivery is the one
    kept. A key that landed on another day is left out.

    Rows and keys are published together (see :mod:`awardlens.sources.publishing`),
    so a landing that stops at any point is completed by the next one, and
    landing the same deliveries again adds nothing.
    """
    spark = tagged.sparkSession
    shared_dir(spark)
    publishing.complete(spark, raw_dir)
    new = landing_partitions(first_landing(tagged)).select(*_LANDED_ORDER).checkpoint()
    first, last = new.agg(F.min("sequence_number"), F.max("sequence_number")).first()
    if first is None:
        return
    known = _landed_keys(spark, raw_dir).where(F.col("sequence_number").between(first, last))
    known = known.groupBy("shard", "sequence_number").agg(F.min("landed_at").alias("landed_at"))
    met = new.join(known, ["shard", "sequence_number"], "left").checkpoint()
    fresh = met.where("landed_at IS NULL").select(*_LANDED_ORDER)
    same_day = F.to_date("landed_at") == F.to_date("processing_timestamp")
    earlier = met.where(same_day & (F.col("processing_timestamp") < F.col("landed_at"))).select(*_LANDED_ORDER)

    staged = publishing.staging_dir(raw_dir)
    _write_partitions(fresh, f"{staged}/{publishing.APPEND}")
    if not earlier.isEmpty():
        stored = _landed_rows(spark, raw_dir).join(earlier.select(*RAW_PARTITIONS).distinct(), RAW_PARTITIONS, "left_semi")
        _write_partitions(_first_per_key(earlier.unionByName(stored.select(*_LANDED_ORDER))), f"{staged}/{publishing.REPLACE}")
    _write_keys(fresh.unionByName(earlier), f"{staged}/{publishing.APPEND}/{KEYS_FOLDER}")
    publishing.publish(spark, raw_dir, staged)


# Readers of the layer skip folders whose name starts with an underscore.
KEYS_FOLDER = "_landed_keys"


def _write_keys(rows: DataFrame, keys_dir: str) -> None:
    keys = rows.select("shard", "sequence_number", F.col("processing_timestamp").alias("landed_at"))
    keys.repartitionByRange("sequence_number").sortWithinPartitions("sequence_number").write.parquet(keys_dir)


def _landed_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed (shard, sequence number) pairs with their landing time; taken from the rows of a layer without the table."""
    keys_dir = f"{raw_dir}/{KEYS_FOLDER}"
    if not path_exists(spark, keys_dir):
        if not publishing.has_data(spark, raw_dir):
            return spark.createDataFrame([], "shard string, sequence_number string, landed_at timestamp")
        staged = publishing.staging_dir(raw_dir)
        _write_keys(read_landed(spark, raw_dir).where("year IS NOT NULL"), f"{staged}/{publishing.REPLACE}/{KEYS_FOLDER}")
        publishing.publish(spark, raw_dir, staged)
    return spark.read.schema("shard string, sequence_number string, landed_at timestamp").parquet(keys_dir)


def _landed_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored rows with their partition values as the folders spell them."""
    return read_landed(spark, raw_dir).withColumns({
        "year": F.col("year").cast("string"),
        "month": F.lpad(F.col("month").cast("string"), 2, "0"),
        "day": F.lpad(F.col("day").cast("string"), 2, "0")})


def _write_partitions(rows: DataFrame, out_dir: str, compression: str = "none") -> None:
    """Write JSON by landing partition; ``rebalance`` lets adaptive execution split a hot shard over several files."""
    (rebalanced(rows, *RAW_PARTITIONS).write.options(**_JSON_OPTIONS, compression=compression)
     .partitionBy(*RAW_PARTITIONS).json(out_dir))


_LANDED_ORDER = [*EVENT_FIELDS, "pipeline_version", "validation_status", "processing_timestamp",
                 "sequence_number", *RAW_PARTITIONS]


def _first_per_key(rows: DataFrame) -> DataFrame:
    """The earliest-landed row per (shard, sequence number)."""
    cols = [c for c in rows.columns if c not in ("shard", "sequence_number")]
    first = rows.groupBy("shard", "sequence_number").agg(
        F.min(F.struct(F.col("processing_timestamp").alias("_t"), *[F.col(c) for c in cols])).alias("v"))
    return first.select(*[F.col(f"v.{c}").alias(c) for c in cols], "shard", "sequence_number").select(*_LANDED_ORDER)


def read_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole raw layer with its declared schema: every value as landed text, plus partitions."""
    return spark.read.schema(RAW_SCHEMA).options(**_JSON_OPTIONS).json(raw_dir).select(*[f.name for f in RAW_SCHEMA.fields])


def read_landed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw layer with typed amount and landing time, in landing-record column order."""
    return spark.read.schema(LANDED_SCHEMA).options(**_JSON_OPTIONS).json(raw_dir).select(*LANDED_COLUMNS)


def _padded_partitions(rows: DataFrame) -> DataFrame:
    return rows.select(*EVENT_FIELDS, "pipeline_version", "validation_status", "processing_timestamp",
                       "sequence_number",
                       F.col("year").cast("string").alias("year"),
                       F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
                       F.lpad(F.col("day").cast("string"), 2, "0").alias("day"),
                       "shard")


def write_raw_layer(rows: DataFrame, raw_dir: str, compression: str = "none") -> None:
    """Write rows already in the raw schema (landed text plus landing partitions) into the layer,
    replacing the landing partitions they fall in. The rows may come from the layer itself.

    With ``compression="gzip"`` the JSON takes about a tenth of the space; it is read like any other."""
    spark = rows.sparkSession
    publishing.complete(spark, raw_dir)
    staged = publishing.staging_dir(raw_dir)
    _write_partitions(_padded_partitions(rows), f"{staged}/{publishing.REPLACE}", compression)
    publishing.publish(spark, raw_dir, staged)


def scattered_partitions(spark: SparkSession, raw_dir: str, target_file_bytes: int) -> DataFrame:
    """Landing partitions with more files than their size calls for; lists files without reading them."""
    files = spark.read.format("binaryFile").load(raw_dir)
    if "shard" not in files.columns:  # nothing has landed yet
        return read_raw_layer(spark, raw_dir).select(*RAW_PARTITIONS).limit(0)
    enough = F.ceil(F.sum("length") / target_file_bytes)
    return files.groupBy(*RAW_PARTITIONS).agg(F.count("*").alias("files"), enough.alias("enough")).where("files > enough").select(*RAW_PARTITIONS)


def compact_raw_layer(spark: SparkSession, raw_dir: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite landing partitions of many small files as few large files, rows unchanged.

    Other partitions are left alone. The new files are written beside the layer,
    then each partition is replaced by a rename (see
    :mod:`awardlens.sources.publishing`). ``rebalance`` with an advisory size
    gives one file per partition for small partitions and several for large ones.
    """
    publishing.complete(spark, raw_dir)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(target_file_bytes))
    try:
        scattered = scattered_partitions(spark, raw_dir, target_file_bytes)
        write_raw_layer(read_raw_layer(spark, raw_dir).join(scattered, RAW_PARTITIONS, "left_semi"), raw_dir)
    finally:
        spark.conf.set(key, previous)
    return read_raw_layer(spark, raw_dir)


# Expected-result SQL (DuckDB): the raw layer read back holds exactly the rows of ``raw_awards``.
RAW_AWARDS_SQL = """
SELECT contract_id, vendor_name, award_amount, agency_name, award_date, contract_type, naics_code,
       ingestion_timestamp, source, pipeline_version, validation_status, processing_timestamp,
       year, month, day, shard, sequence_number
FROM raw_awards
"""


# Expected-result SQL (DuckDB, over ``delivery_batches``) for landing the valid delivered events:
# one row per (shard, sequence number) from its first delivery, processing time = that delivery's time.
_LANDED_TEXT = ", ".join(
    f"CASE WHEN json_exists(obj, '$.{c}') THEN json_extract_string(obj, '$.{c}') END AS {c}"
    if c != "award_amount" else "TRY_CAST(json_extract_string(obj, '$.award_amount') AS DOUBLE) AS award_amount"
    for c in EVENT_FIELDS)

LANDED_CTE = f"""{ENVELOPES_CTE}, valid AS (
  SELECT *, row_number() OVER (PARTITION BY shard, sequence_number ORDER BY invoked_at, batch_id, position) AS rn
  FROM routed WHERE error IS NULL),
landed AS (
  SELECT shard, sequence_number, {_LANDED_TEXT},
         json_extract_string(obj, '$.award_amount') AS amount_text,
         '1.0' AS pipeline_version, 'passed' AS validation_status,
         timezone('UTC', invoked_at) AS processing_timestamp,
         CAST(year(timezone('UTC', invoked_at)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', invoked_at)) AS INTEGER) AS month,
         CAST(day(timezone('UTC', invoked_at)) AS INTEGER) AS day
  FROM valid WHERE rn = 1)"""

LANDED_EVENTS_SQL = f"""WITH {LANDED_CTE}
SELECT {", ".join(LANDED_COLUMNS)} FROM landed"""
