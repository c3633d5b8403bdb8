"""Cleaning the raw layer into typed awards, and picking the latest version of each award."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from awardlens.functions import parse_iso_utc, parse_ymd, to_money
from awardlens.schemas import CLEANED_COLUMNS


def clean_awards(raw: DataFrame, observation: Observation | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project and type the raw award fields.

    Keeps every row with a non-null ``contract_id`` whose amount text is a
    decimal numeral that rounds (half up, to cents) to a positive value fitting
    decimal(18,2). Empty ids and repeated rows are kept; NaN and Infinity are
    dropped. Dates read as ``yyyy-M-d`` (else null), arrival times as UTC ISO
    text (else null). Text columns are copied without trimming or re-casing.

    With an ``observation``, the rows before and after cleaning are counted in
    the same pass as the job's own action (``raw_rows``, ``cleaned_rows``).
    """
    if observation is not None:
        raw = raw.observe(observation, F.count(F.lit(1)).alias("raw_rows"),
                          F.count_if(_keep(raw)).alias("cleaned_rows"))
    return raw.where(_keep(raw)).select(
        "contract_id",
        "agency_name",
        "vendor_name",
        to_money(F.col("award_amount")).alias("award_amount"),
        parse_ymd(F.col("award_date")).alias("award_date"),
        "contract_type",
        "naics_code",
        parse_iso_utc(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        "source",
        *carry,
    )


def _keep(raw: DataFrame):
    amount = to_money(raw["award_amount"])
    return raw["contract_id"].isNotNull() & F.coalesce(amount > 0, F.lit(False))


def latest_award_versions(raw: DataFrame) -> DataFrame:
    """One row per ``contract_id``: the cleaned values of its latest version, with its sequence number.

    The latest version has the latest arrival time (unreadable is oldest), then
    the latest landing time, then the greatest sequence number. Identical rows
    collapse to one; versions tied on all of these keys resolve to the greatest
    remaining values (nulls lowest), so the choice never depends on partitioning. Done as a
    ``max`` over a struct ordered by those keys, so each task pre-aggregates
    before the shuffle and an award resent millions of times never gathers its
    copies in one place.
    """
    keyed = raw.where(_keep(raw)).select(
        "contract_id",
        F.struct(
            parse_iso_utc(F.col("ingestion_timestamp")).alias("arrived"),
            parse_iso_utc(F.col("processing_timestamp")).alias("landed"),
            # Sequence numbers are decimal digit strings: longer is greater, then by text.
            F.length("sequence_number").alias("seq_len"),
            F.col("sequence_number").alias("seq_text"),
            *_cleaned_exprs(),
            F.col("sequence_number"),
        ).alias("v"),
    )
    best = keyed.groupBy("contract_id").agg(F.max("v").alias("v"))
    return best.select("contract_id", *[F.col(f"v.{c}").alias(c) for c in CLEANED_COLUMNS[1:]], F.col("v.sequence_number"))


def _cleaned_exprs():
    return [
        F.col("agency_name"),
        F.col("vendor_name"),
        to_money(F.col("award_amount")).alias("award_amount"),
        parse_ymd(F.col("award_date")).alias("award_date"),
        F.col("contract_type"),
        F.col("naics_code"),
        parse_iso_utc(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        F.col("source"),
    ]


# Expected-result SQL (DuckDB, over the table ``raw_awards``) stating what clean_awards returns.
CLEAN_AWARDS_SQL = r"""
SELECT contract_id, agency_name, vendor_name,
       TRY_CAST(award_amount AS DECIMAL(18,2)) AS award_amount,
       CASE WHEN regexp_full_match(award_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(award_date, '%Y-%m-%d') AS DATE) END AS award_date,
       contract_type, naics_code,
       TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
       source
FROM raw_awards
WHERE contract_id IS NOT NULL
  AND regexp_full_match(award_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  AND TRY_CAST(award_amount AS DECIMAL(18,2)) > 0
"""

# Expected-result SQL for latest_award_versions: rank the versions of each award id.
RAW_AWARD_DEDUP_SQL = r"""
WITH kept AS (
  SELECT r.*, TRY_CAST(processing_timestamp AS TIMESTAMP) AS landed
  FROM raw_awards r
  WHERE contract_id IS NOT NULL
    AND regexp_full_match(award_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND TRY_CAST(award_amount AS DECIMAL(18,2)) > 0
), cleaned AS (
  SELECT contract_id, agency_name, vendor_name,
         TRY_CAST(award_amount AS DECIMAL(18,2)) AS award_amount,
         CASE WHEN regexp_full_match(award_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(award_date, '%Y-%m-%d') AS DATE) END AS award_date,
         contract_type, naics_code,
         TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
         source, sequence_number, landed
  FROM kept
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY contract_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, landed DESC NULLS LAST,
             length(sequence_number) DESC NULLS LAST, sequence_number DESC NULLS LAST,
             agency_name DESC NULLS LAST, vendor_name DESC NULLS LAST, award_amount DESC NULLS LAST,
             award_date DESC NULLS LAST, contract_type DESC NULLS LAST, naics_code DESC NULLS LAST,
             source DESC NULLS LAST) AS rn
  FROM cleaned
)
SELECT contract_id, agency_name, vendor_name, award_amount, award_date, contract_type, naics_code,
       ingestion_timestamp, source, sequence_number
FROM ranked WHERE rn = 1
"""
