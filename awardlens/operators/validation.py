"""Decoding delivered envelopes and validating the award events they carry.

A delivery batch holds up to a few hundred envelopes in shard order. Each
envelope's ``data`` is base64 of UTF-8 JSON of one award event. Every step is a
column expression over the exploded envelopes, so a bad envelope becomes a
verdict, never a failed task: base64 and UTF-8 use ``try_*`` decoders and the
JSON is parsed with ``from_json`` (malformed text gives null). Payloads, parsed
objects and verdicts are computed once for each envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from awardlens.functions import is_decimal_numeral, parse_ymd
from awardlens.functions.json_text import as_written, computed_once, strict_object
from awardlens.schemas import EVENT_FIELDS, REQUIRED_FIELDS

# Every event field read as text: strings as their value, other JSON values as JSON text.
EVENT_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])

DECODE_ERROR = "Decode error"
NOT_A_NUMBER = "award_amount is not a number"
INVALID_AMOUNT = "Invalid award_amount"
INVALID_DATE = "Invalid award_date format"

PIPELINE_VERSION = "1.0"
VALIDATION_PASSED = "passed"


def envelopes(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per envelope with its 0-based ``position`` in the batch.

    With ``keep_empty`` a batch without envelopes yields one row whose envelope
    columns are null, so per-batch counts can report zeros.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return batches.select("batch_id", "shard_id", "invoked_at", explode("records").alias("position", "e")).select(
        "batch_id", "shard_id", "invoked_at", "position",
        F.col("e.event_id").alias("event_id"),
        F.col("e.sequence_number").alias("sequence_number"),
        F.col("e.partition_key").alias("partition_key"),
        F.col("e.arrival_ts").alias("arrival_ts"),
        F.col("e.data").alias("data"),
    )


def decode_payload(data: Column) -> Column:
    """base64 text -> bytes -> UTF-8 text; null when either step fails."""
    raw = F.call_function("try_to_binary", data, F.lit("base64"))
    return F.call_function("try_validate_utf8", raw.cast("string"))


def decode_envelopes(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Unnest delivery batches and decode every payload, keeping shard and sequence number."""
    decoded = computed_once(envelopes(batches, keep_empty), payload=decode_payload(F.col("data")))
    parsed = computed_once(decoded, parsed=strict_object(F.col("payload"), EVENT_TEXT_SCHEMA))
    return parsed.select(
        "batch_id", "position", "event_id",
        F.substring_index("event_id", ":", 1).alias("shard"),
        "sequence_number", "partition_key", "arrival_ts", "payload",
        F.col("parsed").isNotNull().alias("decode_ok"),
        "invoked_at", "shard_id", "data", "parsed",
    )


def with_event_fields(decoded: DataFrame) -> DataFrame:
    """``keys`` (the payload's top-level keys) and ``f`` (its nine fields as text) in place of ``parsed``."""
    fields = F.struct(*[as_written(F.col("parsed.fields")[name]).alias(name) for name in EVENT_FIELDS])
    return computed_once(decoded, keys=F.col("parsed.keys"), f=fields).drop("parsed")


def required_error(keys: Column, fields: Column) -> Column:
    """The first required field, in check order, that is absent or JSON null / ""."""
    verdict = None
    for name in REQUIRED_FIELDS:
        value = fields[name]
        missing = ~F.array_contains(keys, name)
        empty = value.isNull() | (value == "")
        verdict = (F.when(missing, F.lit(f"Missing required field: {name}")) if verdict is None
                   else verdict.when(missing, F.lit(f"Missing required field: {name}")))
        verdict = verdict.when(empty, F.lit(f"Empty value for required field: {name}"))
    return verdict


def amount_error(amount_text: Column) -> Column:
    """Amount must be a finite JSON number or numeric text above zero."""
    value = amount_text.try_cast("double")
    finite = is_decimal_numeral(amount_text) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return (F.when(~F.coalesce(finite, F.lit(False)), F.lit(NOT_A_NUMBER))
            .when(value <= 0, F.lit(INVALID_AMOUNT)))


def date_error(date_text: Column) -> Column:
    """Award date must be a real calendar date written year-month-day (1- or 2-digit month and day)."""
    return F.when(parse_ymd(date_text).isNull(), F.lit(INVALID_DATE))


def validate_route(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Every envelope with its verdict: the first failure among decode, required fields, amount and date.

    With ``keep_empty`` a batch without envelopes has one row without a position.
    """
    checked = with_event_fields(decode_envelopes(batches, keep_empty))
    f = F.col("f")
    error = (F.when(~F.col("decode_ok"), F.lit(DECODE_ERROR))
             .otherwise(F.coalesce(required_error(F.col("keys"), f),
                                   amount_error(f["award_amount"]),
                                   date_error(f["award_date"]))))
    return computed_once(checked, error=error).withColumn("valid", F.col("error").isNull())


def validate_required(batches: DataFrame) -> DataFrame:
    checked = with_event_fields(decode_envelopes(batches)).where("decode_ok")
    return checked.select("batch_id", "position", required_error(F.col("keys"), F.col("f")).alias("error"))


def validate_amount(batches: DataFrame) -> DataFrame:
    checked = with_event_fields(decode_envelopes(batches)).where("decode_ok")
    return checked.select("batch_id", "position", amount_error(F.col("f.award_amount")).alias("error"))


def validate_date(batches: DataFrame) -> DataFrame:
    checked = with_event_fields(decode_envelopes(batches)).where("decode_ok")
    return checked.select("batch_id", "position", date_error(F.col("f.award_date")).alias("error"))


def event_columns(fields: Column) -> list[Column]:
    """The nine event fields as landed: text as given, the amount as a number."""
    return [
        fields["award_amount"].try_cast("double").alias(name) if name == "award_amount" else fields[name].alias(name)
        for name in EVENT_FIELDS
    ]


def tag_records(routed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Valid events with the pipeline's tags.

    ``processed_at`` defaults to the time the validator was invoked for the
    delivery, so every row of one delivery shares it and a replay of the same
    delivery tags it identically.
    """
    clock = F.col("invoked_at") if processed_at is None else processed_at
    return routed.where("valid").select(
        "batch_id", "position", "event_id", "shard", "sequence_number",
        *event_columns(F.col("f")),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.lit(VALIDATION_PASSED).alias("validation_status"),
        clock.alias("processing_timestamp"),
    )


def quarantine(routed: DataFrame) -> DataFrame:
    """Rejected envelopes with their reason, for the quarantine table."""
    return routed.where(F.col("position").isNotNull() & ~F.col("valid")).select(
        "batch_id", "position", "event_id", "shard", "sequence_number", "invoked_at", "payload", "error")


def batch_outcomes(batches: DataFrame) -> DataFrame:
    """Per delivery batch: envelopes, those that pass validation and those that fail."""
    return count_outcomes(validate_route(batches, keep_empty=True))


def count_outcomes(routed: DataFrame) -> DataFrame:
    """Outcomes per batch of verdicts that keep batches without envelopes.

    Envelopes of one batch sit in one input partition, so the partial
    aggregation already reduces them to one row per batch before the shuffle.
    """
    present = F.col("position").isNotNull()
    counts = routed.groupBy("batch_id", "shard_id").agg(
        F.count_if(present).alias("records"), F.count_if(present & F.col("valid")).alias("success_count"))
    return counts.withColumn("error_count", F.col("records") - F.col("success_count"))


def reject_summary(routed: DataFrame) -> DataFrame:
    """Rejected envelopes per reason: deliveries and distinct events."""
    return (routed.where(~F.col("valid")).groupBy("error")
            .agg(F.count(F.lit(1)).alias("rejected"), F.count_distinct("event_id").alias("distinct_events")))


# Expected-result SQL (DuckDB, over ``delivery_batches``) for the decoding and validation jobs.

ENVELOPES_CTE = r"""
env AS (
  SELECT b.batch_id, b.shard_id, b.invoked_at, CAST(t.i AS INTEGER) AS position, b.records[t.i + 1] AS r
  FROM delivery_batches b, range(CAST(len(b.records) AS BIGINT)) t(i)),
decoded AS (
  SELECT batch_id, shard_id, invoked_at, position, r.event_id AS event_id,
         split_part(r.event_id, ':', 1) AS shard, r.sequence_number AS sequence_number,
         r.partition_key AS partition_key, timezone('UTC', r.arrival_ts) AS arrival_ts,
         TRY(decode(from_base64(r.data))) AS payload
  FROM env),
checked AS (
  SELECT *, COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE) AS decode_ok
  FROM decoded),
guarded AS (
  SELECT *, CASE WHEN decode_ok THEN payload END AS obj FROM checked),
fields AS (
  SELECT *,
    CASE
      WHEN NOT json_exists(obj, '$.contract_id') THEN 'Missing required field: contract_id'
      WHEN COALESCE(json_extract_string(obj, '$.contract_id'), '') = '' THEN 'Empty value for required field: contract_id'
      WHEN NOT json_exists(obj, '$.vendor_name') THEN 'Missing required field: vendor_name'
      WHEN COALESCE(json_extract_string(obj, '$.vendor_name'), '') = '' THEN 'Empty value for required field: vendor_name'
      WHEN NOT json_exists(obj, '$.award_amount') THEN 'Missing required field: award_amount'
      WHEN COALESCE(json_extract_string(obj, '$.award_amount'), '') = '' THEN 'Empty value for required field: award_amount'
      WHEN NOT json_exists(obj, '$.agency_name') THEN 'Missing required field: agency_name'
      WHEN COALESCE(json_extract_string(obj, '$.agency_name'), '') = '' THEN 'Empty value for required field: agency_name'
      WHEN NOT json_exists(obj, '$.award_date') THEN 'Missing required field: award_date'
      WHEN COALESCE(json_extract_string(obj, '$.award_date'), '') = '' THEN 'Empty value for required field: award_date'
      WHEN NOT json_exists(obj, '$.ingestion_timestamp') THEN 'Missing required field: ingestion_timestamp'
      WHEN COALESCE(json_extract_string(obj, '$.ingestion_timestamp'), '') = ''
        THEN 'Empty value for required field: ingestion_timestamp'
    END AS required_error,
    CASE
      WHEN NOT COALESCE(regexp_full_match(json_extract_string(obj, '$.award_amount'),
                                          '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        AND isfinite(TRY_CAST(json_extract_string(obj, '$.award_amount') AS DOUBLE)), FALSE)
        THEN 'award_amount is not a number'
      WHEN TRY_CAST(json_extract_string(obj, '$.award_amount') AS DOUBLE) <= 0 THEN 'Invalid award_amount'
    END AS amount_error,
    CASE
      WHEN COALESCE(json_type(obj, '$.award_date') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(obj, '$.award_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    AND try_strptime(json_extract_string(obj, '$.award_date'), '%Y-%m-%d') IS NOT NULL, FALSE)
        THEN NULL
      ELSE 'Invalid award_date format'
    END AS date_error
  FROM guarded),
routed AS (
  SELECT *, CASE WHEN NOT decode_ok THEN 'Decode error'
                 ELSE COALESCE(required_error, amount_error, date_error) END AS error
  FROM fields)
"""

ENVELOPE_DECODE_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, event_id, shard, sequence_number, partition_key, arrival_ts, payload, decode_ok
FROM checked"""

VALIDATE_ROUTE_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, event_id, error IS NULL AS valid, error FROM routed"""

VALIDATE_REQUIRED_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, required_error AS error FROM fields WHERE decode_ok"""

VALIDATE_AMOUNT_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, amount_error AS error FROM fields WHERE decode_ok"""

VALIDATE_DATE_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, date_error AS error FROM fields WHERE decode_ok"""

BATCH_OUTCOMES_SQL = f"""WITH {ENVELOPES_CTE}, per_batch AS (
  SELECT batch_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE error IS NULL) AS success_count
  FROM routed GROUP BY batch_id)
SELECT b.batch_id, b.shard_id, COALESCE(p.records, 0) AS records, COALESCE(p.success_count, 0) AS success_count,
       COALESCE(p.records, 0) - COALESCE(p.success_count, 0) AS error_count
FROM delivery_batches b LEFT JOIN per_batch p USING (batch_id)"""

REJECT_SUMMARY_SQL = f"""WITH {ENVELOPES_CTE}
SELECT error, COUNT(*) AS rejected, COUNT(DISTINCT event_id) AS distinct_events
FROM routed WHERE error IS NOT NULL GROUP BY error"""

TAG_RECORDS_SQL = f"""WITH {ENVELOPES_CTE}
SELECT batch_id, position, event_id,
       {", ".join(
           f"CASE WHEN json_exists(obj, '$.{c}') THEN json_extract_string(obj, '$.{c}') END AS {c}"
           if c != "award_amount" else "TRY_CAST(json_extract_string(obj, '$.award_amount') AS DOUBLE) AS award_amount"
           for c in EVENT_FIELDS)},
       '1.0' AS pipeline_version, 'passed' AS validation_status, timezone('UTC', invoked_at) AS processing_timestamp
FROM routed WHERE error IS NULL"""
