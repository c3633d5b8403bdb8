"""Turning stored award-search responses into award events.

A response body is JSON text ``{"limit", "results": [...], "page_metadata", ...}``.
Bodies are parsed with a declared schema (``results`` as an array of JSON
texts, each element then read as a map of key -> value text), so a malformed
body or element gives nulls instead of failing the task, and a key that is
absent can be told apart from one that is JSON null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from awardlens.functions import is_decimal_numeral
from awardlens.functions.json_text import as_written, computed_once, json_object, strict_object
from awardlens.operators.cleaning import CLEAN_AWARDS_SQL
from awardlens.schemas import EVENT_FIELDS

# The search service's field names, and the award event field each becomes.
SERVICE_FIELDS = {
    "award_id": "Award ID",
    "recipient_name": "Recipient Name",
    "award_amount": "Award Amount",
    "awarding_agency": "Awarding Agency",
    "award_date": "Award Date",
    "contract_award_type": "Contract Award Type",
    "naics_code": "NAICS Code",
    "period_of_performance_start_date": "period_of_performance_start_date",
    "action_date": "action_date",
}
EVENT_SOURCE = "public-award-search"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

RESPONSE_SCHEMA = StructType([StructField("results", ArrayType(StringType()))])


def _results(body: Column) -> Column:
    """The body's ``results`` as an array of element JSON texts (numbers marked); null unless the body is a
    JSON object whose ``results`` is an array."""
    return strict_object(body, RESPONSE_SCHEMA)["fields"]["results"]


def _element(text: Column) -> Column:
    return F.transform_values(F.from_json(text, "map<string,string>"), lambda _, value: as_written(value))


def unnested_results(pages: DataFrame) -> DataFrame:
    """One row per element of ``results`` with its 0-based ``result_index`` and the element as a map."""
    elements = pages.select("page_id", "fetched_at", F.posexplode(_results(F.col("body"))).alias("result_index", "text"))
    return computed_once(elements, award=_element(F.col("text"))).drop("text")


def response_unnest(pages: DataFrame) -> DataFrame:
    """Stored responses as one row per returned award, the service's fields kept as text."""
    award = F.col("award")
    return unnested_results(pages).select(
        "page_id", "result_index",
        *[award[key].alias(name) for name, key in SERVICE_FIELDS.items()])


def _text_or_blank(award: Column, key: str) -> Column:
    """Absent key gives "", JSON null stays null, any other value is its text."""
    return F.when(F.map_contains_key(award, key), award[key]).otherwise(F.lit(""))


def _non_empty(value: Column) -> Column:
    return F.when(value.isNotNull() & (value != ""), value)


def service_amount(award: Column) -> Column:
    """``Award Amount`` as a number; numeric text accepted; absent, null, empty or unreadable is 0."""
    text = award["Award Amount"]
    value = text.try_cast("double")
    readable = is_decimal_numeral(text) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(F.coalesce(readable, F.lit(False)), value).otherwise(F.lit(0.0))


def normalized_event_columns(award: Column, fetched_at: Column, ingested_at: Column) -> list[Column]:
    """The nine award event fields of one search result, in event order."""
    fallback_date = F.date_format(F.to_date(fetched_at), "yyyy-MM-dd")
    return [
        _text_or_blank(award, "Award ID").alias("contract_id"),
        _text_or_blank(award, "Recipient Name").alias("vendor_name"),
        service_amount(award).alias("award_amount"),
        _text_or_blank(award, "Awarding Agency").alias("agency_name"),
        F.coalesce(_non_empty(award["Award Date"]),
                   _non_empty(award["period_of_performance_start_date"]),
                   _non_empty(award["action_date"]),
                   fallback_date).alias("award_date"),
        _text_or_blank(award, "Contract Award Type").alias("contract_type"),
        award["NAICS Code"].alias("naics_code"),
        F.date_format(ingested_at, ISO_MICROS).alias("ingestion_timestamp"),
        F.lit(EVENT_SOURCE).alias("source"),
    ]


def normalize_awards(pages: DataFrame, ingested_at: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rename and default each search result into the nine-field award event (nothing dropped).

    ``ingested_at`` is the ingest clock; it defaults to the query's current time.
    """
    clock = F.current_timestamp() if ingested_at is None else ingested_at
    rows = unnested_results(pages)
    return rows.select("page_id", "result_index", *carry,
                       *normalized_event_columns(F.col("award"), F.col("fetched_at"), clock))


def is_publishable(contract_id: Column, amount: Column) -> Column:
    """A non-empty award id (blanks count as non-empty) and a positive amount."""
    return contract_id.isNotNull() & (contract_id != "") & (amount > 0)


def publishable_filter(events: DataFrame) -> DataFrame:
    """Normalised events that may be published."""
    return events.where(is_publishable(F.col("contract_id"), F.col("award_amount")))


def envelope_encode(events: DataFrame) -> DataFrame:
    """Each event as UTF-8 JSON bytes with all nine keys (nulls written as null), keyed by agency."""
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(
        "page_id", "result_index",
        F.coalesce(F.col("agency_name"), F.lit("default")).alias("partition_key"),
        F.encode(body, "UTF-8").alias("data"),
    )


def envelope_decode_events(encoded: DataFrame) -> DataFrame:
    """Inverse of :func:`envelope_encode`: the nine event fields back from the bytes."""
    schema = ", ".join(f"{c} {'double' if c == 'award_amount' else 'string'}" for c in EVENT_FIELDS)
    return encoded.select("page_id", "result_index",
                          F.from_json(F.decode("data", "UTF-8"), schema).alias("e")).select(
        "page_id", "result_index", *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS])


def search_award_dedup(pages: DataFrame) -> DataFrame:
    """One current record per award id among publishable results, with how often it was seen.

    The current record comes from the latest fetch, then the larger page id, then
    the earlier position; chosen with a ``max`` over an ordered struct so copies
    are reduced per task before the shuffle.
    """
    pub = publishable_filter(normalize_awards(pages, carry=("fetched_at",)))
    fields = ["vendor_name", "award_amount", "agency_name", "award_date", "contract_type", "naics_code"]
    best = pub.groupBy("contract_id").agg(
        F.max(F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("result_index")).alias("neg_index"),
                       *[F.col(c) for c in fields])).alias("v"),
        F.count(F.lit(1)).alias("pages_seen"))
    return best.select("contract_id", *[F.col(f"v.{c}").alias(c) for c in fields],
                       F.col("v.page_id").alias("last_page_id"), "pages_seen")


def page_class(status: Column, parsed: Column) -> Column:
    """'error' for a failed fetch, 'malformed' for a body that is not a JSON object (``parsed`` is null),
    'empty' without a non-empty ``results`` array, else 'ok'."""
    return (F.when(status != 200, F.lit("error"))
            .when(parsed.isNull(), F.lit("malformed"))
            .when(F.coalesce(F.size(parsed["fields"]["results"]), F.lit(0)) <= 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def search_page_outcomes(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day: pages by class, results in ok pages and publishable results.

    Each page is judged on its own row with higher-order functions over its
    results array, so there is no explode and no join back to pages.
    """
    def publishable(text: Column) -> Column:
        award = _element(text)
        return F.coalesce(is_publishable(_text_or_blank(award, "Award ID"), service_amount(award)), F.lit(False))

    parsed = computed_once(pages, parsed=strict_object(F.col("body"), RESPONSE_SCHEMA))
    results = F.col("parsed.fields.results")
    per_page = computed_once(
        parsed, cls=page_class(F.col("http_status"), F.col("parsed")),
        n_publishable=F.coalesce(F.size(F.filter(results, publishable)), F.lit(0)),
    ).select(F.to_date("fetched_at").alias("fetch_date"), "cls", "n_publishable",
             F.when(F.col("cls") == "ok", F.size(results)).otherwise(0).alias("n_results"))
    return (per_page.groupBy("fetch_date")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(F.col("cls") == "ok").alias("ok_pages"),
                 F.count_if(F.col("cls") == "empty").alias("empty_pages"),
                 F.count_if(F.col("cls") == "malformed").alias("malformed_pages"),
                 F.count_if(F.col("cls") == "error").alias("error_pages"),
                 F.sum(F.col("n_results").cast("long")).alias("results"),
                 F.sum(F.col("n_publishable").cast("long")).alias("publishable")))


DEFAULT_TYPES = ("A", "B", "C", "D")


def award_search(cleaned: DataFrame, as_of: _dt.date = _dt.date(2025, 12, 31), days: int = 30,
                 types=DEFAULT_TYPES, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of recent awards of the chosen types, largest amount first.

    Sorting with a limit and offset is planned as a take-ordered: each task
    keeps only its best ``page * limit`` rows.
    """
    start = as_of - _dt.timedelta(days=days)
    return (cleaned.where(F.col("award_date").between(F.lit(start), F.lit(as_of))
                          & F.col("contract_type").isin(list(types)))
            .select("contract_id", "vendor_name", "award_amount", "agency_name", "award_date",
                    "contract_type", "naics_code")
            .orderBy(F.desc("award_amount"), F.asc("contract_id"), F.asc_nulls_last("vendor_name"),
                     F.asc_nulls_last("agency_name"), F.asc("award_date"), F.asc_nulls_last("naics_code"))
            .offset((page - 1) * limit)
            .limit(limit))


# Expected-result SQL (DuckDB, over ``raw_awards``) for award_search with its default parameters.
AWARD_SEARCH_SQL = f"""
WITH cleaned AS ({CLEAN_AWARDS_SQL})
SELECT contract_id, vendor_name, award_amount, agency_name, award_date, contract_type, naics_code
FROM cleaned
WHERE award_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND contract_type IN ('A', 'B', 'C', 'D')
ORDER BY award_amount DESC, contract_id, vendor_name NULLS LAST, agency_name NULLS LAST, award_date,
         naics_code NULLS LAST
LIMIT 100
"""


# Expected-result SQL (DuckDB, over ``search_pages``) for the search-response jobs without a clock.

_PAGE_ELEMENTS = r"""
objects AS (
  SELECT page_id, fetched_at, body FROM search_pages
  WHERE COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                         AND json_type(body, '$.results') = 'ARRAY' END, FALSE)),
elements AS (
  SELECT page_id, fetched_at, CAST(i AS INTEGER) AS result_index,
         json_extract(body, '$.results[' || CAST(i AS VARCHAR) || ']') AS e
  FROM objects, range(CAST(json_array_length(body, '$.results') AS BIGINT)) t(i)),
fields AS (
  SELECT page_id, fetched_at, result_index,
         CASE WHEN json_exists(e, '$."Award ID"') THEN json_extract_string(e, '$."Award ID"') ELSE '' END AS contract_id,
         CASE WHEN json_exists(e, '$."Recipient Name"') THEN json_extract_string(e, '$."Recipient Name"') ELSE '' END
           AS vendor_name,
         CASE WHEN regexp_full_match(json_extract_string(e, '$."Award Amount"'),
                                     '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND isfinite(TRY_CAST(json_extract_string(e, '$."Award Amount"') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e, '$."Award Amount"') AS DOUBLE) ELSE 0.0 END AS award_amount,
         CASE WHEN json_exists(e, '$."Awarding Agency"') THEN json_extract_string(e, '$."Awarding Agency"') ELSE '' END
           AS agency_name,
         COALESCE(NULLIF(json_extract_string(e, '$."Award Date"'), ''),
                  NULLIF(json_extract_string(e, '$.period_of_performance_start_date'), ''),
                  NULLIF(json_extract_string(e, '$.action_date'), ''),
                  strftime(CAST(timezone('UTC', fetched_at) AS DATE), '%Y-%m-%d')) AS award_date,
         CASE WHEN json_exists(e, '$."Contract Award Type"') THEN json_extract_string(e, '$."Contract Award Type"')
              ELSE '' END AS contract_type,
         json_extract_string(e, '$."NAICS Code"') AS naics_code,
         e
  FROM elements),
publishable AS (
  SELECT * FROM fields WHERE contract_id IS NOT NULL AND contract_id <> '' AND award_amount > 0)
"""

RESPONSE_UNNEST_SQL = f"""WITH {_PAGE_ELEMENTS}
SELECT page_id, result_index,
       json_extract_string(e, '$."Award ID"') AS award_id,
       json_extract_string(e, '$."Recipient Name"') AS recipient_name,
       json_extract_string(e, '$."Award Amount"') AS award_amount,
       json_extract_string(e, '$."Awarding Agency"') AS awarding_agency,
       json_extract_string(e, '$."Award Date"') AS award_date,
       json_extract_string(e, '$."Contract Award Type"') AS contract_award_type,
       json_extract_string(e, '$."NAICS Code"') AS naics_code,
       json_extract_string(e, '$.period_of_performance_start_date') AS period_of_performance_start_date,
       json_extract_string(e, '$.action_date') AS action_date
FROM fields"""

SEARCH_AWARD_DEDUP_SQL = f"""WITH {_PAGE_ELEMENTS}, ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY contract_id) AS pages_seen,
         row_number() OVER (PARTITION BY contract_id ORDER BY fetched_at DESC, page_id DESC, result_index) AS rn
  FROM publishable)
SELECT contract_id, vendor_name, award_amount, agency_name, award_date, contract_type, naics_code,
       page_id AS last_page_id, pages_seen
FROM ranked WHERE rn = 1"""

SEARCH_PAGE_OUTCOMES_SQL = f"""WITH {_PAGE_ELEMENTS},
classed AS (
  SELECT page_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
         CASE WHEN http_status <> 200 THEN 'error'
              WHEN NOT is_object THEN 'malformed'
              WHEN COALESCE(json_type(obj, '$.results') = 'ARRAY' AND json_array_length(obj, '$.results') > 0,
                            FALSE) THEN 'ok'
              ELSE 'empty' END AS cls,
         CASE WHEN COALESCE(json_type(obj, '$.results') = 'ARRAY', FALSE)
              THEN json_array_length(obj, '$.results') ELSE 0 END AS n
  FROM (SELECT *, CASE WHEN is_object THEN body END AS obj
        FROM (SELECT *, COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS is_object
              FROM search_pages))),
pub AS (SELECT page_id, COUNT(*) AS n_pub FROM publishable GROUP BY page_id)
SELECT fetch_date, COUNT(*) AS pages,
       COUNT(*) FILTER (WHERE cls = 'ok') AS ok_pages,
       COUNT(*) FILTER (WHERE cls = 'empty') AS empty_pages,
       COUNT(*) FILTER (WHERE cls = 'malformed') AS malformed_pages,
       COUNT(*) FILTER (WHERE cls = 'error') AS error_pages,
       CAST(COALESCE(SUM(n) FILTER (WHERE cls = 'ok'), 0) AS BIGINT) AS results,
       CAST(COALESCE(SUM(COALESCE(p.n_pub, 0)), 0) AS BIGINT) AS publishable
FROM classed c LEFT JOIN pub p USING (page_id)
GROUP BY fetch_date"""
