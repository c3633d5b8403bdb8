"""The three anomaly rules and the anomaly score.

Rule 1 (award spike): the amount is above ``factor`` times the agency's mean
over the 91 award dates ending on the award's date (both ends included).
Rule 2 (vendor concentration): the vendor won awards from ``min_agencies`` or
more distinct agencies in the award's Monday-to-Sunday week.
Rule 3 (modification inflation): the amount is above ``factor`` times the
vendor's mean over all of its awards.

Scale notes. Every baseline is computed as an aggregate first (partial
aggregation runs before any shuffle) and joined back on its key with null-safe
equality, instead of a window over the award rows: a window would put all rows
of a hot agency or vendor into one task, and a sliding range frame would be
recomputed per row. The rolling frame runs over one row per (agency, day). The
joins are plain equi-joins so adaptive execution can turn them into broadcasts
once the aggregates are measured small, and split skewed keys otherwise.

Means are exact: sums stay decimal and comparisons cross-multiply
(``amount * n > factor * total``), so ties are never flagged by rounding.
The ``*_as_written`` functions compute the rules in their literal first form:
an all-time agency mean, and a weekly join on vendor alone with year-less week
numbers, which repeats award rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from awardlens.functions import exact_mean, exceeds, iso_week, week_start
from awardlens.operators.cleaning import CLEAN_AWARDS_SQL
from awardlens.operators.sliding import agency_rolling_median, vendor_any_week_agencies
from awardlens.schemas import SCORED_COLUMNS

SPIKE_FACTOR = 3
MIN_AGENCIES = 3
INFLATION_FACTOR = 1.5
FRAME_DAYS = 90
HIGH_RISK_SCORE = 2


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# ---------------------------------------------------------------- rule 1 inputs

def agency_frame_totals(cleaned: DataFrame, frame_days: int = FRAME_DAYS) -> DataFrame:
    """Per (agency, award date): amount total and row count over the frame ending that day.

    The frame is the ``frame_days + 1`` award dates ending on the day. Null
    agencies form one group; a null date's frame is the agency's null-dated rows.
    """
    daily = cleaned.groupBy("agency_name", "award_date").agg(
        F.sum("award_amount").alias("day_total"), F.count(F.lit(1)).alias("day_rows"))
    frame = (Window.partitionBy("agency_name")
             .orderBy(F.unix_date("award_date"))
             .rangeBetween(-frame_days, 0))
    return daily.select(
        "agency_name", "award_date",
        F.sum("day_total").over(frame).alias("frame_total"),
        F.sum("day_rows").over(frame).alias("frame_rows"),
    )


def agency_all_time_totals(cleaned: DataFrame) -> DataFrame:
    """Per agency: amount total and row count over all dates."""
    return cleaned.groupBy("agency_name").agg(
        F.sum("award_amount").alias("frame_total"), F.count(F.lit(1)).alias("frame_rows"))


def _frames(cleaned: DataFrame, frame_days: int, median: bool) -> DataFrame:
    if not median:
        return agency_frame_totals(cleaned, frame_days)
    return agency_rolling_median(cleaned, frame_days).select(
        "agency_name", "award_date", F.col("median_amount").alias("frame_total"), F.lit(1).cast("long").alias("frame_rows"))


def with_agency_frame(cleaned: DataFrame, frame_days: int = FRAME_DAYS, median: bool = False,
                      frames: DataFrame | None = None) -> DataFrame:
    """Attach ``frame_total``, ``frame_rows`` and ``agency_90day_avg`` to every cleaned row.

    With ``median``, the frame's median amount stands in for its mean, so that
    one huge award doesn't hide the ones after it. A caller that already has the
    totals of :func:`agency_frame_totals` passes them as ``frames``.
    """
    totals = _frames(cleaned, frame_days, median) if frames is None else frames
    joined = _null_safe_join(cleaned, totals, ["agency_name", "award_date"])
    return joined.withColumn("agency_90day_avg", exact_mean(F.col("frame_total"), F.col("frame_rows")))


def with_agency_all_time(cleaned: DataFrame) -> DataFrame:
    joined = _null_safe_join(cleaned, agency_all_time_totals(cleaned), ["agency_name"])
    return joined.withColumn("agency_90day_avg", exact_mean(F.col("frame_total"), F.col("frame_rows")))


def agency_rolling_avg(cleaned: DataFrame, frame_days: int = FRAME_DAYS) -> DataFrame:
    """Each award with its agency's mean amount over the 91 award dates ending on its date."""
    return with_agency_frame(cleaned, frame_days).select(
        "contract_id", "agency_name", "award_date", "award_amount", "agency_90day_avg")


def agency_rolling_avg_as_written(cleaned: DataFrame) -> DataFrame:
    """Each award with its agency's mean over all dates (the literal first form of the baseline)."""
    return with_agency_all_time(cleaned).select(
        "contract_id", "agency_name", "award_date", "award_amount", "agency_90day_avg")


def rule_award_spike(cleaned: DataFrame, factor: float = SPIKE_FACTOR, frame_days: int = FRAME_DAYS, median: bool = False) -> DataFrame:
    """Flag awards strictly above ``factor`` times their agency's frame mean (its median, if asked for)."""
    df = with_agency_frame(cleaned, frame_days, median)
    return df.select(
        "contract_id", "agency_name", "award_date", "award_amount", "agency_90day_avg",
        _flag(exceeds(F.col("award_amount"), factor, F.col("frame_total"), F.col("frame_rows"))).alias("flag_award_spike"),
    )


# ---------------------------------------------------------------- rule 2 inputs

def vendor_week_agencies(cleaned: DataFrame) -> DataFrame:
    """Distinct agencies per vendor and Monday-started week (rows with a vendor and a date)."""
    return (cleaned.where(F.col("vendor_name").isNotNull() & F.col("award_date").isNotNull())
            .groupBy("vendor_name", week_start(F.col("award_date")).alias("week_start"))
            .agg(F.count_distinct("agency_name").alias("vendor_agency_count")))


def vendor_week_agencies_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`vendor_week_agencies` with HyperLogLog counts, for very large volumes.

    The sketch merges partially per task, so no exact set of agencies is kept
    per vendor-week. It grows with what it holds: most vendors have few agencies
    in a week and need some bytes, not the registers for thousands. ``rsd`` is
    the relative standard deviation of large counts.
    """
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg("agency_name", log_registers)
    return (cleaned.where(F.col("vendor_name").isNotNull() & F.col("award_date").isNotNull())
            .groupBy("vendor_name", week_start(F.col("award_date")).alias("week_start"))
            .agg(F.hll_sketch_estimate(sketch).alias("vendor_agency_count")))


def _vendor_baselines(cleaned: DataFrame) -> DataFrame:
    """One row per (vendor, week start) present, null week included, with the week's
    distinct-agency count and the vendor's all-time amount total and row count.

    A task sends a vendor's name once, with the set of its weeks and agencies,
    rather than once for each of them. The set has no more entries than there
    are weeks times agencies, however many awards the vendor has.
    """
    week = F.struct(week_start(F.col("award_date")).alias("week_start"), F.col("agency_name"))
    vendors = cleaned.groupBy("vendor_name").agg(
        F.collect_set(week).alias("weeks"),
        F.sum("award_amount").cast("decimal(38,2)").alias("vendor_total"), F.count(F.lit(1)).alias("vendor_rows"))
    return (vendors.select("vendor_name", "vendor_total", "vendor_rows", F.inline("weeks"))
            .groupBy("vendor_name", "week_start")
            .agg(F.count("agency_name").alias("week_agencies"),
                 F.first("vendor_total").alias("vendor_total"), F.first("vendor_rows").alias("vendor_rows")))


def with_vendor_baselines(rows: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Attach ``vendor_agency_count`` (0 without vendor or date), ``vendor_total``,
    ``vendor_rows`` and ``vendor_avg_award`` to every row, with one join.

    The baselines are aggregated from ``cleaned`` (default: ``rows`` itself), so
    callers that already joined other baselines onto the rows pass the plain
    cleaned rows and keep those joins out of the aggregation.
    """
    keyed = rows.withColumn("week_start", week_start(F.col("award_date")))
    joined = _null_safe_join(keyed, _vendor_baselines(rows if cleaned is None else cleaned),
                             ["vendor_name", "week_start"])
    count = F.when(F.col("vendor_name").isNull() | F.col("award_date").isNull(), F.lit(0).cast("long")) \
        .otherwise(F.coalesce(F.col("week_agencies"), F.lit(0).cast("long")))
    return (joined.withColumn("vendor_agency_count", count)
            .withColumn("vendor_avg_award", exact_mean(F.col("vendor_total"), F.col("vendor_rows"))))


def vendor_week_join(cleaned: DataFrame) -> DataFrame:
    """Each award with the distinct-agency count of its vendor's week."""
    weekly = vendor_week_agencies(cleaned)
    keyed = cleaned.withColumn("week_start", week_start(F.col("award_date")))
    joined = keyed.join(weekly, ["vendor_name", "week_start"], "left")
    return joined.select(
        "contract_id", "vendor_name", "agency_name", "award_date", "award_amount",
        F.coalesce(F.col("vendor_agency_count"), F.lit(0).cast("long")).alias("vendor_agency_count"))


def _as_written_weekly_rows(rows: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned rows joined to (vendor, ISO week number) groups on vendor alone.

    Every award with a vendor appears once per (vendor, week number) group of
    its vendor, at most 54 times; an award without a vendor appears once with
    a null week and a count of 0. The groups also carry ``vendor_total`` and
    ``vendor_rows``, and are taken from ``cleaned`` (default: ``rows`` itself),
    so that nothing has to be joined to the repeated rows.
    """
    cleaned = rows if cleaned is None else cleaned
    named = F.col("vendor_name").isNotNull()
    weekly = cleaned.groupBy("vendor_name", F.when(named, iso_week(F.col("award_date"))).alias("week_num")).agg(
        F.count_distinct("agency_name").alias("agencies"),
        F.sum("award_amount").alias("week_total"), F.count(F.lit(1)).alias("week_rows"))
    vendor = Window.partitionBy("vendor_name")  # at most 54 rows
    weekly = weekly.select("vendor_name", "week_num", F.when(named, F.col("agencies")).otherwise(0).alias("vendor_agency_count"),
                           F.sum("week_total").over(vendor).alias("vendor_total"),
                           F.sum("week_rows").over(vendor).alias("vendor_rows"))
    return _null_safe_join(rows, weekly, ["vendor_name"])


def vendor_week_join_as_written(cleaned: DataFrame) -> DataFrame:
    """The literal weekly join: year-less ISO week numbers, joined on vendor alone."""
    return _as_written_weekly_rows(cleaned).select(
        "contract_id", "vendor_name", "agency_name", "award_date", "award_amount", "week_num", "vendor_agency_count")


def _count_any_week(rows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Put the most agencies of any seven days around the award in place of its calendar week's."""
    best = vendor_any_week_agencies(cleaned).select("vendor_name", "award_date", "max_agencies")
    joined = rows.join(best, ["vendor_name", "award_date"], "left")
    return joined.withColumn("vendor_agency_count", F.coalesce("max_agencies", F.lit(0).cast("long"))).select(*rows.columns)


def rule_vendor_concentration(cleaned: DataFrame, min_agencies: int = MIN_AGENCIES, any_week: bool = False) -> DataFrame:
    """Flag awards whose vendor won from ``min_agencies`` or more agencies in the same week.

    With ``any_week``, a week is any seven days that hold the award, not only the one from Monday to Sunday.
    """
    df = vendor_week_join(cleaned)
    df = _count_any_week(df, cleaned) if any_week else df
    return df.withColumn("flag_vendor_concentration",
                         _flag(F.col("vendor_agency_count") >= min_agencies))


# ---------------------------------------------------------------- rule 3 inputs

def vendor_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("vendor_name").agg(
        F.sum("award_amount").alias("vendor_total"), F.count(F.lit(1)).alias("vendor_rows"))


def vendor_avg_award(cleaned: DataFrame) -> DataFrame:
    """Each award with its vendor's mean over all of the vendor's awards (null vendors form one group)."""
    joined = _null_safe_join(cleaned, vendor_totals(cleaned), ["vendor_name"])
    return joined.select("contract_id", "vendor_name", "award_amount",
                         exact_mean(F.col("vendor_total"), F.col("vendor_rows")).alias("vendor_avg_award"))


def rule_modification_inflation(cleaned: DataFrame, factor: float = INFLATION_FACTOR) -> DataFrame:
    """Flag awards strictly above ``factor`` times their vendor's mean award."""
    joined = _null_safe_join(cleaned, vendor_totals(cleaned), ["vendor_name"])
    return joined.select(
        "contract_id", "vendor_name", "award_amount",
        exact_mean(F.col("vendor_total"), F.col("vendor_rows")).alias("vendor_avg_award"),
        _flag(exceeds(F.col("award_amount"), factor, F.col("vendor_total"), F.col("vendor_rows")))
        .alias("flag_modification_inflation"),
    )


# ---------------------------------------------------------------- scores

def _flag(condition: Column) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), 1).otherwise(0).cast("int")


def score_columns(spike: Column, concentration: Column, inflation: Column) -> list[Column]:
    s, c, i = _flag(spike), _flag(concentration), _flag(inflation)
    return [(s + c + i).cast("int").alias("anomaly_score"), s.alias("flag_award_spike"),
            c.alias("flag_vendor_concentration"), i.alias("flag_modification_inflation")]


def score_with_baselines(cleaned: DataFrame, spike_factor: float = SPIKE_FACTOR,
                         min_agencies: int = MIN_AGENCIES, inflation_factor: float = INFLATION_FACTOR,
                         frame_days: int = FRAME_DAYS, median: bool = False, any_week: bool = False,
                         frames: DataFrame | None = None) -> DataFrame:
    """Scored awards that still carry the exact baselines (``frame_total``,
    ``frame_rows``, ``vendor_total``, ``vendor_rows``) used by reports.

    ``median`` and ``any_week`` are those of :func:`rule_award_spike` and :func:`rule_vendor_concentration`,
    ``frames`` is that of :func:`with_agency_frame`.
    """
    frames = _frames(cleaned, frame_days, median) if frames is None else frames
    df = with_agency_frame(with_vendor_baselines(cleaned), frames=frames)
    df = _count_any_week(df, cleaned) if any_week else df
    amount = F.col("award_amount")
    flags = score_columns(
        exceeds(amount, spike_factor, F.col("frame_total"), F.col("frame_rows")),
        F.col("vendor_agency_count") >= min_agencies,
        exceeds(amount, inflation_factor, F.col("vendor_total"), F.col("vendor_rows")),
    )
    return df.select(*[c for c in df.columns if c not in ("week_start", "week_agencies")], *flags)


def anomaly_score(cleaned: DataFrame, **params) -> DataFrame:
    """Score every cleaned award on the three rules and project the fourteen processed columns."""
    return score_with_baselines(cleaned, **params).select(*SCORED_COLUMNS)


def anomaly_score_as_written(cleaned: DataFrame, spike_factor: float = SPIKE_FACTOR,
                             min_agencies: int = MIN_AGENCIES,
                             inflation_factor: float = INFLATION_FACTOR) -> DataFrame:
    """Score with the literal first form of the rules: all-time agency mean, vendor-only weekly join.

    The weekly join repeats every award up to 54 times, so it comes last: only
    the awards themselves are shuffled, never their repetitions.
    """
    rows = _null_safe_join(cleaned, agency_all_time_totals(cleaned), ["agency_name"])
    rows = _as_written_weekly_rows(rows, cleaned)
    amount = F.col("award_amount")
    flags = score_columns(
        exceeds(amount, spike_factor, F.col("frame_total"), F.col("frame_rows")),
        F.col("vendor_agency_count") >= min_agencies,
        exceeds(amount, inflation_factor, F.col("vendor_total"), F.col("vendor_rows")),
    )
    return rows.select(
        "*",
        exact_mean(F.col("frame_total"), F.col("frame_rows")).alias("agency_90day_avg"),
        *flags,
    ).select(*SCORED_COLUMNS)


def high_risk_filter(scored: DataFrame, min_score: int = HIGH_RISK_SCORE) -> DataFrame:
    """The high-risk awards (score of ``min_score`` or more): the curated layer."""
    return scored.where(F.col("anomaly_score") >= min_score)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over ``raw_awards`` that state the rules by brute force: each
# award's frame is found by a self-join, not by a window over daily totals.

SCORED_CTE = f"""
cleaned AS (SELECT row_number() OVER () AS rid, * FROM ({CLEAN_AWARDS_SQL})),
frame AS (
  SELECT r.rid, SUM(p.award_amount) AS frame_total, COUNT(*) AS frame_rows
  FROM cleaned r JOIN cleaned p
    ON r.agency_name IS NOT DISTINCT FROM p.agency_name
   AND ((r.award_date IS NULL AND p.award_date IS NULL)
        OR p.award_date BETWEEN r.award_date - 90 AND r.award_date)
  GROUP BY r.rid),
weekly AS (
  SELECT vendor_name, CAST(date_trunc('week', award_date) AS DATE) AS week_start,
         COUNT(DISTINCT agency_name) AS week_agencies
  FROM cleaned WHERE vendor_name IS NOT NULL AND award_date IS NOT NULL
  GROUP BY ALL),
vendor AS (
  SELECT vendor_name, SUM(award_amount) AS vendor_total, COUNT(*) AS vendor_rows
  FROM cleaned GROUP BY ALL),
based AS (
  SELECT c.*, f.frame_total, f.frame_rows, v.vendor_total, v.vendor_rows,
         COALESCE(w.week_agencies, 0) AS vendor_agency_count
  FROM cleaned c
  JOIN frame f USING (rid)
  LEFT JOIN weekly w
    ON w.vendor_name = c.vendor_name AND w.week_start = CAST(date_trunc('week', c.award_date) AS DATE)
  LEFT JOIN vendor v ON v.vendor_name IS NOT DISTINCT FROM c.vendor_name),
flagged AS (
  SELECT *,
         CASE WHEN award_amount * frame_rows > 3 * frame_total THEN 1 ELSE 0 END AS flag_award_spike,
         CASE WHEN vendor_agency_count >= 3 THEN 1 ELSE 0 END AS flag_vendor_concentration,
         CASE WHEN award_amount * vendor_rows > 1.5 * vendor_total THEN 1 ELSE 0 END AS flag_modification_inflation,
         CAST(frame_total AS DOUBLE) / frame_rows AS agency_90day_avg,
         CAST(vendor_total AS DOUBLE) / vendor_rows AS vendor_avg_award
  FROM based),
scored AS (
  SELECT *, CAST(flag_award_spike + flag_vendor_concentration + flag_modification_inflation AS INTEGER)
              AS anomaly_score
  FROM flagged)
"""

SCORED_SELECT = """
SELECT contract_id, agency_name, vendor_name, award_amount, award_date, contract_type, naics_code,
       anomaly_score, CAST(flag_award_spike AS INTEGER) AS flag_award_spike,
       CAST(flag_vendor_concentration AS INTEGER) AS flag_vendor_concentration,
       CAST(flag_modification_inflation AS INTEGER) AS flag_modification_inflation,
       agency_90day_avg, CAST(vendor_agency_count AS BIGINT) AS vendor_agency_count, ingestion_timestamp
FROM scored
"""

ANOMALY_SCORE_SQL = f"WITH {SCORED_CTE} {SCORED_SELECT}"

HIGH_RISK_FILTER_SQL = f"WITH {SCORED_CTE} {SCORED_SELECT} WHERE anomaly_score >= 2"

AGENCY_ROLLING_AVG_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, agency_name, award_date, award_amount, agency_90day_avg FROM scored"""

AGENCY_ROLLING_AVG_AS_WRITTEN_SQL = f"""WITH cleaned AS ({CLEAN_AWARDS_SQL})
SELECT contract_id, agency_name, award_date, award_amount,
       CAST(SUM(award_amount) OVER (PARTITION BY agency_name) AS DOUBLE)
         / COUNT(*) OVER (PARTITION BY agency_name) AS agency_90day_avg
FROM cleaned"""

VENDOR_AVG_AWARD_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, vendor_name, award_amount, vendor_avg_award FROM scored"""

VENDOR_WEEK_AGENCIES_SQL = f"""WITH {SCORED_CTE}
SELECT vendor_name, week_start, CAST(week_agencies AS BIGINT) AS vendor_agency_count FROM weekly"""

VENDOR_WEEK_JOIN_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, vendor_name, agency_name, award_date, award_amount,
       CAST(vendor_agency_count AS BIGINT) AS vendor_agency_count FROM scored"""

RULE_AWARD_SPIKE_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, agency_name, award_date, award_amount, agency_90day_avg,
       CAST(flag_award_spike AS INTEGER) AS flag_award_spike FROM scored"""

RULE_VENDOR_CONCENTRATION_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, vendor_name, agency_name, award_date, award_amount,
       CAST(vendor_agency_count AS BIGINT) AS vendor_agency_count,
       CAST(flag_vendor_concentration AS INTEGER) AS flag_vendor_concentration FROM scored"""

RULE_MODIFICATION_INFLATION_SQL = f"""WITH {SCORED_CTE}
SELECT contract_id, vendor_name, award_amount, vendor_avg_award,
       CAST(flag_modification_inflation AS INTEGER) AS flag_modification_inflation FROM scored"""

_AS_WRITTEN_CTE = f"""
cleaned AS ({CLEAN_AWARDS_SQL}),
weekly AS (
  SELECT vendor_name, CAST(weekofyear(award_date) AS INTEGER) AS week_num,
         COUNT(DISTINCT agency_name) AS vendor_agency_count
  FROM cleaned WHERE vendor_name IS NOT NULL GROUP BY ALL),
rows_ AS (
  SELECT c.*, w.week_num, w.vendor_agency_count
  FROM cleaned c JOIN weekly w ON c.vendor_name = w.vendor_name
  UNION ALL
  SELECT c.*, CAST(NULL AS INTEGER), 0 FROM cleaned c WHERE c.vendor_name IS NULL),
agency AS (SELECT agency_name, SUM(award_amount) AS at, COUNT(*) AS an FROM cleaned GROUP BY ALL),
vendor AS (SELECT vendor_name, SUM(award_amount) AS vt, COUNT(*) AS vn FROM cleaned GROUP BY ALL),
flagged AS (
  SELECT r.*, CAST(a.at AS DOUBLE) / a.an AS agency_90day_avg,
         CASE WHEN r.award_amount * a.an > 3 * a.at THEN 1 ELSE 0 END AS flag_award_spike,
         CASE WHEN r.vendor_agency_count >= 3 THEN 1 ELSE 0 END AS flag_vendor_concentration,
         CASE WHEN r.award_amount * v.vn > 1.5 * v.vt THEN 1 ELSE 0 END AS flag_modification_inflation
  FROM rows_ r
  JOIN agency a ON a.agency_name IS NOT DISTINCT FROM r.agency_name
  JOIN vendor v ON v.vendor_name IS NOT DISTINCT FROM r.vendor_name)
"""

VENDOR_WEEK_JOIN_AS_WRITTEN_SQL = f"""WITH {_AS_WRITTEN_CTE}
SELECT contract_id, vendor_name, agency_name, award_date, award_amount, week_num,
       CAST(vendor_agency_count AS BIGINT) AS vendor_agency_count FROM rows_"""

ANOMALY_SCORE_AS_WRITTEN_SQL = f"""WITH {_AS_WRITTEN_CTE}
SELECT contract_id, agency_name, vendor_name, award_amount, award_date, contract_type, naics_code,
       CAST(flag_award_spike + flag_vendor_concentration + flag_modification_inflation AS INTEGER) AS anomaly_score,
       CAST(flag_award_spike AS INTEGER) AS flag_award_spike,
       CAST(flag_vendor_concentration AS INTEGER) AS flag_vendor_concentration,
       CAST(flag_modification_inflation AS INTEGER) AS flag_modification_inflation,
       agency_90day_avg, CAST(vendor_agency_count AS BIGINT) AS vendor_agency_count, ingestion_timestamp
FROM flagged"""

# Landed events cleaned as the scoring job cleans the raw layer (from the amount's JSON text).
LANDED_CLEAN_SQL = r"""
SELECT contract_id, agency_name, vendor_name,
       TRY_CAST(amount_text AS DECIMAL(18,2)) AS award_amount,
       CASE WHEN regexp_full_match(award_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(award_date, '%Y-%m-%d') AS DATE) END AS award_date,
       contract_type, naics_code, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp, source
FROM landed
WHERE contract_id IS NOT NULL AND TRY_CAST(amount_text AS DECIMAL(18,2)) > 0
"""
