"""What changed: amounts between an award's versions, and high-risk awards between scoring runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from awardlens.functions import parse_iso_utc
from awardlens.operators.cleaning import CLEAN_AWARDS_SQL, clean_awards
from awardlens.operators.scoring import HIGH_RISK_SCORE, SCORED_CTE, anomaly_score


def award_amendments(raw: DataFrame) -> DataFrame:
    """Every change of an award's amount between its successive landings, counted from 1.

    Versions are ordered by arrival, landing time, sequence number and amount.
    Equal versions are reduced to one before the shuffle, so an award resent
    any number of times leaves only its real versions to compare.
    """
    versions = clean_awards(raw, carry=("processing_timestamp", "sequence_number")).select(
        "contract_id", "ingestion_timestamp", parse_iso_utc(F.col("processing_timestamp")).alias("landed_at"),
        "sequence_number", "award_amount").distinct()
    order = Window.partitionBy("contract_id").orderBy("ingestion_timestamp", "landed_at", "sequence_number", "award_amount")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = versions.withColumns({
        "previous_amount": F.lag("award_amount").over(order),
        "first_amount": F.first("award_amount").over(so_far),
    })
    changed = F.col("previous_amount") != F.col("award_amount")
    return (compared.withColumn("change_no", F.count_if(changed).over(so_far).cast("int"))
            .where(changed)
            .select("contract_id", "change_no", F.col("ingestion_timestamp").alias("changed_at"), "previous_amount",
                    F.col("award_amount").alias("new_amount"), "first_amount",
                    (_cents("award_amount") / _cents("first_amount")).alias("growth")))


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("double")


def flag_changes(raw: DataFrame, last_run: _dt.date = _dt.date(2025, 12, 1), min_score: int = HIGH_RISK_SCORE) -> DataFrame:
    """Awards that became high-risk ('flagged') or ceased to be ('cleared') since the run of ``last_run``.

    That run saw only what had landed before its day. An award's score is the
    largest among its rows. The landing day is compared by the partition
    columns, so a partitioned raw layer is read only as far as needed.
    """
    landed = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    earlier = raw.where(landed < last_run.year * 10000 + last_run.month * 100 + last_run.day)

    def scores(rows: DataFrame, name: str) -> DataFrame:
        return anomaly_score(clean_awards(rows)).groupBy("contract_id").agg(F.max("anomaly_score").alias(name))

    both = scores(raw, "current_score").join(scores(earlier, "previous_score"), "contract_id", "full_outer")
    now, before = (F.coalesce(F.col(c) >= min_score, F.lit(False)) for c in ("current_score", "previous_score"))
    return both.where(now != before).select(
        "contract_id", F.when(now, "flagged").otherwise("cleared").alias("change"), "previous_score", "current_score")


# Expected-result SQL (DuckDB, over ``raw_awards``).
AWARD_AMENDMENTS_SQL = r"""
WITH versions AS (
  SELECT contract_id, TRY_CAST(award_amount AS DECIMAL(18,2)) AS amount, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS arrived,
         row_number() OVER (PARTITION BY contract_id ORDER BY TRY_CAST(ingestion_timestamp AS TIMESTAMP) NULLS FIRST,
           TRY_CAST(processing_timestamp AS TIMESTAMP) NULLS FIRST, sequence_number NULLS FIRST,
           TRY_CAST(award_amount AS DECIMAL(18,2))) AS v
  FROM raw_awards
  WHERE contract_id IS NOT NULL AND TRY_CAST(award_amount AS DECIMAL(18,2)) > 0
    AND regexp_full_match(award_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))
SELECT n.contract_id, CAST(row_number() OVER (PARTITION BY n.contract_id ORDER BY n.v) AS INTEGER) AS change_no,
       n.arrived AS changed_at, p.amount AS previous_amount, n.amount AS new_amount, f.amount AS first_amount,
       CAST(n.amount AS DOUBLE) / CAST(f.amount AS DOUBLE) AS growth
FROM versions n
JOIN versions p ON p.contract_id = n.contract_id AND p.v = n.v - 1
JOIN versions f ON f.contract_id = n.contract_id AND f.v = 1
WHERE n.amount <> p.amount
"""

_EARLIER_CLEAN_SQL = CLEAN_AWARDS_SQL + "  AND make_date(year, month, day) < DATE '2025-12-01'\n"

FLAG_CHANGES_SQL = f"""
WITH now AS (
  WITH {SCORED_CTE} SELECT contract_id, MAX(anomaly_score) AS score FROM scored GROUP BY contract_id),
before AS (
  WITH {SCORED_CTE.replace(CLEAN_AWARDS_SQL, _EARLIER_CLEAN_SQL)}
  SELECT contract_id, MAX(anomaly_score) AS score FROM scored GROUP BY contract_id)
SELECT contract_id, CASE WHEN COALESCE(now.score, 0) >= 2 THEN 'flagged' ELSE 'cleared' END AS change,
       before.score AS previous_score, now.score AS current_score
FROM now FULL JOIN before USING (contract_id)
WHERE (COALESCE(now.score, 0) >= 2) <> (COALESCE(before.score, 0) >= 2)
"""
