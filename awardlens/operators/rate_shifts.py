"""Lasting changes of an agency's share of high-risk awards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.functions import half_up_pct
from awardlens.operators.scoring import HIGH_RISK_SCORE

_EQUAL = 1e-9  # totals that differ by less are equal but for rounding


def best_cut(awards: np.ndarray, flagged: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments of a daily series whose total cost is smallest.

    A segment costs ``penalty`` and the negative log-likelihood of its own rate.
    The best cut up to each day extends the best cut up to some earlier day.
    Splitting a segment never makes it dearer but for the penalty, so an earlier
    day that is already worse than the best without one is never looked at again.
    Equal totals: fewer segments, then the earlier start at the first difference.
    """
    n, k = (np.r_[0, np.cumsum(values)].astype(float) for values in (awards, flagged))
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    open_days = np.array([0])
    costs = np.zeros(len(n))
    for day in range(1, len(n)):
        rows, hits = n[day] - n[open_days], k[day] - k[open_days]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.nan_to_num(-hits * np.log(hits / rows)) + np.nan_to_num(-(rows - hits) * np.log((rows - hits) / rows))
        totals = costs[open_days] + own
        least = totals.min()
        slack = _EQUAL * max(1.0, abs(least))
        ties = [(len(best[start][1]), [*best[start][1], int(start)]) for start in open_days[totals <= least + slack]]
        costs[day] = least + penalty
        best.append((costs[day], min(ties)[1]))
        open_days = np.r_[open_days[totals <= least + penalty + slack], day]
    return best[-1][1]


def anomaly_rate_shifts(scored: DataFrame, penalty: float = 5.0, min_score: int = HIGH_RISK_SCORE) -> DataFrame:
    """Each agency's award dates cut into segments of one high-risk rate each.

    A larger ``penalty`` gives fewer segments. Awards are counted by agency and
    date first; one agency's dates, not its awards, meet in one task.
    """
    days = scored.where("award_date IS NOT NULL").groupBy("agency_name", "award_date").agg(
        F.count("*").alias("awards"), F.count_if(F.col("anomaly_score") >= min_score).alias("flagged"))

    def segment_starts(series: pa.Array) -> pa.Array:
        found = []
        for own in series:
            awards, flagged = (own.values.field(c).to_numpy(zero_copy_only=False) for c in ("awards", "flagged"))
            found.append(best_cut(awards, flagged, penalty))
        return pa.array(found, pa.list_(pa.int32()))

    series = days.groupBy("agency_name").agg(F.sort_array(F.collect_list(F.struct("award_date", "awards", "flagged"))).alias("days"))
    cut = series.withColumn("starts", arrow_udf(segment_starts, "array<int>")("days"))
    segments = cut.select("agency_name", "days", "starts", F.posexplode("starts").alias("no", "start"))
    end = F.coalesce(F.get("starts", F.col("no") + 1), F.size("days"))
    own = F.slice("days", F.col("start") + 1, end - F.col("start"))

    def total(name: str):
        return F.aggregate(F.transform(own, lambda d: d[name]), F.lit(0).cast("long"), lambda a, b: a + b).alias(name)

    found = segments.select("agency_name", (F.col("no") + 1).alias("segment_no"), own[0]["award_date"].alias("first_date"),
                            F.get("days", end - 1)["award_date"].alias("last_date"), total("awards"), total("flagged"))
    return found.select("agency_name", "segment_no", "first_date", "last_date", F.col("awards").alias("total_contracts"),
                        F.col("flagged").alias("flagged_contracts"), half_up_pct(F.col("flagged"), F.col("awards")).alias("anomaly_rate_pct"))
