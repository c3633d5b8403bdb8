"""Replay the daily scoring run for every landing day in one sweep.

A rule's baseline changes only on days on which awards land, so for each agency
and award date, and for each vendor, the limit that the rule compares with is a
step function of the landing day: a curve. The curves are aggregates, no longer
than the calendar. Awards are sorted behind the curve of their key and read it
together; what an award takes along are the few days on which its flag changes,
never the curve. Tables of the largest and smallest limits of 1, 2, 4, ... steps
tell where its flag changes next, so quiet stretches cost nothing, and only days
on which the award becomes high-risk, or ceases to be, are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.functions import parse_iso_utc, utc_date, week_start
from awardlens.operators import scoring
from awardlens.operators.cleaning import CLEAN_AWARDS_SQL, clean_awards

_STEPS = 1 << 17  # steps of curves read together, so that their tables stay small in memory
_PARTS = 8  # tasks that may share a vendor's awards


def _limit(factor: float, total: Column, rows: Column) -> Column:
    """The largest whole cents that are not above ``factor`` times the mean."""
    over, under = Decimal(str(factor)).as_integer_ratio()
    cents = (total * 100).cast("decimal(38,0)")
    return F.call_function("div", cents * over, rows.cast("decimal(19,0)") * under)


def _curves(landed: DataFrame, keys: list[str], factor: float) -> DataFrame:
    """Per key, the rule's limit after each landing day, from totals (keys, landed, total, rows)."""
    so_far = Window.partitionBy(*keys).orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)
    limit = _limit(factor, F.sum("total").over(so_far), F.sum("rows").over(so_far))
    steps = landed.select(*keys, F.struct(F.unix_date("landed").alias("day"), limit.alias("limit")).alias("step"))
    return steps.groupBy(*keys).agg(F.sort_array(F.collect_list("step")).alias("curve"))


def _spike_curves(awards: DataFrame, factor: float, frame_days: int) -> DataFrame:
    total, rows = F.sum("award_amount").alias("total"), F.count("*").alias("rows")
    days = awards.groupBy("agency_name", "award_date", "landed").agg(total, rows)
    # A day's awards count in the frames of the dates that follow it; a null date is its own frame.
    framed = F.when(F.col("award_date").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence("award_date", F.date_add("award_date", frame_days)))
    present = days.select("agency_name", "award_date").distinct()
    # Days are spread over their frames where all of an agency's landing day meet, so that only the sums are shuffled.
    spread = (days.repartition("agency_name", "landed").select("agency_name", F.explode(framed).alias("award_date"), "landed", "total", "rows")
              .groupBy("agency_name", "award_date", "landed").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")))
    in_use = scoring._null_safe_join(spread, present, ["agency_name", "award_date"], "left_semi")
    return _curves(in_use, ["agency_name", "award_date"], factor)


def _behind_curves(awards: DataFrame, curves: DataFrame, keys: list[str]) -> DataFrame:
    """Every award somewhere behind the ``curve`` of its ``keys``, with no other curve between them."""
    together = curves.unionByName(awards, allowMissingColumns=True)
    return together.repartition(*keys).sortWithinPartitions(*keys, F.col("curve").isNull())


def _judged(awards: DataFrame, spike_factor: float, min_agencies: int, inflation_factor: float, frame_days: int, min_score: int) -> DataFrame:
    """Changes of the number of high-risk awards, from awards (agency_name, vendor_name, award_amount, award_date, landed)."""
    week = week_start(F.col("award_date")).alias("week_start")
    firsts = (awards.where("vendor_name IS NOT NULL AND award_date IS NOT NULL AND agency_name IS NOT NULL")
              .groupBy("vendor_name", week, "agency_name").agg(F.min("landed").alias("landed"))
              .groupBy("vendor_name", "week_start").agg(F.sort_array(F.collect_list("landed")).alias("days")))
    concentrated = firsts.select("vendor_name", "week_start", F.unix_date(F.get("days", F.lit(min_agencies - 1))).alias("concentrated"))
    rows = awards.withColumn("week_start", week).join(concentrated.where("concentrated IS NOT NULL"), ["vendor_name", "week_start"], "left")
    rows = rows.select("agency_name", "award_date", "vendor_name", F.unix_date("landed").alias("landed"),
                       (F.col("award_amount") * 100).cast("long").alias("cents"), "concentrated")

    by_date = _behind_curves(rows, _spike_curves(awards, spike_factor, frame_days), ["agency_name", "award_date"])
    by_date = by_date.select("curve", "vendor_name", "landed", "cents", "concentrated")
    rows = by_date.mapInArrow(lambda batches: _with_changes(batches, "spike"),
                              "vendor_name string, landed int, cents long, concentrated int, spike array<int>")

    totals = awards.groupBy("vendor_name", "landed").agg(F.sum("award_amount").alias("total"), F.count("*").alias("rows"))
    inflation = _curves(totals, ["vendor_name"], inflation_factor)
    parts = F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part")
    rows = rows.withColumn("part", F.pmod("landed", F.lit(_PARTS)))
    by_vendor = _behind_curves(rows, inflation.select("*", parts), ["vendor_name", "part"]).select("curve", "landed", "cents", "concentrated", "spike")
    return by_vendor.mapInArrow(lambda batches: _day_changes(_with_changes(batches, "inflation"), min_score),
                                "day int, change long, landed_high long")


class _Steps:
    """Curves laid end to end, with the largest and smallest limits of every 1, 2, 4, ... steps."""

    def __init__(self, curves: pa.ListArray):
        steps = curves.flatten()
        self.days = steps.field("day").to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(pc.list_value_length(curves).to_numpy(zero_copy_only=False))
        limits = steps.field("limit").to_numpy(zero_copy_only=False)
        self.most, self.least = [limits], [limits]
        longest = int(np.diff(np.r_[0, self.ends]).max(initial=1))
        while 1 << len(self.most) <= longest:
            half = 1 << len(self.most) - 1
            for tables, pick in ((self.most, np.maximum), (self.least, np.minimum)):
                table = tables[-1].copy()  # near the end, what is left
                table[:-half] = pick(table[:-half], tables[-1][half:])
                tables.append(table)

    def _next(self, at: np.ndarray, cents: np.ndarray, flagged: np.ndarray) -> np.ndarray:
        """First step from ``at`` on whose limit is below ``cents`` (``flagged``) or is not."""
        last = len(self.days) - 1
        for size in reversed(range(len(self.most))):
            here = np.minimum(at, last)
            none = np.where(flagged, self.least[size][here] >= cents, self.most[size][here] < cents)
            at = at + (none << size)
        return at

    def changes(self, curve: np.ndarray, landed: np.ndarray, cents: np.ndarray) -> pa.ListArray:
        """For each award, with the number of its curve, the days from its landing on at which its flag changes."""
        starts = np.r_[0, self.ends[:-1]]
        owner = np.repeat(np.arange(len(starts)), self.ends - starts)
        at = np.searchsorted((owner << 32) + self.days, (curve << 32) + landed)
        award, flagged = np.arange(len(at)), np.ones(len(at), bool)
        awards, days = [award[:0]], [self.days[:0]]
        while len(award):
            at = self._next(at, cents[award], flagged)
            found = at < self.ends[curve[award]]
            award, at, flagged = award[found], at[found], ~flagged[found]
            awards.append(award)
            days.append(self.days[at])
        changed = np.concatenate(awards)
        order = np.argsort(changed, kind="stable")
        ends = np.cumsum(np.bincount(changed, minlength=len(landed)))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.concatenate(days)[order].astype(np.int32)))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def _with_changes(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The awards of :func:`_behind_curves` with the days on which their flag changes, as ``name``, in place of the curve."""
    last = None  # the curve that the next awards may still belong to
    for whole in batches:
        steps = np.cumsum(pc.fill_null(pc.list_value_length(whole.column("curve")), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(steps // _STEPS)) + 1
        for start, stop in zip(np.r_[0, cuts], np.r_[cuts, whole.num_rows]):
            batch = whole.slice(start, stop - start)
            column = batch.column("curve")
            begins = column.is_valid().to_numpy(zero_copy_only=False)
            curves = column.drop_null()
            if last is not None:
                curves = pa.concat_arrays([last, curves])
            curve = np.cumsum(begins) - (last is None)
            last = curves.slice(len(curves) - 1)
            awards = batch.drop_columns(["curve"]).filter(pa.array(~begins))
            if awards.num_rows:
                days = _Steps(curves).changes(curve[~begins], _numbers(awards.column("landed")), _numbers(awards.column("cents")))
                yield pa.RecordBatch.from_arrays([*awards.columns, days], [*awards.schema.names, name])


def _day_changes(batches: Iterator[pa.RecordBatch], min_score: int) -> Iterator[pa.RecordBatch]:
    """Per landing day, how many awards become high-risk (less those that cease to be), and how many land so."""
    for batch in batches:
        landed, concentrated = _numbers(batch.column("landed")), batch.column("concentrated")
        ever = np.flatnonzero(concentrated.is_valid().to_numpy(zero_copy_only=False))
        found = [(ever, np.maximum(_numbers(concentrated.drop_null()), landed[ever]), np.ones(len(ever), np.int64))]
        for changes in (batch.column("spike"), batch.column("inflation")):
            award = _numbers(pc.list_parent_indices(changes))
            nth = np.arange(len(award)) - np.searchsorted(award, award)  # a flag is set, taken off, set again, ...
            found.append((award, _numbers(changes.flatten()), np.where(nth % 2, -1, 1)))
        award, day, change = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((day, award))
        award, day, score = award[order], day[order], np.cumsum(change[order])
        # The score is summed over all awards in turn; take off what the awards before have left.
        last = np.r_[(award[1:] != award[:-1]) | (day[1:] != day[:-1]), True][: len(award)]
        first = np.searchsorted(award, award)
        score = (score - np.r_[0, score][first])[last]
        award, day, first = award[last], day[last], np.r_[True, np.diff(award[last]) != 0][: last.sum()]
        high = score >= min_score
        before = np.r_[False, high[:-1]][: len(high)] & ~first
        turned = np.flatnonzero(high != before)
        yield pa.RecordBatch.from_arrays(
            [pa.array(day[turned].astype(np.int32)), pa.array(np.where(high[turned], 1, -1)),
             pa.array((high & (day == landed[award]))[turned].astype(np.int64))], ["day", "change", "landed_high"])


def daily_flag_backtest(raw: DataFrame, spike_factor: float = scoring.SPIKE_FACTOR, min_agencies: int = scoring.MIN_AGENCIES,
                        inflation_factor: float = scoring.INFLATION_FACTOR, frame_days: int = scoring.FRAME_DAYS,
                        min_score: int = scoring.HIGH_RISK_SCORE) -> DataFrame:
    """For each landing day, what a scoring of all awards landed until then would have flagged.

    One row per UTC landing day in ``raw``: ``rows_scored``, ``flagged_rows``
    (scoring ``min_score`` or more) and ``new_flagged`` (those of them that
    landed that day). Repeated rows count each time; rows without a readable
    landing time belong to no day.
    """
    landed = raw.withColumn("landed", utc_date(parse_iso_utc(F.col("processing_timestamp")))).where("landed IS NOT NULL")
    awards = clean_awards(landed, carry=("landed",)).select("agency_name", "vendor_name", "award_amount", "award_date", "landed")
    changes = _judged(awards, spike_factor, min_agencies, inflation_factor, frame_days, min_score)
    changes = changes.groupBy(F.date_from_unix_date("day").alias("landed")).agg(
        F.sum("change").alias("change"), F.sum("landed_high").alias("new_flagged"))
    scored = awards.groupBy("landed").agg(F.count("*").alias("rows"))
    days = landed.select("landed").distinct().join(scored, "landed", "left").join(changes, "landed", "left")
    so_far = Window.orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)  # one row for each landing day

    def until_now(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    return days.select(F.col("landed").alias("landing_date"), until_now("rows").alias("rows_scored"),
                       until_now("change").alias("flagged_rows"), F.coalesce("new_flagged", F.lit(0)).alias("new_flagged"))


# Expected-result SQL (DuckDB, over ``raw_awards``): every landing day scored on its own.
DAILY_FLAG_BACKTEST_SQL = f"""WITH
landed AS (SELECT *, TRY_CAST(TRY_CAST(processing_timestamp AS TIMESTAMP) AS DATE) AS landed FROM raw_awards),
awards AS (
  SELECT row_number() OVER () AS rid, * FROM (
    {CLEAN_AWARDS_SQL.replace("SELECT", "SELECT landed,", 1).replace("raw_awards", "landed")}) WHERE landed IS NOT NULL),
days AS (SELECT DISTINCT landed AS d FROM landed WHERE landed IS NOT NULL),
run AS (SELECT d, a.* FROM days JOIN awards a ON a.landed <= d),
agency_day AS (SELECT agency_name, award_date, landed, SUM(award_amount) AS t, COUNT(*) AS n FROM awards GROUP BY ALL),
frame AS (
  SELECT d, k.agency_name, k.award_date, SUM(p.t) AS frame_total, SUM(p.n) AS frame_rows
  FROM (SELECT DISTINCT d, agency_name, award_date FROM run) k JOIN agency_day p
    ON p.agency_name IS NOT DISTINCT FROM k.agency_name AND p.landed <= k.d
   AND (p.award_date BETWEEN k.award_date - 90 AND k.award_date OR (p.award_date IS NULL AND k.award_date IS NULL))
  GROUP BY ALL),
week AS (
  SELECT d, vendor_name, date_trunc('week', award_date) AS w, COUNT(DISTINCT agency_name) AS agencies
  FROM run WHERE vendor_name IS NOT NULL AND award_date IS NOT NULL GROUP BY ALL),
vendor AS (SELECT d, vendor_name, SUM(award_amount) AS t, COUNT(*) AS n FROM run GROUP BY ALL),
scored AS (
  SELECT r.d, r.landed, (r.award_amount * f.frame_rows > 3 * f.frame_total)::INT + (COALESCE(w.agencies, 0) >= 3)::INT
         + (r.award_amount * v.n > 1.5 * v.t)::INT AS score
  FROM run r
  JOIN frame f ON f.d = r.d AND f.agency_name IS NOT DISTINCT FROM r.agency_name AND f.award_date IS NOT DISTINCT FROM r.award_date
  JOIN vendor v ON v.d = r.d AND v.vendor_name IS NOT DISTINCT FROM r.vendor_name
  LEFT JOIN week w ON w.d = r.d AND w.vendor_name = r.vendor_name AND w.w = date_trunc('week', r.award_date))
SELECT days.d AS landing_date, COUNT(score) AS rows_scored, COUNT(*) FILTER (WHERE score >= 2) AS flagged_rows,
       COUNT(*) FILTER (WHERE score >= 2 AND landed = days.d) AS new_flagged
FROM days LEFT JOIN scored ON scored.d = days.d GROUP BY ALL"""
