"""Repair the turn structure of conversations with the fewest and lightest edits.

A good conversation is an optional system turn, then one or more pairs of user
and assistant turns; it may also be empty. Every way to turn a stretch of rows
into part of such a conversation is an item, derived from smaller items: by one
more edit, or by joining two stretches that meet in the same state. Derivations
are weighed by cost, then by their edits as text. As no step makes a derivation
lighter, an agenda that always takes the lightest item first (Knuth's
generalisation of shortest paths) need not look at an item twice.

Rows are sorted over all tasks. A conversation may span several, so each
stretch is solved for every state that it could start in, and the stretches are
joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.llm.storage import stored

# States by the turn before: none, system, user, assistant; and where a turn of each initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
GOOD_ENDS = (START, ASSISTANT)
RULED = ("u", "a")  # what a turn can be made into
RULED_NEXT = {state: [NEXT[state, role] for role in RULED if (state, role) in NEXT] for state in range(4)}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5  # costs; CUT_SHORT is for leaving a truncated turn in
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_LEGAL = {"su", "ua", "au"}
_BLOCK = 128

Weight = tuple[int, str]


def lightest(axioms: Iterable[tuple[Weight, tuple]], derive: Callable, goal: tuple | None = None) -> dict[tuple, Weight]:
    """The lightest derivation of each item, until the agenda is empty or holds ``goal`` first.

    ``derive(item, final)`` gives the items, with their weights, that follow from
    ``item`` and those in ``final``.
    """
    agenda = list(axioms)
    heapify(agenda)
    final: dict[tuple, Weight] = {}
    while agenda:
        weight, item = heappop(agenda)
        if item not in final:
            final[item] = weight
            if item == goal:
                break
            for following in derive(item, final):
                if following[1] not in final:
                    heappush(agenda, following)
    return final


def _block_paths(rows: list[tuple[str, str | None]], start: int) -> list[tuple[int, int, Weight]]:
    """Lightest edits of ``rows`` (initial, fault) from state ``start`` to each state, as (start, end, weight)."""

    def derive(item, final):
        at, state = item
        cost, audit = final[item]
        for then in RULED_NEXT[state]:
            yield (cost + INSERT, audit + "I"), (at, then)
        if at == len(rows):
            return
        initial, fault = rows[at]
        yield (cost + DELETE, audit + "D"), (at + 1, state)
        if fault in (BLANK, DUPLICATE):
            return
        cost += CUT_SHORT if fault == TRUNCATED else 0
        if (state, initial) in NEXT:
            yield (cost, audit + "K"), (at + 1, NEXT[state, initial])
        for then in RULED_NEXT[state]:
            yield (cost + REROLE, audit + "R"), (at + 1, then)

    final = lightest([((0, ""), (0, start))], derive)
    return [(start, state, weight) for (at, state), weight in final.items() if at == len(rows)]


def join_stretches(stretches: list[list[tuple[int, int, Weight]]], starts: Iterable[int], goal: tuple | None = None) -> dict[tuple, Weight]:
    """Lightest paths (number of stretches, start, end) through successive ``stretches``, from each of ``starts``.

    The item ``goal`` follows from a path through all of them that makes a good conversation.
    """
    last = len(stretches)

    def derive(item, final):
        cost, audit = final[item]
        if len(item) == 3:  # a path, met by the stretches behind it
            n, start, state = item
            if goal and n == last and state in GOOD_ENDS:
                yield final[item], goal
            met = [(n, state, end, "stretch") for end in range(4)]
            pairs = [((n + 1, start, other[2]), final[item], final[other]) for other in met if other in final]
        else:
            n, middle, end, _ = item
            pairs = [((n + 1, start, end), final[n, start, middle], final[item]) for start in range(4) if (n, start, middle) in final]
        for following, (cost, audit), (more, edits) in pairs:
            yield (cost + more, audit + edits), following

    axioms = [((0, ""), (0, start, start)) for start in starts]
    axioms += [(weight, (n, start, end, "stretch")) for n, paths in enumerate(stretches) for start, end, weight in paths]
    return lightest(axioms, derive, goal)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve runs of sorted rows (conv_id, place, initial, fault) of one conversation, a bounded block at a time."""
    run: dict = {}
    names = ["conv_id", "first", "rows", "illegal", "opening", "closing", "paths"]
    path_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), path_type]

    def solve_block() -> None:
        known = {end for _, end, _ in run["paths"]} if run["paths"] else run["starts"]
        block = [path for start in known for path in _block_paths(run["held"], start)]
        if run["paths"]:
            joined = join_stretches([run["paths"], block], run["starts"])
            block = [(start, end, weight) for (n, start, end, *kind), weight in joined.items() if n == 2 and not kind]
        run["paths"], run["held"] = block, []

    def ended() -> tuple:
        if run["held"]:
            solve_block()
        paths = [{"start": s, "end": e, "cost": c, "audit": a} for s, e, (c, a) in run["paths"]]
        return run["conv_id"], run["first"], run["rows"], run["illegal"], run["opening"], run["closing"], paths

    for batch in batches:
        done = []
        for conv_id, place, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if not run or conv_id != run["conv_id"] or place != run["first"] + run["rows"]:
                follows = bool(run) and place == run["first"] + run["rows"]  # right after another conversation's last row
                if run:
                    done.append(ended())
                run = {"conv_id": conv_id, "first": place, "rows": 0, "illegal": 0, "opening": initial, "closing": None, "paths": [], "held": []}
                run["starts"] = [START] if follows else range(4)
            elif run["closing"] + initial not in _LEGAL:
                run["illegal"] += 1
            run["rows"] += 1
            run["closing"] = initial
            run["held"].append((initial, fault))
            if len(run["held"]) == _BLOCK:
                solve_block()
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(types)], names)
    if run:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(ended(), types)], names)


def _repaired(runs: pa.Array) -> pa.Array:
    """Join the runs of each conversation into its lightest repair."""
    found = []
    for own in runs.to_pylist():
        stretches = [[(p["start"], p["end"], (p["cost"], p["audit"])) for p in run["paths"]] for run in own]
        cost, audit = join_stretches(stretches, [START], ("good",))["good",]
        illegal = sum(run["illegal"] for run in own) + sum(a["closing"] + b["opening"] not in _LEGAL for a, b in zip(own, own[1:]))
        found.append({"cost": cost, "audit": audit, "illegal": illegal})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64())]))


def _with_places(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, role, text, initial, fault), with places in the order of conversations and turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull().alias("known"), "turn").alias("turn"), role, text)
    rows = rows.withColumn("said", F.struct(F.xxhash64("role", "text").alias("hash"), F.crc32(F.encode("text", "utf-8")).alias("crc")))
    again = rows.groupBy("conv_id", "said").agg(F.min("turn").alias("first_turn"), F.count("*").alias("times")).where("times > 1")
    again = again.select(F.col("conv_id").alias("own_id"), F.col("said").alias("own_said"), "first_turn")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("said") == F.col("own_said")), "left")
    rows = rows.withColumn("later", F.coalesce(F.col("turn") > F.col("first_turn"), F.lit(False))).drop("own_id", "own_said", "first_turn")

    # Equal rows of one turn stay together, as they agree in all that the ranges are cut by.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = rows.withColumns({"place": F.monotonically_increasing_id(), "row": F.xxhash64("conv_id", "turn", "said")})

    @arrow_udf("boolean")
    def repeats_last(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last = None
        for batch in batches:
            own = batch.to_numpy(zero_copy_only=False)
            yield pa.array(np.r_[len(own) > 0 and own[0] == last, own[1:] == own[:-1]][: len(own)].astype(bool))
            last = own[-1] if len(own) else last

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, BLANK).when(F.col("later") | F.col("again"), DUPLICATE).when(~whole, TRUNCATED)
    rows = rows.withColumn("again", repeats_last("row"))
    return rows.select("conv_id", "place", "turn.turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


class Repair:
    """The lightest repair of each conversation in a table of rows (conv_id, turn, role, text).

    Rows are in order of ``turn``, null first, then role and text. A blank text,
    one that the same role said before in the conversation, and one that ends
    without a full stop, exclamation or question mark are faults (the first that
    applies). Edits are K (keep), R (give the role user or assistant), D
    (delete, needed for blank and repeated turns) and I (insert an empty user or
    assistant turn). Of equally light repairs, the one whose edits come first as
    text is taken.

    Null roles and texts are empty, null ids make one conversation, repeated
    rows are repeated turns, other columns are ignored, and an empty table has
    no conversations. A conversation's edits have to fit into one string.
    """

    def __init__(self, turns: DataFrame):
        self._rows = stored(_with_places(turns), "ordered-turns")
        schema = "conv_id long, first long, rows long, illegal long, opening string, closing string, paths array<struct<start:int,end:int,cost:long,audit:string>>"
        runs = self._rows.select("conv_id", "place", "initial", "fault").mapInArrow(_runs, schema)
        runs = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "rows", "illegal", "opening", "closing", "paths"))).alias("runs"))
        places = F.transform("runs", lambda r: F.struct(r["first"].alias("first"), r["rows"].alias("rows")))
        repair = arrow_udf(_repaired, "struct<cost:long,audit:string,illegal:long>")("runs")
        self._solved = stored(runs.select("conv_id", places.alias("runs"), repair.alias("repair")), "repairs")

    def conversations(self) -> DataFrame:
        """Each conversation's faults and repair: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

        ``gaps`` is how many turn numbers are missing between the first and the
        last; ``illegal`` how many turns may not follow the one before them.
        """
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        faults = self._rows.groupBy("conv_id").agg(gaps, *counts)
        solved = self._solved.select(F.col("conv_id").alias("own_id"), "repair.*")
        joined = faults.join(solved, F.col("conv_id").eqNullSafe(F.col("own_id")))
        return joined.select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit")

    def turns(self) -> DataFrame:
        """The repaired conversations as rows (conv_id, turn, role, text), turns numbered from 0."""

        def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for conv_id, runs, audit in zip(*(c.to_pylist() for c in batch.columns)):
                    edits = np.frombuffer(audit.encode(), np.uint8)
                    places = np.concatenate([np.arange(r["first"], r["first"] + r["rows"]) for r in runs])
                    source = places[np.maximum(np.cumsum(edits != ord("I")) - 1, 0)]
                    stays = edits != ord("D")
                    edits, source = edits[stays], source[stays]
                    turn = np.arange(len(edits))
                    ruled = np.where((turn + len(edits) % 2) % 2 == 0, "user", "assistant")  # an odd number starts with a system turn
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([conv_id] * len(edits), pa.int64()), pa.array(turn), pa.array(source, mask=edits == ord("I")),
                            pa.array(ruled.astype(object), pa.string(), mask=edits == ord("K")),
                        ],
                        ["conv_id", "turn", "place", "ruled"],
                    )

        steps = self._solved.select("conv_id", "runs", "repair.audit").mapInArrow(edited, "conv_id long, turn long, place long, ruled string")
        rows = self._rows.select("place", "role", "text")
        return steps.join(rows, "place", "left").select("conv_id", "turn", F.coalesce("ruled", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """:meth:`Repair.conversations` with ``repaired_sha256``, over the lines ``role:text`` of the repaired turns."""
    repair = Repair(turns)
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repair.turns().groupBy(F.col("conv_id").alias("own_id")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    found = repair.conversations().join(texts, F.col("conv_id").eqNullSafe(F.col("own_id")), "left")
    whole = F.coalesce(F.array_join("lines.line", "\n"), F.lit(""))
    return found.withColumn("repaired_sha256", F.sha2(whole, 256)).drop("own_id", "lines")
