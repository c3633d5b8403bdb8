"""Pack documents into as few fixed-length token sequences as possible.

Only lengths decide what fits, and there are no more of them than a sequence has
tokens. So one packing of the whole corpus is a short list of patterns, each
with the number of sequences that follow it, whatever the number of documents.
A grouping genetic algorithm improves such lists: a crossover puts whole
well-filled sequences of one parent into the other, takes out what is then
there twice, and places the displaced documents by best fit. Islands evolve in
separate tasks and pass their best list on between epochs. The documents are
then dealt to the places of the best list by their rank among equal lengths.
"""

from __future__ import annotations

import os
import pickle
import random
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.llm.storage import stored
from awardlens.llm.token_counts import byte_batches

# A pattern: runs (length, times) in order, tokens left free, number of sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int, int]

_BLANK = r"[\t-\r\x1c-\x20\x{85}\pZ]"
_MARK = "\x00"  # stands before a part that follows no space
_STOPS = (".", ",")
_REMEMBERED = 1_000_000
_BATCH_BYTES = 4 << 20
_LENGTH_BITS = 28


class ByteLevelEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A byte-level model that splits texts into words first never joins characters
    over the start of a blank, nor a letter with a stop or comma. So texts are cut
    there. Arrow finds the distinct parts of a batch; each new one is encoded once
    and remembered, and numpy puts the ids of all parts in place. Texts with runs
    of blanks or special tokens, and all texts of a model that joins over cuts,
    are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_BLANK + "{2}", _MARK, *special])
        self._forget()
        line = self._ids(["\n"])[0]
        self._line = int(line[0]) if len(line) == 1 else None
        tries = ["One two, three.\nFour (five) it's 6.5 a.b,\nc\t\u00e9t\u00e9 \u4e2d\u6587. x", " a b ", "x\n", "don't. 'quote' don't,\n#1"]
        self._cut = self._line is not None and [i.tobytes() for i in self._ids(tries)] == self._joined(pa.array(tries))

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # where a part's ids start and how many they are, in one number
        self._store, self._used = np.empty(1 << 16, "<u4"), 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, parts: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        if self._used + len(ids) > len(self._store):
            self._store = np.concatenate([self._store[: self._used], np.empty(self._used + 2 * len(ids), "<u4")])
        self._store[self._used : self._used + len(ids)] = ids
        starts = self._used + np.cumsum(lengths) - lengths
        self._known.update(zip(parts, (starts << _LENGTH_BITS | lengths).tolist()))
        self._used += len(ids)

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts: most of them as the lines of one text, which is cut at its line ends."""
        texts = [p[1:] if p[:1] == _MARK else " " + p for p in parts]
        inner = pc.match_substring_regex(pa.array([t[1:] for t in texts], pa.string()), _BLANK).to_numpy(zero_copy_only=False)
        lines = [i for i, (text, blank) in enumerate(zip(texts, inner)) if text and not text.isspace() and not blank and not (text[0] != " " and text[0].isspace())]
        if lines:
            ids = self._ids(["\n".join([texts[i] for i in lines])])[0]
            ends = np.r_[np.flatnonzero(ids == self._line), len(ids)]
            lengths = np.diff(np.r_[-1, ends]) - 1
            self._remember([parts[i] for i in lines], ids[ids != self._line], lengths)
        others = sorted(set(range(len(parts))) - set(lines))
        found = self._ids([texts[i] for i in others])
        self._remember([parts[i] for i in others], np.concatenate([np.empty(0, "<u4"), *found]), np.array([len(f) for f in found], np.int64))

    def _places(self, parts: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def _gathered(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts one after another, and where each part ends."""
        starts, lengths = places >> _LENGTH_BITS, places & ((1 << _LENGTH_BITS) - 1)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        kind = np.int32 if max(total, self._used) < 1 << 31 else np.int64
        at = np.repeat((starts - ends + lengths).astype(kind), lengths)
        at += np.arange(total, dtype=kind)
        return self._store[at], ends

    def _meet(self, parts: list[str]) -> None:
        """Learn new parts; a stop or comma behind a letter is put to what is known of the word before it."""
        stopped = [p for p in parts if p[-1:] in _STOPS and "a" <= p[-2:-1] <= "z"]
        words = {p[:-1] for p in stopped}.union(parts, (_MARK + stop for stop in _STOPS)).difference(stopped, self._known)
        if words:
            self._learn(list(words))
        if stopped:
            pairs = np.empty(2 * len(stopped), np.int64)
            pairs[::2], pairs[1::2] = self._places([p[:-1] for p in stopped]), self._places([_MARK + p[-1] for p in stopped])
            ids, ends = self._gathered(pairs)
            self._remember(stopped, ids, np.diff(np.r_[0, ends[1::2]]))

    def _joined(self, texts: pa.Array) -> list[bytes]:
        marked = pc.replace_substring(pc.binary_join_element_wise(_MARK, texts, ""), "\n", f" {_MARK}\n {_MARK}")
        split = pc.split_pattern(marked, " ")
        parts = pc.dictionary_encode(split.flatten())
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self._known) > _REMEMBERED:
            self._forget()
        new = [p for p in distinct if p not in self._known]
        if new:
            self._meet(new)
        ids, ends = self._gathered(self._places(distinct)[parts.indices.to_numpy()])
        bounds = np.r_[0, ends][split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        whole = pc.match_substring_regex(texts, self._whole).to_numpy(zero_copy_only=False) if self._cut else np.ones(len(texts), bool)
        found = np.empty(len(texts), object)
        found[whole] = [ids.tobytes() for ids in self._ids(texts.filter(pa.array(whole)).to_pylist())]
        if not whole.all():
            found[~whole] = self._joined(texts.filter(pa.array(~whole)))
        return found.tolist()


@cache
def _encoder(tokenizer_file: str) -> ByteLevelEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share its known words."""
    return ByteLevelEncoder(tokenizer_file)


def _piece_column(tokenizer_file: str, end_id: int, size: int, keep_ids: bool):
    """An Arrow function cutting each text's ids into pieces (piece, start, length, ids_crc32, ids)."""
    kinds = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    end = np.array([end_id], "<u4").tobytes()

    @arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            columns, ends = [[] for _ in kinds], [0]
            for texts in byte_batches(batch, _BATCH_BYTES):
                for ids in encoder.encode(texts):
                    ids += end
                    total = len(ids) // 4
                    first = (total - 1) % size + 1
                    for piece, stop in enumerate(range(first, total + 1, size)):
                        start = max(0, stop - size) if piece else 0
                        own = ids[4 * start : 4 * stop]
                        for column, value in zip(columns, (piece, start, stop - start, zlib.crc32(own), own if keep_ids else None)):
                            column.append(value)
                    ends.append(len(columns[0]))
            fields = [pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, [n for n, _ in kinds]))

    return pieces


def best_fit(patterns: list[Pattern], left: dict[int, int], size: int) -> list[Pattern]:
    """Place the documents ``left`` (length to number), longest first, where the least room remains."""
    by_room: dict[int, list] = {}
    rooms = 0  # bit r is set if some sequence has r tokens free

    def put(runs, room: int, count: int) -> None:
        nonlocal rooms
        by_room.setdefault(room, []).append((runs, count))
        rooms |= 1 << room

    for pattern in patterns:
        put(*pattern)
    for length in sorted(left, reverse=True):
        number = left[length]
        while number:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                runs, count = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                runs, room, count = (), size, number
            times = min(room // length, number)
            used = min(count, number // times)
            if count > used and runs:
                put(runs, room, count - used)
            put((*runs, (length, times)), room - length * times, used)
            number -= times * used
    return [(runs, room, count) for room, own in by_room.items() for runs, count in own]


def _taken(patterns: list[Pattern], left: dict[int, int]) -> list[Pattern]:
    """As many sequences of each pattern as the documents ``left`` allow; takes those out of ``left``."""
    kept = []
    for runs, room, count in patterns:
        totals: dict[int, int] = {}
        for length, times in runs:
            totals[length] = totals.get(length, 0) + times
        count = min(count, *(left[length] // times for length, times in totals.items()))
        if count:
            for length, times in totals.items():
                left[length] -= times * count
            kept.append((runs, room, count))
    return kept


def n_sequences(patterns: list[Pattern]) -> int:
    return sum(count for _, _, count in patterns)


def _fitness(patterns: list[Pattern], size: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, room gathered in few of them."""
    return -n_sequences(patterns), sum(count * room * room for _, room, count in patterns)


def crossover(receiver: list[Pattern], donor: list[Pattern], lengths: dict[int, int], size: int, rng: random.Random) -> list[Pattern]:
    """Inject well-filled sequences of ``donor``, keep what else fits of ``receiver``, best-fit the rest."""
    left = dict(lengths)
    filled = sorted(donor, key=lambda p: p[1])[: max(1, len(donor) * 3 // 4)]
    injected = _taken([(runs, room, rng.randint(1, count)) for runs, room, count in filled if rng.random() < 0.4], left)
    stay = sorted((p for p in receiver if rng.random() < 0.9), key=lambda p: p[1])
    return best_fit(injected + _taken(stay, left), {length: n for length, n in left.items() if n}, size)


def evolve(start: list[list[Pattern]], lengths: dict[int, int], size: int, generations: int, seed: int) -> list[Pattern]:
    """The best packing found on one island."""
    rng = random.Random(seed)
    bound = -(-sum(length * n for length, n in lengths.items()) // size)
    people = [*start, best_fit([], lengths, size)]
    while len(people) < 6:
        people.append(crossover(people[0], people[-1], lengths, size, rng))
    for _ in range(generations):
        people.sort(key=lambda p: _fitness(p, size), reverse=True)
        if n_sequences(people[0]) == bound:
            break
        receiver, donor = rng.sample(people[:4], 2)
        child = crossover(receiver, donor, lengths, size, rng)
        if _fitness(child, size) > _fitness(people[-1], size):
            people[-1] = child
    return max(people, key=lambda p: _fitness(p, size))


def best_packing(spark: SparkSession, lengths: dict[int, int], size: int, islands: int = 6, epochs: int = 3, generations: int = 40) -> list[Pattern]:
    """Evolve packings on ``islands`` tasks; after each epoch, every island gets its neighbour's best."""
    elites: list[list[Pattern]] = []
    bound = -(-sum(length * n for length, n in lengths.items()) // size)
    for epoch in range(epochs):
        settled = [[elites[i], elites[i - 1]] if elites else [] for i in range(islands)]

        def island(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [evolve(settled[i], lengths, size, generations, epoch * islands + i) for i in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pickle.dumps(p) for p in found], pa.binary())], ["id", "best"])

        rows = spark.range(0, islands, 1, islands).mapInArrow(island, "id long, best binary").collect()
        elites = [pickle.loads(r.best) for r in sorted(rows, key=lambda r: r.id)]
        if min(map(n_sequences, elites)) == bound:
            break
    return max(elites, key=lambda p: _fitness(p, size))


def _places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Where documents go, by rank over all lengths: runs of ranks with their first sequence, count and offset."""
    rows, sequence = [], 0
    for runs, _, count in patterns:
        offset = 0
        for length, times in runs:
            rows.append((length, times * count, sequence, count, offset))
            offset += length * times
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return {"first_rank": np.cumsum(table[:, 1]) - table[:, 1], "length": table[:, 0], "sequence": table[:, 2], "count": table[:, 3], "offset": table[:, 4]}


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", end_id: int = 2, size: int = 1024, keep_ids: bool = False
) -> DataFrame:
    """Every document's pieces with their ``sequence_id`` and ``offset`` in it.

    A document is its token ids and ``end_id``. Longer ones than ``size`` are
    cut into full pieces, but for the first. Rows (id, piece, start, length,
    ids_crc32, sequence_id, offset), and ``ids`` (little-endian unsigned 32-bit)
    if ``keep_ids``. ``tokenizer_file`` must be readable on every machine. A
    null text is empty, so it is ``end_id`` alone. Repeated rows are packed as
    often as they come; other columns are left out; an empty table gives no rows.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    pieces = docs.select(F.col(id).alias("id"), F.inline(_piece_column(tokenizer_file, end_id, size, keep_ids)(whole)))
    pieces = stored(pieces if keep_ids else pieces.drop("ids"), "pieces")
    lengths = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = _places(best_packing(spark, lengths, size)) if lengths else _places([])

    # Rank equal lengths in groups of bounded size, so that a common length is no burden for one task.
    groups = 1 + sum(lengths.values()) // 20_000
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "group").orderBy("id", "piece", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(own) - 1).join(firsts, ["length", "group"])

    starts, total = {}, 0
    for length in sorted(lengths):
        starts[length], total = total, total + lengths[length]

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        size_of = length.to_numpy(zero_copy_only=False)
        ranks = rank.to_numpy(zero_copy_only=False) + np.array([starts[n] for n in size_of.tolist()], np.int64)
        at = np.searchsorted(places["first_rank"], ranks, side="right") - 1
        slot, sequence = np.divmod(ranks - places["first_rank"][at], places["count"][at])
        fields = [pa.array(places["sequence"][at] + sequence), pa.array(places["offset"][at] + slot * size_of)]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    columns = ["piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    found = ranked.withColumn("place", placed("length", F.col("first") + F.col("rank")))
    return found.select(F.col("id").alias(id), *columns, "place.sequence_id", "place.offset")
