"""Group texts whose sets of word n-grams are nearly equal, by a prefix join.

Put all n-grams in one order, common ones last. Two sets whose Jaccard
similarity reaches the limit then share an n-gram within their first few, the
prefixes. An index of these holds each distinct set once. Pairs that meet there
are compared by size, by where the shared n-gram stands and by a small sketch of
the whole sets, which shows most unlike pairs to be unlike. Only texts of the
pairs that remain are read again, and their whole sets compared.

Groups of connected texts are wanted, not all links. So each n-gram of the index
first links its sets to one of them; a pair that such links already connect
needs no comparison. Every other pair is then compared, however common its
n-grams are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.llm.components import connected_components
from awardlens.llm.storage import stored
from awardlens.llm.token_counts import byte_batches

_BLANK = re.compile(rb"\s")
_BLOCK = 1 << 20
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SLICE = 1 << 14


def _word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word in order, lower-casing A-Z and splitting at ASCII blanks."""
    data = text.encode().lower()  # on bytes: A-Z only
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        cut = _BLANK.search(data, start + _BLOCK)
        stop = cut.start() if cut else len(data)
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, data[start:stop].split()), np.uint64))
        start = stop
    return np.concatenate(parts)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run of all its words."""
    words = _word_hashes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    runs = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        runs = (runs ^ (runs >> np.uint64(32))) * _FACTOR + words[i : i + n]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def _commonness(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of ``2**bits`` classes of hashes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, shingle_set(text.as_py(), size) >> np.uint64(64 - bits), 1)
        for start in range(0, len(counts), _SLICE):
            own = counts[start : start + _SLICE]
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([own.astype("<i8").tobytes()])], ["start", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[start] = totals.get(start, 0) + np.frombuffer(counts, "<i8")
        if totals:
            sums = [t.tobytes() for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(sums)], ["start", "counts"])

    schema = "start long, counts binary"
    table = np.zeros(1 << bits, np.int64)
    for row in texts.mapInArrow(counted, schema).repartition("start").mapInArrow(summed, schema).collect():
        table[row.start : row.start + _SLICE] = np.frombuffer(row.counts, "<i8")
    return table


def _digest(values: np.ndarray) -> list[int]:
    return np.frombuffer(xxhash.xxh3_128_digest(values.tobytes()), np.int64).tolist()


def _each_set(rows: DataFrame, size: int, schema: str, columns: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Rows (id, ...) with what ``columns`` makes of each text's n-grams, in small batches."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_batches(batch.column(1)):
                found = zip(*(columns(shingle_set(text.as_py(), size)) for text in texts))
                ids = batch.column(0).slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in found)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return rows.select("id", "text").mapInArrow(described, schema)


def _sketch(grams: np.ndarray) -> bytes:
    """For each class of hashes whether it holds an odd number of n-grams, with two to four classes for each n-gram.

    An n-gram that only one of two sets holds changes one bit, so sketches never differ in more bits than sets in n-grams.
    """
    bits = max(64, 2 << (len(grams) - 1).bit_length()) if len(grams) else 64
    odd = np.bincount((grams & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """The least number of n-grams that only one of two sets can hold, by their sketches."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def _with_prefixes(rows: DataFrame, size: int, percent: int, table) -> DataFrame:
    """Each text's number of n-grams, a digest and a sketch of its set, and its prefix."""
    bits = np.uint64(64 - (len(table.value) - 1).bit_length())

    def profile(grams: np.ndarray) -> tuple:
        n = len(grams)
        length = n + 1 + (-percent * n) // 100 if n else 0
        order = np.argsort(table.value[grams >> bits], kind="stable")  # equally common ones by their hash
        return n, *_digest(grams), _sketch(grams), grams[order[:length]].view(np.int64)

    return _each_set(rows, size, "id long, n long, low long, high long, sketch binary, prefix array<long>", profile)


def _may_reach(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` that share an n-gram can be similar, by their sizes and its places."""
    a, b = F.col("a.n"), F.col("b.n")
    close = 100 * F.least(a, b) >= percent * F.greatest(a, b)
    left = F.least(a - F.col("a.place"), b - F.col("b.place"))
    return close & ((100 + percent) * left >= percent * (a + b))


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of both nodes in ``table``, as a_... and b_..."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


class _Texts:
    """Distinct n-gram sets, named by their smallest id, and what is known to connect them."""

    def __init__(self, rows: DataFrame, sketches: DataFrame, words_per_shingle: int, percent: int, table_bits: int):
        self._rows, self._sketches, self._size, self._percent = rows, sketches, words_per_shingle, percent
        self._slots = 64 << table_bits
        self.component: DataFrame | None = None

    def _promising(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) that can be similar by their sketches."""
        percent = self._percent

        @arrow_udf("long")
        def distance(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(map(sketch_distance, a.to_pylist(), b.to_pylist()), pa.int64())

        both = _with_both(pairs, self._sketches, "n", "sketch").withColumn("apart", distance("a_sketch", "b_sketch"))
        return both.where((100 + percent) * F.col("apart") <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b").distinct()

    def _sets(self, pairs: DataFrame) -> DataFrame:
        """The sets of all texts in ``pairs``, and of a few others.

        Texts are picked by a bitmap of their hashed ids, so that they are read where they lie.
        """
        slots, size = self._slots, self._size
        slot = F.pmod(F.xxhash64("id"), F.lit(slots)) + 1
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot.alias("slot"))
        parts = wanted.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        bitmap = np.zeros(max(slots // 8, 4096), np.uint8)
        for row in parts.collect():
            bitmap[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
        shared = self._rows.sparkSession.sparkContext.broadcast(bitmap)

        def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy() - 1
                yield batch.filter(pa.array(shared.value[at >> 3] >> (at & 7) & 1 == 1)).select(["id", "text"])

        rows = self._rows.where("id is not null").select("id", "text", slot.alias("slot")).mapInArrow(picked, "id long, text string")
        return _each_set(rows, size, "node long, grams array<long>", lambda grams: (grams.view(np.int64),)).where(F.size("grams") > 0)

    def compare(self, pairs: DataFrame) -> None:
        """Link those of ``pairs`` (a, b) that are similar."""
        pairs = stored(self._promising(pairs), "text-pairs")
        sets = stored(self._sets(pairs), "compared-sets")
        shared = F.size(F.array_intersect("a_grams", "b_grams"))
        either = F.size("a_grams") + F.size("b_grams") - shared
        links = _with_both(pairs, sets, "grams").where(100 * shared >= self._percent * either).select("a", "b")
        known = self.component
        if known is not None:
            links = links.unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.component = connected_components(stored(links, "similar-texts"))

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` with the component of their ``node`` and its size; what has no link is its own."""
        if self.component is None:
            return nodes.withColumns({"component": F.col("node"), "size": F.lit(1)})
        sizes = self.component.groupBy("component").agg(F.count("*").alias("size"))
        found = nodes.join(self.component.join(sizes, "component"), "node", "left")
        return found.withColumns({"component": F.coalesce("component", "node"), "size": F.coalesce("size", F.lit(1))})


def _connect(texts: _Texts, index: DataFrame, percent: int, rounds: int) -> None:
    """Find links until every pair that shares an n-gram of ``index`` (gram, place, n, node) is connected or compared."""
    row = F.struct("node", "n", "place", "component")
    for round_no in range(rounds + 1):
        # A set of the largest component comes first; at the start, the one with the fewest rarer n-grams, as the text
        # that others were made from has none of their changes. Ties fall alike for many n-grams, so that they share pairs.
        turns = [F.xxhash64(c, F.pmod("gram", F.lit(4)), F.lit(round_no)) for c in ("component", "node")]
        turns = turns if round_no else [F.col("place"), *turns]
        first = F.first(row).over(Window.partitionBy("gram").orderBy(F.desc("size"), *turns).rowsBetween(Window.unboundedPreceding, 0))
        entries = texts.labelled(index).select("gram", row.alias("a"), first.alias("b"))
        apart = F.col("a.component") != F.col("b.component")
        if round_no == rounds:
            entries = stored(entries, "index-entries")
            others = entries.select("gram", F.col("a").alias("b"), (~apart).alias("settled"))
            entries = entries.where(apart).select("gram", "a").join(others, "gram").where(F.col("settled") | (F.col("a.node") < F.col("b.node")))
        met = entries.where(apart & _may_reach(percent))
        texts.compare(met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def similar_texts(
    df: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 4, percent: int = 85, table_bits: int = 18, rounds: int = 2
) -> DataFrame:
    """Each row's id, ``n_shingles`` (size of its set) and ``component_id``.

    Two texts are linked if they share at least ``percent`` in a hundred of all
    n-grams that either has; ``component_id`` is the smallest id reachable over
    links, the row's own included. A null, empty or blank text has no n-grams
    and no links; a text of fewer words than ``words_per_shingle`` is one n-gram.
    Rows of one id count as one document. A row with a null id gets the
    component of its set, null if no other row has it. Repeated rows are
    returned as often as they come; other columns are left out; an empty table
    gives no rows.

    N-grams are compared by 64-bit hashes. How common they are is counted over
    all texts in ``2**table_bits`` classes; the table goes to every task. It only
    orders them, so its size changes the work, never the result: let it grow
    with the corpus. ``rounds`` is how often the sets of an n-gram are linked to
    one of them before all open pairs are compared.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    table = spark.sparkContext.broadcast(_commonness(rows.select("text"), words_per_shingle, table_bits))
    profiled = stored(_with_prefixes(rows, words_per_shingle, percent, table), "prefixes")

    named = profiled.where("n > 0 and id is not null")
    same_set = ["n", "low", "high"]
    copy = F.row_number().over(Window.partitionBy(*same_set).orderBy("id"))
    entries = named.withColumn("copy", copy).where("copy = 1").select(F.col("id").alias("node"), "n", F.posexplode("prefix").alias("place", "gram"))
    by_gram = Window.partitionBy("gram").orderBy("node")
    others = F.coalesce(F.lag("node").over(by_gram), F.lead("node").over(by_gram))
    index = stored(entries.withColumn("other", others).where("other is not null").drop("other"), "shared-index")
    sketches = named.select(F.col("id").alias("node"), "n", "sketch").join(index.select("node"), "node", "left_semi").distinct()

    texts = _Texts(rows, stored(sketches, "sketches"), words_per_shingle, percent, table_bits)
    _connect(texts, index, percent, rounds)

    labelled = texts.labelled(named.groupBy(*same_set).agg(F.min("id").alias("node"))).select(*same_set, "component")
    found = profiled.select("id", *same_set).join(labelled, same_set, "left")
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
