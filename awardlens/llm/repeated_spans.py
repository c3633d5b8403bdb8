"""Remove every byte that lies in a long string occurring more than once.

Each string of ``SPAN`` bytes belongs to its anchor, the run of ``GRAM`` bytes
in it with the smallest hash, so equal strings have equal anchors. The strings
of one anchor in one text overlap; together they are its context. An anchor
found once has nothing repeated. Equal contexts are repeated as a whole, so one
of each is enough. Where an anchor has different contexts, these meet in one
task, where a suffix array shows the strings that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.llm.storage import stored
from awardlens.llm.suffix_arrays import common_prefixes, suffix_order

SPAN, GRAM = 200, 24
_PLACES = np.uint64((1 << 24) - 1)
_BLOCK = 1 << 23
_TOGETHER = 1 << 20
# Contexts of one anchor that one task compares; beyond it, their strings are counted one by one.
MOST_CONTEXTS = 8000


def _gram_hashes(data: bytes) -> np.ndarray:
    n = len(data) - GRAM + 1
    words = [np.ndarray((n,), "<u8", data, i, (1,)) for i in range(0, GRAM, 8)]
    mixed = np.zeros(n, np.uint64)
    for word in words:
        mixed += word
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0x94D049BB133111EB)


def contexts(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: where its first string starts, how many strings it has, and its hash."""
    for block in range(0, len(data) - SPAN + 1, _BLOCK):
        hashes = _gram_hashes(data[block : block + _BLOCK + SPAN - 1])
        least = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes, the first
        width, window = 1, SPAN - GRAM + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & _PLACES).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        yield first + block, np.diff(np.r_[first, len(at)]), hashes[at[first]].view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, digest, start, n, gram, context) of texts (id, digest, text)."""
    for batch in batches:
        owners, columns = [np.empty(0, np.int64)], [[np.empty(0, np.int64)] for _ in range(4)]
        for owner, text in enumerate(batch.column("text")):
            data = text.as_py().encode()
            for start, n, gram in contexts(data):
                own = (xxhash.xxh3_64_intdigest(data[i : i + k + SPAN - 1]) for i, k in zip(start.tolist(), n.tolist()))
                owners.append(np.full(len(start), owner))
                for column, values in zip(columns, (start, n, gram, np.fromiter(own, np.uint64, len(start)).view(np.int64))):
                    column.append(values)
        owner = pa.array(np.concatenate(owners))
        start, n, gram, context = (pa.array(np.concatenate(c)) for c in columns)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(owner), batch.column("digest").take(owner), start.cast("int32"), n.cast("int32"), gram, context],
            ["id", "digest", "start", "n", "gram", "context"],
        )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of contexts, from rows (text, wanted) with lists of (gram, context, start, n, many)."""
    for batch in batches:
        rows = [
            {**want, "bytes": data[want["start"] : want["start"] + want["n"] + SPAN - 1]}
            for text, wanted in zip(batch.column("text"), batch.column("wanted"))
            for data in [text.as_py().encode()]
            for want in wanted.as_py()
        ]
        columns = {"gram": pa.int64(), "context": pa.int64(), "n": pa.int32(), "many": pa.bool_(), "bytes": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in columns.items()], list(columns))


def repeated_strings(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Whether each string of the contexts ``texts`` (``counts`` strings each) starts at another place too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = counts + SPAN - 1
    starts = np.zeros(len(data), bool)
    for at, n in zip((np.cumsum(sizes) - sizes).tolist(), counts.tolist()):
        starts[at : at + n] = True
    order = suffix_order(data, SPAN)
    order = order[starts[order]]
    twice = np.flatnonzero(common_prefixes(data, order, SPAN) >= SPAN)
    repeated = np.zeros(len(data), bool)
    repeated[order[twice]] = repeated[order[twice + 1]] = True
    return repeated[starts]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated bytes (gram, context, begin, end) of contexts that come sorted by gram."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        grams, keys, counts, many, texts = (list(c) for c in zip(*rows)) if rows else ([], [], [], [], [])
        counts = np.array(counts, np.int64)
        repeated = repeated_strings(texts, counts) | np.repeat(np.array(many, bool), counts)
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.flatnonzero(repeated)
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0)][: len(at)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][: len(first)] - 1
        own = owner[at[first]]
        values = [np.array(grams, np.int64)[own], np.array(keys, np.int64)[own], place[at[first]], place[at[last]] + SPAN]
        return pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in values], ["gram", "context", "begin", "end"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > _TOGETHER and row[0] != held[-1][0]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield found(held)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash of every string of contexts (gram, context, n, many, bytes)."""
    for batch in batches:
        for part in range(0, len(batch), 1000):
            rows = list(zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)))
            out = [(g, c, i, many, xxhash.xxh3_128_digest(data[i : i + SPAN])) for g, c, n, many, data in rows for i in range(n)]
            kinds = {"gram": pa.int64(), "context": pa.int64(), "begin": pa.int64(), "many": pa.bool_(), "hash": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges (id, digest, begin, end) of ``docs`` (id, digest, text) inside strings that occur twice or more."""
    kind = docs.schema["id"].dataType.simpleString()
    anchors = stored(docs.mapInArrow(_anchors, f"id {kind}, digest int, start int, n int, gram long, context long"), "anchors")
    found = anchors.groupBy("gram").agg(F.count("*").alias("all"), F.min("context").alias("a"), F.max("context").alias("b"))
    shared = stored(anchors.join(found.where("all > 1").select("gram", (F.col("a") != F.col("b")).alias("varied")), "gram"), "shared-anchors")
    equal = shared.where("not varied").select("id", "digest", F.col("start").alias("begin"), (F.col("start") + F.col("n") + SPAN - 1).alias("end"))

    # One text of each different context, with whether others have the same.
    varied = shared.where("varied")
    one = varied.groupBy("gram", "context").agg(
        (F.count("*") > 1).alias("many"), F.min(F.struct("id", "digest", "start", "n")).alias("one")
    )
    want = F.struct("gram", "context", "one.start", "one.n", "many")
    wanted = one.groupBy(F.col("one.id").alias("want_id"), F.col("one.digest").alias("want_digest")).agg(F.collect_list(want).alias("wanted"))
    same = F.col("id").eqNullSafe(F.col("want_id")) & (F.col("digest") == F.col("want_digest"))
    holders = docs.join(wanted, same).select("text", "wanted")
    cut = stored(holders.mapInArrow(_cut_out, "gram long, context long, n int, many boolean, bytes binary"), "contexts").distinct()

    common = stored(cut.groupBy("gram").count().where(F.col("count") > MOST_CONTEXTS).select("gram"), "common-anchors")
    compared = (
        cut.join(common, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram").mapInArrow(_compared, "gram long, context long, begin long, end long")
    )
    strings = cut.join(common, "gram").select("gram", "context", "n", "many", "bytes").mapInArrow(
        _strings, "gram long, context long, begin long, many boolean, hash binary"
    )
    twice = strings.groupBy("hash").agg((F.count("*") + F.max(F.col("many").cast("int"))).alias("times")).where("times > 1")
    counted = strings.join(twice, "hash", "left_semi").select("gram", "context", "begin", (F.col("begin") + SPAN).alias("end"))
    parts = stored(compared.unionByName(counted), "repeated-parts")
    placed = varied.join(parts, ["gram", "context"]).select(
        "id", "digest", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end")
    )
    return equal.unionByName(placed)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (id, text, spans) without their repeated spans."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, at, kept, runs = text.as_py().encode(), 0, [], 0
            last = -1
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                if span[0] > last:
                    kept.append(data[at : span[0]])
                    runs += 1
                at = last = max(last, span[1])
            kept.append(data[at:])
            rows.append((len(data), runs, b"".join(kept)))
        n, runs, kept = (list(c) for c in zip(*rows)) if rows else ([], [], [])
        removed = [a - len(b) for a, b in zip(n, kept)]
        hashes = [hashlib.sha256(k).hexdigest() for k in kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(hashes, pa.string()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes inside strings of 200 bytes that start at another place too.

    Rows (id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``);
    ``kept`` is binary, as a cut may fall inside a letter. Strings are judged on
    the input, within and across documents, not on what is left. A null text is
    empty. A repeated row repeats its text, so both go; other columns are left
    out, and an empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), F.hash(whole).alias("digest"), whole.alias("text"))
    spans = repeated_spans(rows).groupBy(F.col("id").alias("span_id"), F.col("digest").alias("span_digest"))
    spans = spans.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("digest") == F.col("span_digest"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return rows.join(spans, same, "left").select("id", "text", "spans").mapInArrow(_removed, schema).withColumnRenamed("id", id)
