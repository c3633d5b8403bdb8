"""Draw the documents that look most like a target collection, by importance resampling of hashed n-grams.

Each run of one to three words falls into a bucket by its CRC-32. A bucket that
is more common in the target than in the documents adds to a document's weight.

Most words occur again and again, so none is hashed twice: the distinct words of
a block of text, each with a delimiter on both sides, make an Aho-Corasick
dictionary that holds their checksums and lengths. One scan gives these in text
order, and the checksum of a run follows from those of its words alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.llm.storage import stored
from awardlens.llm.token_counts import byte_batches

_BLOCK = 4 << 20
_DELIMITERS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_WORDS_ONLY = bytes.maketrans(_DELIMITERS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_DELIMITERS) + b"abcdefghijklmnopqrstuvwxyz")
_END = b"!"  # stands behind each text; a delimiter, so no word is equal to it


@lru_cache(4096)
def _shift(length: int) -> np.ndarray:
    """What ``length`` further bytes do to a checksum before their own is added, by each of its four bytes."""
    behind = bytes(length)
    own = zlib.crc32(behind)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        value = zlib.crc32(behind, 1 << bit) ^ own
        table[bit // 8, np.arange(256) >> bit % 8 & 1 == 1] ^= np.uint32(value)
    return table


class _Words:
    """Words in text order: checksum, checksum behind a space, bytes with that space; -1 bytes for a text's end."""

    def __init__(self, crc: np.ndarray, spaced: np.ndarray, length: np.ndarray):
        self.crc, self.spaced, self.length = crc, spaced, length

    def __getitem__(self, part: slice) -> _Words:
        return _Words(self.crc[part], self.spaced[part], self.length[part])

    def after(self, other: _Words) -> _Words:
        return _Words(*(np.concatenate(pair) for pair in ((other.crc, self.crc), (other.spaced, self.spaced), (other.length, self.length))))


def scanned(block: bytes) -> _Words:
    """The words of ``block``, which starts and ends with a space."""
    import ahocorasick

    words = sorted(set(block.split()))
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", number)
    dictionary.make_automaton()
    found = np.fromiter(map(itemgetter(1), dictionary.iter(block.decode("latin-1"))), np.int64) if words else np.empty(0, np.int64)
    crc, spaced = (np.array([zlib.crc32(start + w) for w in words], np.uint32) for start in (b"", b" "))
    length = np.array([-1 if w == _END else len(w) + 1 for w in words], np.int64)
    return _Words(crc[found], spaced[found], length[found])


def _joined(crc: np.ndarray, following: _Words) -> np.ndarray:
    """Checksums of runs ending in ``crc`` after one more word each."""
    lengths, which = np.unique(np.maximum(following.length, 0), return_inverse=True)
    tables = np.array([_shift(int(n)) for n in lengths], np.uint32).reshape(-1, 4, 256)
    joined = following.spaced.copy()
    for byte in range(4):
        joined ^= tables[which, byte, crc >> np.uint32(8 * byte) & np.uint32(255)]
    return joined


def features(texts: list[str | None], longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of one to ``longest`` words of each text, in blocks, as (number of the text, CRC-32 of the run).

    Single words come first in a block, then longer runs. Blocks are cut at
    spaces, also inside a long text; a run may start in the block before.
    """
    stream = b"".join(b" %b %b " % ((text or "").encode().translate(_WORDS_ONLY), _END) for text in texts)
    before, owner, start = scanned(b""), 0, 0
    while start < len(stream) - 1:
        stop = stream.find(b" ", start + _BLOCK)
        stop = len(stream) - 1 if stop < 0 else stop
        new = scanned(stream[start : stop + 1])
        start = stop
        words, held = new.after(before), len(before.crc)
        ends = words.length < 0
        owners = np.r_[np.full(held, -1), owner + np.cumsum(ends[held:]) - ends[held:]]
        runs = words.crc
        inside = ~ends
        found = [(owners[held:][inside[held:]], runs[held:][inside[held:]])]
        for size in range(2, longest + 1):
            runs = _joined(runs[:-1], words[size - 1 :])
            inside = inside[:-1] & ~ends[size - 1 :]
            chosen = inside.copy()
            chosen[: max(0, held - size + 1)] = False  # those that the block before has given
            found.append((owners[size - 1 :][chosen], runs[chosen]))
        owner += int(ends[held:].sum())
        before = words[max(0, len(words.crc) - longest + 1) :]
        yield np.concatenate([o for o, _ in found]), np.concatenate([r for _, r in found])


def bucket_counts(df: DataFrame, text: str, buckets: int) -> list[int]:
    """How many runs of words of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in byte_batches(batch.column(0), _BLOCK):
                for _, runs in features(texts.to_pylist()):
                    counts += np.bincount(runs % np.uint32(buckets), minlength=buckets)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bucket", "n"])

    rows = df.select(F.col(text).alias("text")).mapInArrow(counted, "bucket long, n long")
    counts = [0] * buckets
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Log ratio of each bucket's share in the target and in the documents, one added to each count, in thousandths."""
    buckets, all_documents, all_target = len(documents), float(sum(documents)), float(sum(target))
    return [
        math.floor(1000 * math.log((t + 1.0) * (all_documents + buckets) / ((s + 1.0) * (all_target + buckets)))) for s, t in zip(documents, target)
    ]


def with_weights(df: DataFrame, gains: list[int], text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (runs of one to three words) and ``weight`` (sum of their gains) to every row."""

    @arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array(gains, np.int64)
        for batch in batches:
            parts = []
            for texts in byte_batches(batch, _BLOCK):
                sums = np.zeros((3, len(texts)), np.int64)
                for owners, runs in features(texts.to_pylist()):
                    number = np.bincount(owners, minlength=len(texts))
                    sums[1] += number
                    # Sums of whole numbers far below 2**53 are exact.
                    sums[2] += np.bincount(owners, table[runs % np.uint32(len(table))], len(texts)).astype(np.int64)
                n = sums[1]
                sums[0] = np.where(n > 3, n // 3 + 1, (n + 1) // 2)  # n words make n, n - 1 and n - 2 runs
                parts.append(sums)
            whole = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            yield pa.StructArray.from_arrays([pa.array(row) for row in whole], ["n_words", "n_features", "weight"])

    return df.withColumn("_weighed", weighed(text)).select("*", "_weighed.*").drop("_weighed")


def draw_like_target(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
) -> DataFrame:
    """Each document's id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``score`` is the weight with noise that depends on ``seed`` and the id alone,
    so that the highest scores are a draw without replacement in proportion to
    the weights. Of the documents with at least ``min_words`` words, ``percent``
    in a hundred are drawn; they have a ``rank`` from 1, the others null. Ties go
    to the smaller id, null first. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case. A null text has none, a null
    id is written as nothing in the noise, repeated rows are drawn one by one,
    other columns are left out, and an empty table gives no rows.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(docs, "text", buckets), bucket_counts(target, target_text, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    drawable = F.col("n_words") >= min_words

    # Sorted over all tasks; a row's place is its task's first place and its own place in there.
    order = [F.desc("drawable"), F.desc("score"), F.asc("id")]
    rows = with_weights(docs, gains).select("id", "n_features", "weight", score.alias("score"), drawable.alias("drawable"))
    rows = stored(rows, "weights")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows.withColumns({"task": F.shiftright("at", 33), "at": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))}), "scores")
    tasks = rows.groupBy("task").agg(F.count("*").alias("rows"), F.count_if("drawable").alias("drawable_rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    places = tasks.select(
        "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("drawable_rows").over(Window.partitionBy()).alias("all_drawable")
    )
    rank = F.col("first") + F.col("at") + 1
    drawn = F.when(F.col("drawable") & (100 * rank <= percent * F.col("all_drawable")), rank)
    return rows.join(places, "task").select(F.col("id").alias(id), "n_features", "weight", "score", drawn.alias("rank"))
