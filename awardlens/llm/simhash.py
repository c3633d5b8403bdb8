"""Find near-duplicate texts by SimHash fingerprints that differ in a few bits.

Candidates come from a ring filter. Cut two 64-bit fingerprints into 8 segments
on a ring. If they differ in at most ``d`` bits, some chain of consecutive
segments starts where the first ``l`` segments differ in at most ``l * d / 8``
bits together, for every ``l``. So the first segments of that chain are equal,
and the next ones, where one difference is allowed, are equal in their first or
in their second half. Both halves make a join key; only fingerprints that share
a key get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from awardlens.llm.components import connected_components
from awardlens.llm.storage import stored

SEGMENTS, SEGMENT_BITS = 8, 8
_BLOCK = 1 << 16
_PAIRWISE = 1024


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit fingerprint: each bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and the six ASCII blanks only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        parts = words[start : start + _BLOCK + size - 1]
        shingles = zip(*(parts[i:] for i in range(size)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(words_per_shingle: int):
    """An Arrow function giving each text's fingerprint as a signed long."""

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = np.array([simhash(t.as_py(), words_per_shingle) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return fingerprint


def chain_keys(fingerprint, max_bits: int) -> list:
    """Join keys of a fingerprint column: two for each chain start on the ring."""
    exact = max(n for n in range(SEGMENTS + 1) if n * max_bits < SEGMENTS)
    nearly = max(n for n in range(SEGMENTS + 1) if n * max_bits < 2 * SEGMENTS) - exact
    first = (nearly + 1) // 2
    keys = []
    for start in range(SEGMENTS):
        turned = fingerprint
        if start:
            low = F.shiftrightunsigned(fingerprint, 64 - start * SEGMENT_BITS)
            turned = F.shiftleft(fingerprint, start * SEGMENT_BITS).bitwiseOR(low)
        for half, (skip, size) in enumerate(((0, first), (first, nearly - first))):
            ends = [(0, exact), (exact + skip, size)]
            mask = sum(((1 << n * SEGMENT_BITS) - 1) << (SEGMENTS - at - n) * SEGMENT_BITS for at, n in ends)
            mask -= (mask >> 63) << 64
            keys.append(F.struct(F.lit(2 * start + half).alias("chain"), turned.bitwiseAND(F.lit(mask)).alias("part")))
    return keys


def _links_within(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints: the least index each one is connected to, over links of few bits."""
    n = len(prints)
    label = np.arange(n)
    if n <= _PAIRWISE:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        groups = None
    else:
        # Two fingerprints are near exactly if they agree once the right bits are hidden.
        varying = np.bitwise_or.reduce(prints ^ prints[0])
        bits = [np.uint64(1 << b) for b in range(64) if int(varying) >> b & 1]
        hidden = [np.bitwise_or.reduce(np.array(c, np.uint64)) for c in combinations(bits, min(max_bits, len(bits)))]
        groups = lambda: (np.unique(prints & ~h, return_inverse=True)[1] for h in hidden)
    while True:
        new = label.copy()
        if groups is None:
            new = np.where(near, new[None, :], n).min(axis=1)
        else:
            for group in groups():
                least = np.full(group.max() + 1, n)
                np.minimum.at(least, group, new)
                new = least[group]
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect what lies within ``max_bits``, from rows sorted by key.

    All fingerprints of one key differ only outside it, so their number has a
    fixed bound, whatever the size of the corpus. Each group gives at most one
    link for each fingerprint, not one for each pair.
    """
    held: list[np.ndarray] = [np.empty(0, np.int64)] * 4

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        chain, part, prints, first = rows
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (chain[1:] != chain[:-1]) | (part[1:] != part[:-1])]) if len(chain) else np.empty(0, int)
        sizes = np.diff(np.r_[starts, len(chain)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [first[pairs]], [first[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own, least = first[start : start + size], _links_within(prints[start : start + size], max_bits)
            linked = least != np.arange(size)
            a.append(own[linked])
            b.append(own[least[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([old, column.to_numpy(zero_copy_only=False)]) for old, column in zip(held, batch.columns)]
        if not len(rows[0]):
            continue
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        end = len(last) - int(last.sum())
        held = [r[end:] for r in rows]
        if end:
            yield links([r[:end] for r in rows])
    yield links(held)


def _grouped(df: DataFrame, id: str, text: str, words_per_shingle: int, max_bits: int) -> DataFrame:
    """Each row's id, text digest, fingerprint (``print``) and component."""
    prints = stored(
        df.select(
            F.col(id).cast("long").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"), fingerprint_column(words_per_shingle)(text).alias("print")
        ),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    keyed = (
        distinct.where("first is not null")
        .select(F.explode(F.array(*chain_keys(F.col("print"), max_bits))).alias("key"), "print", "first")
        .select(F.col("key.chain").cast("long").alias("chain"), "key.part", "print", "first")
        .repartition("chain", "part")
        .sortWithinPartitions("chain", "part")
    )
    found = stored(keyed.mapInArrow(lambda batches: near_links(batches, max_bits), "a long, b long"), "near-links")
    labelled = distinct.join(connected_components(found), F.col("first") == F.col("node"), "left")
    return prints.join(labelled.select("print", F.coalesce("component", "first").alias("component_id")), "print")


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included. Lower-cases A-Z only and splits at ASCII blanks. A null, empty or
    blank text has fingerprint zero and is linked like any other. Equal
    fingerprints are compared once. A row with a null id gets the component of
    its fingerprint, null if no other row has one. Repeated rows are returned as
    often as they come; other columns are left out; an empty table gives no rows.
    """
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return _grouped(df, id, text, words_per_shingle, max_bits).select(F.col("id").alias(id), fingerprint, "component_id")


def keep_one_of_each_group(df: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group, the one with the smallest id stays.

    Rows without ids make a group if their fingerprints are equal.
    """
    grouped = _grouped(df, id, text, words_per_shingle, max_bits)
    own = F.when(F.col("component_id").isNull(), F.col("print"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("one")
    kept = grouped.groupBy("component_id", own.alias("own")).agg(first).select(F.col("one.id").alias("kept_id"), F.col("one.digest").alias("kept_digest"))
    rows = df.select(F.struct("*").alias("row"))  # so that no column of theirs meets a name used here
    digest = F.xxhash64(F.coalesce(F.col("row")[text], F.lit("")))
    same = (digest == F.col("kept_digest")) & F.col("row")[id].cast("long").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same).dropDuplicates(["kept_id", "kept_digest"]).select("row.*")
