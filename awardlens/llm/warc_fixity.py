"""Locate damage in copies of web archives by comparing hash trees.

Every record is hashed with its place. Records within the same stretch of bytes
of an archive make a node, 256 neighbouring stretches make the next one, up to
one root for each archive. Two copies are compared from the roots down, going
on only below nodes that differ, to the damaged records. Only hashes move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.llm.storage import stored

STRETCH_BITS = 20  # the lowest nodes cover 1 MiB
FANOUT_BITS = 8
LEVELS = 3  # the roots cover 64 GiB


def warc_record(id: Column, url: Column, body: Column) -> Column:
    """A WARC/1.1 resource record; an absent address or body is empty."""
    body = F.coalesce(body, F.lit(""))
    head = [
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    ]
    return F.concat(*head, body, F.lit("\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Place, size and SHA-256 of every record of ``records`` (archive, offset, record)."""
    return records.select("archive", "offset", F.octet_length("record").cast("long").alias("length"), F.sha2(F.col("record").cast("binary"), 256).alias("hash"))


def laid_out(hashed: DataFrame, archives: int) -> DataFrame:
    """Deal hashed records (id, length, hash) into ``archives`` files, one behind another by id: adds archive and offset."""
    dealt = hashed.withColumn("archive", F.pmod(F.xxhash64("id"), F.lit(archives)).cast("int"))
    before = Window.partitionBy("archive").orderBy("id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def hash_tree(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves`` (archive, offset, length, hash): rows (level, archive, stretch, hash)."""
    place = F.shiftright("offset", STRETCH_BITS)
    below = leaves.select("archive", place.alias("stretch"), F.struct("offset", "length", "hash").alias("child"))
    levels = []
    for level in range(1, LEVELS + 1):
        content = F.array_join(F.transform(F.sort_array(F.collect_list("child")), lambda c: F.to_json(c)), "\n")
        nodes = stored(below.groupBy("archive", "stretch").agg(F.sha2(content, 256).alias("hash")), "hash-tree")
        levels.append(nodes.select(F.lit(level).alias("level"), "archive", "stretch", "hash"))
        below = nodes.select("archive", F.shiftright("stretch", FANOUT_BITS).alias("stretch"), F.struct("stretch", "hash").alias("child"))
    return reduce(DataFrame.unionByName, levels)


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or that only one side has."""
    pairs = first.alias("a").join(second.alias("b"), keys, "full")
    return pairs.where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two copies, given their hashes (archive, offset, length, hash).

    Rows (archive, offset, length, other_length, damage): ``changed``, or
    ``missing`` from or ``added`` in the second copy. Equal copies and two empty
    ones give no rows; a record stored twice at one place counts once.
    """
    leaves = [stored(side.select("archive", "offset", "length", "hash").distinct(), "record-hashes") for side in (first, second)]
    trees = [hash_tree(side) for side in leaves]
    suspects = None
    for level in range(LEVELS, 0, -1):
        nodes = [tree.where(F.col("level") == level).drop("level") for tree in trees]
        if suspects is not None:
            nodes = [n.withColumn("above", F.shiftright("stretch", FANOUT_BITS)).join(suspects, ["archive", "above"], "left_semi") for n in nodes]
        suspects = _differing(*nodes, ["archive", "stretch"]).select("archive", F.col("stretch").alias("above"))
    suspects = stored(suspects, "damaged-stretches")
    found = [side.withColumn("above", F.shiftright("offset", STRETCH_BITS)).join(suspects, ["archive", "above"], "left_semi") for side in leaves]
    damage = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed")
    return _differing(*found, ["archive", "offset"]).select(
        "archive", "offset", F.col("a.length").alias("length"), F.col("b.length").alias("other_length"), damage.alias("damage")
    )
