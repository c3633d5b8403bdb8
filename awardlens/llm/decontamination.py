"""Find training texts that contain passages of benchmark items.

Winnowing picks fingerprints: of every ``window`` consecutive words, the run of
``window // 2`` words with the smallest hash. Equal windows pick equal runs, so
every shared passage of at least ``window`` words shares a fingerprint. Matching
fingerprints are then extended word by word, and count if the shared passage
reaches ``window`` words. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlens.llm.columns import let, run
from awardlens.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters, digits and everything beyond ASCII. All others are named one by one:
# Java looks single characters up in a table, several times faster than ranges.
WORD = "[^" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"


def word_hashes(text: Column) -> Column:
    """A hash of every word, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.transform(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def winnowed(text: Column, window: int) -> Column:
    """Fingerprints of a text: place, hash of the run, and the words before (nearest first) and behind it."""
    gram = window // 2
    reach = window - gram

    def picked(words: Column, grams: Column) -> Column:
        windows = run(1, F.size(words) - (window - 1))

        def smallest(i: Column) -> Column:
            return let(F.slice(grams, i, reach + 1), lambda own: (i - 1 + F.array_position(own, F.array_min(own))).cast("int"))

        return F.transform(
            F.array_distinct(F.transform(windows, smallest)),
            lambda p: F.struct(
                p.alias("place"),
                F.element_at(grams, p).alias("gram"),
                F.reverse(F.slice(words, F.greatest(p - reach, F.lit(1)), F.least(p - 1, F.lit(reach)))).alias("before"),
                F.slice(words, p + gram, F.lit(reach)).alias("behind"),
            ),
        )

    def grams_of(words: Column) -> Column:
        return F.transform(run(1, F.size(words) - (gram - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(gram))))

    return let(word_hashes(text), lambda words: let(grams_of(words), lambda grams: picked(words, grams)))


def _shared(mine: str, other: str) -> Column:
    """How many leading words two lists share."""
    differs = F.array_position(F.zip_with(mine, other, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(mine)).otherwise(differs - 1).cast("int")


def _runs_of(text: Column, size: int) -> Column:
    """Place and hash of every run of ``size`` words."""
    return let(
        word_hashes(text),
        lambda words: F.transform(
            run(1, F.size(words) - (size - 1)),
            lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i, F.lit(size))).alias("gram")),
        ),
    )


def shared_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Passages of ``docs`` (id, text) that occur in ``items`` (item, text).

    Rows (id, item, start, end): word places from 1, end exclusive. A passage has
    ``window`` words or more; an item of fewer words must occur whole. The
    items' fingerprints are stored first, so Spark joins by their real size.
    """
    gram = window // 2
    items = items.select("item", "text", F.size(word_hashes(F.col("text"))).alias("n"))
    prints = stored(items.where(F.col("n") >= window).select("item", F.inline(winnowed(F.col("text"), window))), "item-fingerprints")
    prints = prints.select("item", "gram", F.col("before").alias("item_before"), F.col("behind").alias("item_behind"))
    hits = (
        docs.select("id", F.inline(winnowed(F.col("text"), window)))
        .join(prints, "gram")
        .withColumns({"left": _shared("before", "item_before"), "right": _shared("behind", "item_behind")})
        .where(F.col("left") + F.col("right") + gram >= window)
        .select("id", "item", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + gram + F.col("right")).alias("end"))
    )
    short = items.where(F.col("n").between(1, window - 1))
    for size in sorted(r.n for r in short.select("n").distinct().collect()):  # at most window - 1 numbers
        whole = stored(short.where(F.col("n") == size).select("item", F.inline(_runs_of(F.col("text"), size))), "short-items")
        found = docs.select("id", F.inline(_runs_of(F.col("text"), size))).join(whole.select("item", "gram"), "gram")
        hits = hits.unionByName(found.select("id", "item", F.col("place").alias("start"), (F.col("place") + size).alias("end")))
    return hits


def contamination(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10
) -> DataFrame:
    """How much of each document is benchmark text, and whose.

    One row for each row of ``docs``: its id, ``n_words``, ``n_hit`` (words
    inside shared passages), ``items`` (ids of the items hit, as sorted strings)
    and ``contaminated``. A null text has no words. Rows that share an id, or
    have none, are judged together; an item without an id is called "". Other
    columns are left out, and empty tables give no rows or no hits.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    hits = stored(shared_passages(docs, items, window), "shared-passages")
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("id", "start", "end")
        .distinct()
        .withColumn("from", F.greatest("start", F.max("end").over(earlier)))
        .groupBy("id")
        .agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    named = hits.select("id", "item").distinct().groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = covered.join(named, covered["id"].eqNullSafe(named["id"])).select(covered["id"].alias("hit_id"), "n_hit", "items")
    counted = docs.select("id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(found, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with ``items``, unchanged."""
    digest = F.xxhash64(F.coalesce(docs[text], F.lit("")))
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    hits = shared_passages(docs.select(digest.alias("id"), F.col(text).alias("text")), items, window)
    found = stored(hits.select(F.col("id").alias("hit")).distinct(), "contaminated-texts")
    return docs.join(found, digest == found["hit"], "left_anti")
