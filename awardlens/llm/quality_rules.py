"""Drop low-quality documents: fixed rules first, then robust multivariate outliers.

Each language and source with enough documents gets its own picture of a normal document: the centre
and spread of its statistics by the minimum covariance determinant, found by
repeatedly keeping the share of documents closest to the centre and estimating
again from those. Documents too far away by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.llm.storage import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside runs of ``size`` words that occur more than once, first occurrences included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    mixed = np.zeros(n, np.int64)
    for i in range(size):
        mixed = mixed * 1_000_003 + hashes[i : i + n]
    mixed.sort()
    if (mixed[1:] != mixed[:-1]).all():  # equal runs would have equal hashes
        return 0
    runs = list(zip(*(words[i:] for i in range(size))))
    often = Counter(runs)
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(np.fromiter((often[r] > 1 for r in runs), bool, n))
    edges[twice] += 1
    edges[twice + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text. Words are split at ASCII blanks; lines at newlines."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    chars = len(text) - sum(map(text.count, _BLANKS))
    return len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
        own = [pa.array(counts[:, i]) for i in range(len(COUNTS))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *own], [*batch.schema.names[:-1], *COUNTS])


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _features() -> list[Column]:
    """Statistics on scales where normal documents scatter evenly."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


# Spread that every statistic has at least: most documents have no symbol or
# repetition at all, which must not make the first one an outlier.
FLOORS = np.array([0.5, 0.1, 0.06, 0.1, 0.12])
# With half of the documents, junk must be the majority to shape the estimate.
SHARE = 0.5
# A normal cloud in 5 dimensions is this much wider than its closest half.
WIDENED = 1.92
_MODEL = "group string, centre array<double>, inverse array<double>"
_PAIRS = [(i, j) for i in range(len(FLOORS)) for j in range(i + 1)]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``features`` from the centre of a joined model."""
    off = [F.col("features")[i] - F.col("centre")[i] for i in range(len(FLOORS))]
    terms = [off[i] * off[j] * F.col("inverse")[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance of each group from its sums."""
    for batch in batches:
        centres, inverses = [], []
        for row in batch.to_pylist():
            centre = np.array(row["sums"]) / row["n"]
            cov = np.zeros((len(FLOORS), len(FLOORS)))
            for (i, j), total in zip(_PAIRS, row["products"]):
                cov[i, j] = cov[j, i] = total / row["n"] - centre[i] * centre[j]
            inverse = np.linalg.inv(WIDENED * cov + np.diag(FLOORS**2))
            centres.append(centre.tolist())
            inverses.append([inverse[i, j] for i, j in _PAIRS])
        kind = pa.list_(pa.float64())
        columns = [batch.column("group"), pa.array(centres, kind), pa.array(inverses, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["group", "centre", "inverse"])


def covariance_models(features: DataFrame, steps: int = 8) -> DataFrame:
    """Robust centre and inverse covariance for each ``group`` of ``features``.

    Starts from the medians, then takes ``steps`` times the closest half of all
    documents of a group and estimates again. Only sums and quantile sketches
    are gathered by group, so a group of any size is spread over all tasks.
    """
    size = range(len(FLOORS))
    medians = F.array(*(F.percentile_approx(F.col("features")[i], 0.5, 1000) for i in size))
    loose = [float(1 / (4 * FLOORS[i]) ** 2) if i == j else 0.0 for i, j in _PAIRS]
    models = stored(features.groupBy("group").agg(medians.alias("centre")).withColumn("inverse", F.array(*map(F.lit, loose))), "quality-models")
    for _ in range(steps):
        reach = features.join(models, "group").groupBy("group").agg(F.percentile_approx(_distance(), SHARE, 10000).alias("reach"))
        # Stored, so that its size is known and a large group need not meet in one task.
        reaching = stored(models.join(reach, "group"), "quality-reach")
        sums = (
            features.join(reaching, "group")
            .where(_distance() <= F.col("reach"))
            .groupBy("group")
            .agg(
                F.count("*").alias("n"),
                F.array(*(F.sum(F.col("features")[i]) for i in size)).alias("sums"),
                F.array(*(F.sum(F.col("features")[i] * F.col("features")[j]) for i, j in _PAIRS)).alias("products"),
            )
        )
        models = stored(sums.mapInArrow(_estimated, _MODEL), "quality-models")
    return models


def quality_verdicts(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source", limit: float = 40.0, least: int = 50
) -> DataFrame:
    """Each row's id, text digest, ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.

    A document is dropped if it has under 10 words, if over 20 % of its words
    are in repeated runs of five, or if its squared distance exceeds ``limit``
    (40 is the strictest of those tried that kept every good document of a labelled
    sample). Sources with under ``least`` documents in a
    language are judged by what is normal in the whole language, and languages
    with so few by what is normal in all documents. Only if the whole table has
    fewer is the distance null, and the fixed rules decide alone. Null texts have no words; null
    languages and sources are groups of their own. Repeated rows count as often
    as they come; an empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(
        F.col(id).alias("id"),
        F.xxhash64(whole).alias("digest"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        whole.alias("text"),
    )
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema if f.name != "text"]
    counted = stored(plain.mapInArrow(_counted, ", ".join([*fields, *(f"{c} long" for c in COUNTS)])), "text-counts")
    sizes = stored(counted.groupBy("lang", "source").agg(F.count("*").alias("n")), "source-sizes")
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least_source"))
    total = sizes.agg(F.sum("n").alias("n_all"))
    fewest = langs.agg(F.min("n_lang").alias("least_lang"))
    own, whole_lang, everything = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    many, many_in_lang, many_in_all = F.col("n") >= least, F.col("n_lang") >= least, F.col("n_all") >= least
    # The group that judges a source's documents, and all groups whose model they help to estimate.
    judge = F.when(many, own).when(many_in_lang, whole_lang).when(many_in_all, everything)
    helps = F.array(
        F.when(many, own),
        F.when(many_in_lang & (F.col("least_source") < least), whole_lang),
        F.when(many_in_all & (F.col("least_lang") < least), everything),
    )
    groups = sizes.join(langs, "lang").crossJoin(total).crossJoin(fewest).select("lang", "source", judge.alias("group"), F.array_compact(helps).alias("helps"))
    grouped = counted.join(stored(groups, "quality-groups"), ["lang", "source"]).withColumn("features", F.array(*_features()))
    models = covariance_models(grouped.select(F.explode("helps").alias("group"), "features"))
    failed = base_failed()
    return (
        grouped.join(models, "group", "left")
        .select("id", "digest", *COUNTS, failed.alias("base_failed"), _distance().alias("distance"))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))
        .withColumnRenamed("id", id)
    )


def keep_good(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, unchanged."""
    good = quality_verdicts(docs, id, text, **settings).where("kept").select(F.col(id).alias("good_id"), F.col("digest").alias("good_digest"))
    same = (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == good["good_digest"]) & docs[id].eqNullSafe(good["good_id"])
    return docs.join(good, same, "left_semi")
