"""Allow or block web addresses: by rules where one fits, else by a model learned from those.

The model is a set of gradient-boosted trees over what an address looks like:
its length, depth, share of digits, entropy and number of parameters, and how
often addresses with the same ending were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.llm.columns import let
from awardlens.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the path, query or fragment, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (verdict, rule); of equally long ones, the first."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):  # the last one is asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    size = F.greatest(F.char_length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    size = F.greatest(F.char_length(url), F.lit(1))
    digits = F.char_length(url) - F.char_length(F.translate(url, "0123456789", ""))
    return [
        F.char_length(url),
        F.char_length(host),
        F.size(F.split(host, r"\.")),
        F.char_length(path) - F.char_length(F.replace(path, F.lit("/"), F.lit(""))),
        digits / size,
        let(url, _entropy),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        F.char_length(host) - F.char_length(F.replace(host, F.lit("-"), F.lit(""))),
    ]


def judge_urls(pages: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url", training_rows: int = 20000) -> DataFrame:
    """Each row's id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block).

    The model learns from at most ``training_rows`` different addresses that a
    rule fits, those with the smallest hashes; the blocked share of each ending
    (the last two names of the host) counts all of them. If all fitting rules
    agree, so does the model; if none fits, everything is allowed. A null
    address, or one without ``://``, has an empty host and path. Repeated rows
    are judged alike, other columns are left out, and an empty table gives no rows.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), address.alias("url"), host_of(address).alias("host"), path_of(address).alias("path"))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("found", found).withColumn("ending", F.substring_index("host", ".", -2))
    rows = stored(rows.select("id", "url", "host", "path", "found.*", "ending"), "ruled-urls")

    blocked = (F.col("verdict") == "block").cast("double")
    n_labels, share = rows.select(F.count("verdict"), F.avg(blocked)).first()
    if not n_labels or share in (0.0, 1.0):
        guess = F.lit("block" if share == 1.0 else "allow")
        return rows.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))

    # Each ending's share of blocked addresses, drawn to the overall share where few are known.
    known = F.count("verdict")
    endings = rows.groupBy("ending").agg(((F.coalesce(F.sum(blocked), F.lit(0.0)) + 10 * share) / (known + 10)).alias("ending_blocked"))
    features = F.array(*(f.cast("double") for f in lexical_features(F.col("url"), F.col("host"), F.col("path"))), "ending_blocked")
    described = rows.join(endings, "ending").withColumn("features", array_to_vector(features))
    sample = rows.where("verdict is not null").select("url", "ending", blocked.alias("label")).distinct().orderBy(F.xxhash64("url")).limit(training_rows)
    learned = stored(
        sample.join(endings, "ending").select(
            "label", F.array(*(f.cast("double") for f in lexical_features(F.col("url"), host_of(F.col("url")), path_of(F.col("url")))), "ending_blocked").alias("f")
        ),
        "url-training",
    ).select("label", array_to_vector("f").alias("features"))
    if learned.agg(F.count_distinct("label")).first()[0] < 2:
        guess = F.lit("block" if share > 0.5 else "allow")
        return rows.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
    model = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=7).fit(learned)
    judged = model.transform(described)
    guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
