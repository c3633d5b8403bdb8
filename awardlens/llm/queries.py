"""One job per operation, over the tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm import decontamination, ngram_join, packing, quality_rules, repeated_spans, simhash, target_sampling, token_counts, url_filter
from awardlens.llm import personal_data as personal_data_operator
from awardlens.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 4,096-token context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, token_counts.tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are benchmark passages of ten words or more, and of which items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.contamination(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and numbers of people in each document, and the words that disclose them."""
    found = personal_data_operator.find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data_operator.PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    verdicts = quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "distance")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by ``URL_RULES`` or by the model learned from them."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's pieces go in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), token_counts.tokenizer_file("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return repeated_spans.without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of four-word runs and its group of documents that share at least 85 % of them."""
    return ngram_join.similar_texts(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark's texts; 5 % of those with 20 words or more are drawn by it."""
    return target_sampling.draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
