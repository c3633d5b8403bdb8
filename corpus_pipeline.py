"""Turn a table of documents into packed training sequences, stage by stage.

Every stage gets what the one before it kept, with all columns of the
documents; the last one returns token ids and where they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from awardlens.llm import decontamination, packing, personal_data, quality_rules, simhash
from awardlens.llm.storage import own_tables, stored_alone
from awardlens.llm.token_counts import tokenizer_file
from awardlens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with labels in place of personal data; ``n_chars`` stays that of the original text."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document's pieces, and where they go in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored, and only the last one stays."""
    docs = read_table(spark, tables_dir, "documents")
    with own_tables():
        for name, stage in STAGES:
            docs = stored_alone(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
