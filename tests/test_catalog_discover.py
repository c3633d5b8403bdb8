"""Discovering a landed layer's columns and partitions and registering it as a table."""

import tempfile

from pyspark.sql import functions as F

from awardlens.schemas import RAW_COLUMNS
from awardlens.sources import catalog, raw_layer


def test_discover_registers_partitioned_layer(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_awards.parquet").where((F.col("year") == 2025) & (F.col("month") == 1))
    path = tempfile.mkdtemp(prefix="layer-")
    raw_layer.write_raw_layer(raw.select(*RAW_COLUMNS), path)
    listing = {r.column_name: r for r in catalog.discover_layer(spark, path, "discovered_raw").collect()}
    assert {c for c, r in listing.items() if r.is_partition} == {"year", "month", "day", "shard"}
    assert listing["award_amount"].data_type == "string"
    assert sorted(r.position for r in listing.values()) == list(range(1, len(listing) + 1))
    table = spark.table("discovered_raw")
    assert table.count() == raw.count()
    assert table.where("day = 5").count() == raw.where("day = 5").count()
