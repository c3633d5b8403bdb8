"""Search ingest: stored award-search responses -> award events published to the event stream.

The event stream is a folder of Parquet files, one sub-folder per stream
shard; the shard is chosen by hashing the partition key (the agency), as a
keyed stream would. Envelopes carry the UTF-8 JSON bytes of the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.operators import search
from awardlens.session import rebalanced


def publish_events(events: DataFrame, stream_dir: str, shards: int = 4) -> None:
    """Append the events' envelopes to the stream, keyed by agency.

    ``rebalance`` keeps a hot agency's shard from being written by one task.
    """
    envelopes = search.envelope_encode(events).withColumn(
        "shard", F.pmod(F.xxhash64("partition_key"), F.lit(shards)).cast("int"))
    rebalanced(envelopes, "shard").write.mode("append").partitionBy("shard").parquet(stream_dir)


def search_ingest(pages: DataFrame, stream_dir: str, ingested_at: Column | None = None) -> DataFrame:
    """Normalise and filter the responses, publish the events; returns the events as published
    (decoded back from the stream)."""
    events = search.publishable_filter(search.normalize_awards(pages, ingested_at))
    publish_events(events, stream_dir)
    spark = pages.sparkSession
    published = spark.read.parquet(stream_dir)
    return search.envelope_decode_events(published)


def as_deliveries(published: DataFrame) -> DataFrame:
    """Published envelopes as the delivery batches that landing reads: one per shard and search page.

    A search result's place (page and position) is its sequence number, so a
    page that is published again lands once.
    """
    shard = F.format_string("shardId-%012d", F.col("shard"))
    sequence = F.format_string("%019d%09d", F.col("page_id"), F.col("result_index"))
    envelope = F.struct(
        F.concat_ws(":", shard, sequence).alias("event_id"),
        sequence.alias("sequence_number"),
        "partition_key",
        F.current_timestamp().alias("arrival_ts"),
        F.base64("data").alias("data"),
    )
    batches = published.groupBy("page_id", shard.alias("shard_id")).agg(F.sort_array(F.collect_list(envelope)).alias("records"))
    return batches.select(F.xxhash64("page_id", "shard_id").alias("batch_id"), "shard_id", F.current_timestamp().alias("invoked_at"), "records")
