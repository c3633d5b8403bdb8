"""Schemas of the award data at each stage of the pipeline."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)

# The nine fields of an award event, in event order.
EVENT_FIELDS = [
    "contract_id", "vendor_name", "award_amount", "agency_name", "award_date",
    "contract_type", "naics_code", "ingestion_timestamp", "source",
]

# Fields a delivered event must carry, in the order they are checked.
REQUIRED_FIELDS = [
    "contract_id", "vendor_name", "award_amount", "agency_name", "award_date",
    "ingestion_timestamp",
]

# Raw layer: every landed value is text; the partition values are numbers/text.
RAW_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EVENT_FIELDS]
    + [StructField(name, StringType()) for name in ("pipeline_version", "validation_status", "processing_timestamp")]
    + [StructField("year", IntegerType()), StructField("month", IntegerType()), StructField("day", IntegerType()),
       StructField("shard", StringType()), StructField("sequence_number", StringType())]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
RAW_PARTITIONS = ["year", "month", "day", "shard"]

CLEANED_SCHEMA = StructType([
    StructField("contract_id", StringType()),
    StructField("agency_name", StringType()),
    StructField("vendor_name", StringType()),
    StructField("award_amount", MONEY),
    StructField("award_date", DateType()),
    StructField("contract_type", StringType()),
    StructField("naics_code", StringType()),
    StructField("ingestion_timestamp", TimestampType()),
    StructField("source", StringType()),
])
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

SCORED_SCHEMA = StructType([
    StructField("contract_id", StringType()),
    StructField("agency_name", StringType()),
    StructField("vendor_name", StringType()),
    StructField("award_amount", MONEY),
    StructField("award_date", DateType()),
    StructField("contract_type", StringType()),
    StructField("naics_code", StringType()),
    StructField("anomaly_score", IntegerType()),
    StructField("flag_award_spike", IntegerType()),
    StructField("flag_vendor_concentration", IntegerType()),
    StructField("flag_modification_inflation", IntegerType()),
    StructField("agency_90day_avg", DoubleType()),
    StructField("vendor_agency_count", LongType()),
    StructField("ingestion_timestamp", TimestampType()),
])
SCORED_COLUMNS = [f.name for f in SCORED_SCHEMA.fields]

# Warehouse table: the scored columns with the baseline mean in cents and the weekly count as int.
WAREHOUSE_SCHEMA = StructType([
    StructField("contract_id", StringType()),
    StructField("agency_name", StringType()),
    StructField("vendor_name", StringType()),
    StructField("award_amount", MONEY),
    StructField("award_date", DateType()),
    StructField("contract_type", StringType()),
    StructField("naics_code", StringType()),
    StructField("anomaly_score", IntegerType()),
    StructField("flag_award_spike", IntegerType()),
    StructField("flag_vendor_concentration", IntegerType()),
    StructField("flag_modification_inflation", IntegerType()),
    StructField("agency_90day_avg", MONEY),
    StructField("vendor_agency_count", IntegerType()),
    StructField("ingestion_timestamp", TimestampType()),
])
# Column length limits of the warehouse table, in characters.
WAREHOUSE_LENGTHS = {
    "contract_id": 50,
    "agency_name": 255,
    "vendor_name": 255,
    "contract_type": 100,
    "naics_code": 20,
}

ENVELOPE_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("sequence_number", StringType()),
    StructField("partition_key", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("data", StringType()),
])
DELIVERY_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("shard_id", StringType()),
    StructField("invoked_at", TimestampType()),
    StructField("records", ArrayType(ENVELOPE_SCHEMA)),
])

SEARCH_PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("page_no", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

ERROR_METRIC_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("ts", TimestampType()),
    StructField("errors", LongType()),
])

CRAWL_SCHEMA = StructType([
    StructField("crawl_id", LongType()),
    StructField("crawled_at", TimestampType()),
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
    StructField("is_partition", BooleanType()),
    StructField("position", IntegerType()),
])
