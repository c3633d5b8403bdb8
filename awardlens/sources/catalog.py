"""Registering landed layers as tables and tracking how their columns change between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from awardlens.session import path_exists

LISTING_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("data_type", StringType()), StructField("is_partition", BooleanType()),
    StructField("position", IntegerType()),
])


def discover_layer(spark: SparkSession, path: str, table: str, fmt: str = "json",
                   sampling_ratio: float = 1.0) -> DataFrame:
    """Infer a layer's columns, types and partition columns from its files and register it as ``table``.

    Inference is a distributed job over the files; partition columns come from
    the ``name=value`` folders. The table is external: dropping it never
    deletes the layer. Returns the column listing (one row per column).
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("samplingRatio", sampling_ratio)
    else:
        reader = reader.option("mergeSchema", "true")
    inferred = reader.load(path)
    partitions = _partition_columns(spark, path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inferred.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    part_clause = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING {fmt} {part_clause} LOCATION '{path}'")
    if partitions:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    rows = [(table, f.name, f.dataType.simpleString(), f.name in partitions, i + 1)
            for i, f in enumerate(spark.table(table).schema.fields)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition column names from the layer's ``name=value`` folders, walking down one branch."""
    jvm = spark.sparkContext._jvm
    current = jvm.org.apache.hadoop.fs.Path(path)
    fs = current.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    while True:
        folders = [st.getPath() for st in fs.listStatus(current)
                   if st.isDirectory() and "=" in st.getPath().getName()
                   and not st.getPath().getName().startswith(("_", "."))]
        if not folders:
            return names
        names.append(folders[0].getName().split("=", 1)[0])
        current = folders[0]


def catalog_changes(crawls: DataFrame) -> DataFrame:
    """Compare each crawl with the crawl before it: added, type-changed and deprecated columns.

    The first crawl is compared with an empty catalog; a table missing from a
    crawl deprecates all its columns. Each crawl's listing is re-keyed to the
    next crawl id and full-outer-joined with that crawl's listing, so every
    comparison runs in one distributed join.
    """
    listing = crawls.dropDuplicates(["crawl_id", "table_name", "column_name"]).select(
        "crawl_id", "table_name", "column_name", "data_type", "is_partition")
    # One row per crawl run: the order of crawls is metadata, far smaller than any listing.
    runs = listing.select("crawl_id").distinct()
    following = runs.select("crawl_id", F.lead("crawl_id").over(Window.orderBy("crawl_id")).alias("next_id"))
    before = (listing.join(following, "crawl_id").where(F.col("next_id").isNotNull())
              .select(F.col("next_id").alias("crawl_id"), "table_name", "column_name",
                      F.col("data_type").alias("old_type"), F.col("is_partition").alias("old_part")))
    now = listing.select("crawl_id", "table_name", "column_name", F.col("data_type").alias("new_type"),
                         F.col("is_partition").alias("new_part"))
    both = now.join(before, ["crawl_id", "table_name", "column_name"], "full_outer")
    change = (F.when(F.col("old_type").isNull() & F.col("old_part").isNull(), "added")
              .when(F.col("new_type").isNull() & F.col("new_part").isNull(), "deprecated")
              .when(~F.col("old_type").eqNullSafe(F.col("new_type"))
                    | ~F.col("old_part").eqNullSafe(F.col("new_part")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("crawl_id", "table_name", "column_name", "change", "old_type", "new_type"))


CATALOG_SCHEMA = ("table_name string, column_name string, data_type string, is_partition boolean, position int, "
                  "deprecated boolean, first_crawl_id long, last_crawl_id long, deprecated_crawl_id long")


def catalog_state(crawls: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The catalog after ``crawls``, which follow those that gave the ``stored`` catalog.

    One row per column ever listed, as in its last crawl. A column missing from
    the newest crawl is deprecated since the crawl after its last one.
    """
    spark = crawls.sparkSession
    if stored is None:
        stored = spark.createDataFrame([], CATALOG_SCHEMA)
    value = F.struct("data_type", "is_partition", "position").alias("value")
    known = stored.select("table_name", "column_name", "first_crawl_id", "last_crawl_id", value, "deprecated_crawl_id")
    listed = crawls.select("table_name", "column_name", F.col("crawl_id").alias("first_crawl_id"),
                           F.col("crawl_id").alias("last_crawl_id"), value, F.lit(None).cast("long").alias("deprecated_crawl_id"))
    last = F.max(F.struct("last_crawl_id", "value", "deprecated_crawl_id")).alias("last")
    columns = known.unionByName(listed).groupBy("table_name", "column_name").agg(F.min("first_crawl_id").alias("first_crawl_id"), last)
    # One row per crawl run.
    runs = crawls.select("crawl_id").union(stored.select("last_crawl_id")).distinct()
    following = runs.select(F.col("crawl_id").alias("last_id"), F.lead("crawl_id").over(Window.orderBy("crawl_id")).alias("next_id"))
    since = F.coalesce("last.deprecated_crawl_id", "next_id")
    return columns.join(following, F.col("last.last_crawl_id") == F.col("last_id")).select(
        "table_name", "column_name", "last.value.*", since.isNotNull().alias("deprecated"), "first_crawl_id",
        "last.last_crawl_id", since.alias("deprecated_crawl_id"))


def apply_crawls(spark: SparkSession, crawls: DataFrame, catalog_dir: str) -> DataFrame:
    """Bring the stored catalog up to date with all crawls newer than it, and return it.

    Each state is one small file under ``as_of=<newest crawl>``, and the newest
    state is the catalog, so a run that stops halfway leaves the last one valid.
    Without new crawls nothing is written.
    """
    stored, newest = None, None
    if path_exists(spark, catalog_dir):
        stored = read_catalog(spark, catalog_dir)
        newest = stored.select(F.max("last_crawl_id")).first()[0]
    if newest is not None:
        crawls = crawls.where(F.col("crawl_id") > newest)
    latest = crawls.select(F.max("crawl_id")).first()[0]
    if latest is not None:
        catalog_state(crawls, stored).coalesce(1).write.mode("overwrite").parquet(f"{catalog_dir}/as_of={latest}")
    elif stored is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return read_catalog(spark, catalog_dir)


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The newest state of the stored catalog."""
    states = spark.read.schema(f"{CATALOG_SCHEMA}, as_of long").parquet(catalog_dir)
    newest = states.select(F.max("as_of")).first()[0]
    return states.where(F.col("as_of") == F.lit(newest)).drop("as_of")


def refresh_catalog(spark: SparkSession, crawls: DataFrame, catalog_dir: str) -> DataFrame:
    """Update the stored catalog, with its deprecated columns marked, and return the changes between crawls."""
    apply_crawls(spark, crawls, catalog_dir)
    return catalog_changes(crawls)


CATALOG_APPLY_SQL = """
WITH seen AS (
  SELECT table_name, column_name, MIN(crawl_id) AS first_crawl_id, MAX(crawl_id) AS last_crawl_id
  FROM crawl_snapshots GROUP BY ALL),
next AS (SELECT s.*, (SELECT MIN(c.crawl_id) FROM crawl_snapshots c WHERE c.crawl_id > s.last_crawl_id) AS deprecated_crawl_id FROM seen s)
SELECT DISTINCT n.table_name, n.column_name, c.data_type, c.is_partition, c.position, n.deprecated_crawl_id IS NOT NULL AS deprecated,
       n.first_crawl_id, n.last_crawl_id, n.deprecated_crawl_id
FROM next n JOIN crawl_snapshots c
  ON c.table_name = n.table_name AND c.column_name = n.column_name AND c.crawl_id = n.last_crawl_id
"""

# Expected-result SQL (DuckDB, over ``crawl_snapshots``) for catalog_changes.
CATALOG_REFRESH_SQL = """
WITH listing AS (
  SELECT DISTINCT ON (crawl_id, table_name, column_name) crawl_id, table_name, column_name, data_type, is_partition
  FROM crawl_snapshots),
runs AS (SELECT crawl_id, lead(crawl_id) OVER (ORDER BY crawl_id) AS next_id
         FROM (SELECT DISTINCT crawl_id FROM listing)),
before AS (
  SELECT r.next_id AS crawl_id, l.table_name, l.column_name, l.data_type AS old_type, l.is_partition AS old_part
  FROM listing l JOIN runs r USING (crawl_id) WHERE r.next_id IS NOT NULL),
now AS (SELECT crawl_id, table_name, column_name, data_type AS new_type, is_partition AS new_part FROM listing),
both_ AS (
  SELECT COALESCE(n.crawl_id, b.crawl_id) AS crawl_id, COALESCE(n.table_name, b.table_name) AS table_name,
         COALESCE(n.column_name, b.column_name) AS column_name, b.old_type, b.old_part, n.new_type, n.new_part
  FROM now n FULL OUTER JOIN before b
    ON n.crawl_id = b.crawl_id AND n.table_name = b.table_name AND n.column_name = b.column_name)
SELECT crawl_id, table_name, column_name,
       CASE WHEN old_type IS NULL AND old_part IS NULL THEN 'added'
            WHEN new_type IS NULL AND new_part IS NULL THEN 'deprecated'
            ELSE 'changed' END AS change,
       old_type, new_type
FROM both_
WHERE (old_type IS NULL AND old_part IS NULL) OR (new_type IS NULL AND new_part IS NULL)
   OR old_type IS DISTINCT FROM new_type OR old_part IS DISTINCT FROM new_part
"""
