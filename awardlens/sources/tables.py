"""Input tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to read table ``name`` as a stream.

    A table stored as a folder of files is streamed from that folder; a single
    file from the folder around it, by its name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"
