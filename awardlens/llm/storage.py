"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from awardlens.session import fresh_dir

_made: ContextVar[list[str] | None] = ContextVar("tables made by this run", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    This computes an expensive step once, cuts its lineage and lets Spark plan
    later joins from the table's real size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    made = _made.get()
    if made is not None:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def own_tables() -> Iterator[None]:
    """Keep track of the tables stored within, so that :func:`stored_alone` can remove them."""
    token = _made.set([])
    try:
        yield
    finally:
        _made.reset(token)


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """Store ``df``, then remove the tables that this run has stored before: nothing needs them any more."""
    result, made = stored(df, name), _made.get()
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in made[:-1]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    del made[:-1]
    return result
