"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every award job relies on: UTC wall clock (landing dates and
# timestamps are UTC), ANSI semantics with ``try_*`` functions on untrusted
# text, and adaptive execution so joins against small aggregates become
# broadcasts only after their real size is measured, and skewed keys are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "awardlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return apply_job_conf(builder.getOrCreate())


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings of ``JOB_CONF`` to an existing session.

    Listing a layer with thousands of partition folders runs as a Spark job;
    its task count follows the cluster's parallelism rather than one task per
    folder.
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    listing_tasks = max(16, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing_tasks))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster it must be set (executors and the driver all see it). Only a
    local session without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="awardlens-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by ``cols`` for a partitioned write, across the session's shuffle partitions.

    ``rebalance`` lets adaptive execution split a key holding a large share of
    the rows into several tasks (and files); giving the partition count keeps
    small writes spread over all tasks instead of coalesced into one.
    """
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    parts = int(setting) if setting and setting.isdigit() else spark.sparkContext.defaultParallelism
    return df.hint("rebalance", parts, *cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
