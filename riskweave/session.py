"""Spark session and shared working folders.

Jobs that write tables, score files, models or streaming checkpoints put
them under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage. Only a local session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "riskweave", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time, the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (seen user-value links) lives in RocksDB on local disk with changelog
        # checkpoints, not on the JVM heap, so it can grow with the logs.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if master and master.startswith("local"):
        # One JVM holds the driver and every task; the default 1 GiB heap is too small for model fits.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Read from the session. A local session without it gets a new temporary
    folder, which is then set as the session's checkpoint folder; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running the jobs")
    root = tempfile.mkdtemp(prefix="riskweave-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/riskweave/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder and read back, which cuts its lineage.

    It also lets adaptive execution split the hot keys of a later join with
    ``df``; right after an aggregation on the same keys it cannot.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
