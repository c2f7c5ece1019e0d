"""Continuous ingestion of the logs with Structured Streaming.

New log files are picked up as they land. Each micro-batch is normalised
like the batch load and appended to a table partitioned by split through
the file sink, whose commit log and the query checkpoint make a restart
resume exactly where it stopped: no row lost, none written twice. Nothing
is dropped for lateness, since ingestion keeps every row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.graph import long_identifiers
from riskweave.sources.ingest import normalise_log
from riskweave.sources.schemas import SCHEMAS


def stream_source(path: str) -> str:
    """A streaming file-source path: a folder as is, a single file as a one-file glob."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        stem, dot, ext = tail.rpartition(".")
        return os.path.join(head, f"{stem}[.]{ext}" if dot else tail)
    return path


def read_log_stream(spark: SparkSession, source: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[kind])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(source))


def stream_ingest_log(spark: SparkSession, source: str, kind: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingestion query; returns the ``StreamingQuery``.

    With ``available_now`` it processes what has landed and stops; run it
    again with the same checkpoint to continue after a stop.
    """
    stream = normalise_log(read_log_stream(spark, source, kind, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).partitionBy("split")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)


def read_ingested(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    """The ingested table, read through the sink's commit log, in the log's column order."""
    cols = [f.name for f in SCHEMAS[kind].fields] + ["hour"]
    return spark.read.parquet(table_dir).select(*cols)


def _batch_sink(root: str, name: str, batch_id: int) -> str:
    """A new folder for one attempt at one micro-batch's output."""
    return f"{root}/{name}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def _complete_batches(spark: SparkSession, root: str) -> list[str]:
    """One completed attempt folder per micro-batch (the first by name).

    A batch replayed after a failure writes a new attempt with the same
    rows; earlier attempts, finished or not, are left in place and read at
    most once per batch.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        path = attempt.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return sorted(chosen.values())


def stream_identifier_degree(spark: SparkSession, source: str, columns: list[str], state_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Keep running event and distinct-user counts per split, column and value.

    Two queries share the source. One writes, per micro-batch, each value's
    new events; the other deduplicates (value, user) links in Spark's
    fault-tolerant state store and writes, per micro-batch, each value's
    newly seen users. Each attempt at a batch writes its own folder and
    readers take one completed attempt per batch, so a batch replayed after
    a failure is counted once.
    Returns both ``StreamingQuery`` objects.
    """
    long = long_identifiers(read_log_stream(spark, source, "op_log", max_files_per_trigger), columns)

    def write_events(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("split", "attr", "value").agg(F.count(F.lit(1)).alias("n_events"))
         .write.parquet(_batch_sink(state_dir, "events", batch_id)))

    def write_users(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("split", "attr", "value").agg(F.count(F.lit(1)).alias("n_users"))
         .write.parquet(_batch_sink(state_dir, "users", batch_id)))

    def start(df: DataFrame, fn, name: str):
        w = df.writeStream.foreachBatch(fn).option("checkpointLocation", f"{checkpoint_dir}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    q_events = start(long, write_events, "events")
    q_users = start(long.dropDuplicates(["split", "attr", "value", "uid"]), write_users, "users")
    return q_events, q_users


def identifier_degree_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current running counts: per-batch deltas summed per split, column and value."""
    def deltas(name: str, col: str) -> DataFrame:
        paths = _complete_batches(spark, f"{state_dir}/{name}")
        if not paths:
            return spark.createDataFrame([], f"split string, attr string, value string, {col} bigint")
        return spark.read.parquet(*paths).select("split", "attr", "value", col)

    ev = deltas("events", "n_events").groupBy("split", "attr", "value").agg(
        F.sum("n_events").cast("long").alias("n_events"))
    us = deltas("users", "n_users").groupBy("split", "attr", "value").agg(
        F.sum("n_users").cast("long").alias("n_users"))
    return ev.join(us, ["split", "attr", "value"], "full").select(
        "split", "attr", "value",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )
