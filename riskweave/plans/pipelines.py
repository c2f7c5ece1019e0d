"""Jobs that write tables and files: ingestion, streaming, score files, blend.

Outputs go to a new folder per run under the session's checkpoint folder
(``riskweave.session.job_dir``); each job returns the table it wrote, read
back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from riskweave import presets as P
from riskweave.operators import blend
from riskweave.plans import growing_logs, store
from riskweave.session import job_dir
from riskweave.sources import csv, ingest, tables as T
from riskweave.sources.schemas import OP_LOG_SCHEMA, TX_LOG_SCHEMA
from riskweave.streaming import ingest as stream


def ingest_op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "ingest_op_log")
    return ingest.ingest_log(spark, T.table_path(data_dir, "op_log"), "op_log", f"{out}/table", f"{out}/report")


def ingest_tx_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "ingest_tx_log")
    return ingest.ingest_log(spark, T.table_path(data_dir, "tx_log"), "tx_log", f"{out}/table", f"{out}/report")


def ingest_spines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "ingest_spines")
    return ingest.ingest_spines(spark, T.user_tags(spark, data_dir), T.score_requests(spark, data_dir),
                                f"{out}/table", f"{out}/report")


def _stream_ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    out = job_dir(spark, f"stream_ingest_{kind}")
    source = T.table_path(data_dir, kind)
    # Two runs on one checkpoint: the second is a restart that must add nothing.
    for _ in range(2):
        q = stream.stream_ingest_log(spark, source, kind, f"{out}/table", f"{out}/checkpoint")
        q.awaitTermination()
    return stream.read_ingested(spark, f"{out}/table", kind)


def stream_ingest_op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_ingest(spark, data_dir, "op_log")


def stream_ingest_tx_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_ingest(spark, data_dir, "tx_log")


def streaming_identifier_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_identifier_degree")
    for _ in range(2):
        for q in stream.stream_identifier_degree(spark, T.table_path(data_dir, "op_log"), P.OP_IDENTIFIERS,
                                                 f"{out}/state", f"{out}/checkpoint"):
            q.awaitTermination()
    stream.identifier_degree_table(spark, f"{out}/state").write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def _export_files(spark: SparkSession, data_dir: str) -> tuple[str, list[tuple[str, str, str]]]:
    """The exports as CSV files: their folder, and log, folder and header of each column order in use."""
    exports = spark.read.parquet(f"{data_dir}/log_exports.parquet")
    out = f"{job_dir(spark, 'exports')}/files"
    csv.write_export_files(exports, out)
    header = F.substring_index("content", "\n", 1)
    return out, [tuple(r) for r in exports.select("log", F.md5(header), header).distinct().collect()]


def scan_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs' rows from raw CSV exports, by column name and with declared types, whatever order a file has."""
    out, layouts = _export_files(spark, data_dir)
    own = {f.name for f in OP_LOG_SCHEMA.fields}
    schema = StructType([*(f for f in OP_LOG_SCHEMA.fields if f.name != "recv_ts"), *(f for f in OP_LOG_SCHEMA.fields if f.name == "recv_ts"),
                         *(f for f in TX_LOG_SCHEMA.fields if f.name not in own)])
    return csv.scan_exports(spark, out, layouts, schema)


def append_log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly exported files to both stored logs, each file once, and count old and new rows and users a day.

    The extended logs stay under the checkpoint folder for as long as the
    stored logs are the same, so a later run only adds what is new.
    """
    paths = [T.table_path(data_dir, log) for log in growing_logs.LOGS]
    key = hashlib.sha1(store.file_versions(spark, paths)).hexdigest()[:16]
    root = store.store_path(spark, "growing_logs", key)
    growing_logs.add_files(spark.read.parquet(T.table_path(data_dir, "log_exports")), root)
    counts = []
    for log in growing_logs.LOGS:
        old = store.stored_table(spark, f"old_{log}", key, lambda log=log: T.read_table(spark, data_dir, log))
        rows = old.withColumn("new", F.lit(0)).unionByName(growing_logs.added_rows(spark, root, log).withColumn("new", F.lit(1)))
        counts.append(rows.groupBy(F.lit(log).alias("log"), "split", "day").agg(
            F.sum(1 - F.col("new")).alias("old_rows"), F.sum("new").alias("new_rows"), F.countDistinct("uid").alias("n_users")))
    return counts[0].unionByName(counts[1])


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each column of the CSV exports, found from all values; each log is written as a table with these types."""
    files, layouts = _export_files(spark, data_dir)
    out = job_dir(spark, "inferred_types")
    csv.infer_types(spark, files, layouts).write.parquet(f"{out}/types")
    types = spark.read.parquet(f"{out}/types").select("log", "attr", "type", "n_values")
    columns = types.orderBy("log", "attr").collect()  # one row per column
    for log in sorted({r.log for r in columns}):
        schema = StructType([StructField(r.attr, DataType.fromDDL(r.type)) for r in columns if r.log == log])
        csv.scan_exports(spark, files, [x for x in layouts if x[0] == log], schema).drop("log").write.parquet(f"{out}/{log}")
    return types


def scan_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "score_files")
    csv.write_model_score_files(T.model_scores(spark, data_dir), out)
    return csv.scan_score_files(spark, out)


def blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the behaviour and graph score files of the users to score.

    Users lacking either score are left out and counted in a report; the
    blended scores are written as a headed uid,tag file.
    """
    out = job_dir(spark, "blend")
    csv.write_model_score_files(T.model_scores(spark, data_dir), f"{out}/scores")
    scores = csv.scan_score_files(spark, f"{out}/scores").withColumnRenamed("tag", "score")
    wanted = scores.join(T.score_requests(spark, data_dir).select("uid"), "uid", "left_semi")
    paired = blend.join_model_scores(wanted)
    blend.single_model_report(paired).write.json(f"{out}/missing_report")
    blended = blend.geometric_blend(blend.align_score_means(paired), out="tag")
    csv.write_scores(blended, f"{out}/blend")
    return csv.read_scores(spark, f"{out}/blend")
