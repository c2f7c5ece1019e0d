"""Stored logs that grow by exported CSV files, each file added once.

Every run writes the rows of the files that no earlier run has added, and
last the list of these files, which completes the run. What an interrupted
run has written is never read, so the next run adds its files again. If two
runs at the same time add one file, only the rows of the first by name count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskweave.plans.store import complete_runs
from riskweave.session import written
from riskweave.sources.csv import export_rows
from riskweave.sources.schemas import SCHEMAS

LOGS = ("op_log", "tx_log")


def _read(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Rows that complete runs have written to ``table``, with their ``run``."""
    runs = [path.rsplit("/", 1)[1] for path in complete_runs(spark, f"{root}/files", "_SUCCESS")]
    schema = StructType([*schema.fields]).add("run", StringType())
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/{run}" for run in runs])


def added_files(spark: SparkSession, root: str) -> DataFrame:
    """Each ``file`` that has been added, and the ``run`` whose rows count."""
    return _read(spark, root, "files", StructType().add("file", StringType())).groupBy("file").agg(F.min("run").alias("run"))


def added_rows(spark: SparkSession, root: str, log: str) -> DataFrame:
    """All rows that files have added to ``log``, with its declared columns."""
    rows = _read(spark, root, log, StructType([*SCHEMAS[log].fields]).add("file", StringType()))
    return rows.join(added_files(spark, root), ["file", "run"], "left_semi").select(SCHEMAS[log].names)


def add_files(exports: DataFrame, root: str) -> None:
    """Add the rows of all files in ``exports`` (file_id, log, content) that have not been added.

    A file is known by its number, log and text, so one that is delivered
    again is left out, and one whose text has changed is a new file.
    """
    spark = exports.sparkSession
    files = exports.filter(F.col("log").isin(*LOGS)).select(
        F.sha2(F.to_json(F.struct("file_id", "log", "content")), 256).alias("file"), "log", "content")
    new = written(files.join(added_files(spark, root), "file", "left_anti").dropDuplicates(["file"]), "new-files")
    if new.isEmpty():
        return
    run = f"run=r{uuid.uuid4().hex}"
    for log in LOGS:
        export_rows(new.filter(F.col("log") == log), SCHEMAS[log], "file").write.parquet(f"{root}/{log}/{run}")
    new.select("file").write.parquet(f"{root}/files/{run}")
