"""Reading the project's tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder, with its declared schema when it has one.

    Parquet binds columns by name, so the declared schema also prunes
    columns a job does not select before the scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def op_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "op_log")


def tx_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_log")


def user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_tags")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")
