"""Batch ingestion of the raw logs and the user tables.

A raw log is read with its declared schema, missing-value markers become
null, the event hour is added, a validation report counts nulls and
malformed values per column, and the rows are written as a table
partitioned by split. Rows are never dropped: repeated rows and malformed
values stay, because later counts include them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions import columns as C
from riskweave.functions.geohash import valid_geohash
from riskweave.sources.schemas import SCHEMAS, SPINE_SCHEMA


def normalise_log(raw: DataFrame) -> DataFrame:
    """Markers 'NA', 'null' and 'nan' become null in every text column; ``hour`` is added."""
    out = raw.select(*[
        C.null_markers(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in raw.schema.fields
    ])
    return out.withColumn("hour", C.event_hour("time"))


def validation_report(log: DataFrame) -> DataFrame:
    """One row per column: its null values and, for time and geo_code, its malformed values.

    A single aggregation pass over the log.
    """
    cols = [c for c in log.columns if c != "hour"]
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n__{c}") for c in cols]
    aggs.append(F.count(F.when(F.col("time").isNotNull() & ~C.well_formed_time("time"), 1)).alias("bad__time"))
    aggs.append(F.count(F.when(F.col("geo_code").isNotNull() & ~valid_geohash("geo_code"), 1)).alias("bad__geo_code"))
    aggs.append(F.count(F.lit(1)).alias("rows"))
    one = log.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("nulls"),
                 (F.col(f"bad__{c}") if c in ("time", "geo_code") else F.lit(0).cast("long")).alias("malformed"),
                 F.col("rows").alias("rows"))
        for c in cols
    ])
    return one.select(F.inline(entries))


def ingest_log(spark: SparkSession, source: str, kind: str, table_dir: str, report_dir: str) -> DataFrame:
    """Load a raw log (``kind`` is 'op_log' or 'tx_log') from Parquet, validate it and
    write it to ``table_dir`` partitioned by split; returns the written table."""
    raw = spark.read.schema(SCHEMAS[kind]).parquet(source)
    log = normalise_log(raw)
    validation_report(log).write.parquet(report_dir)
    log.write.partitionBy("split").parquet(table_dir)
    return spark.read.parquet(table_dir).select(*log.columns)


def ingest_spines(spark: SparkSession, labelled: DataFrame, to_score: DataFrame, table_dir: str,
                  report_dir: str) -> DataFrame:
    """One user table from the labelled users and the users to score.

    labelled says the user is in the labelled table; to_score that it is in
    the scoring table (whose tag is a placeholder and dropped); tag is the
    smallest label a repeated user has. The report counts repeated uids per
    table and labels other than 0 and 1.
    """
    lab = labelled.select("uid", F.col("tag").cast("int").alias("tag"))
    req = to_score.select("uid")
    report = (
        lab.groupBy("uid").agg(F.count(F.lit(1)).alias("n"), F.max(~F.col("tag").isin(0, 1)).alias("bad"))
        .agg(F.lit("user_tags").alias("table"), F.count(F.when(F.col("n") > 1, 1)).alias("repeated_uids"),
             F.count(F.when(F.col("bad"), 1)).alias("bad_tags"))
        .unionByName(
            req.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.lit("score_requests").alias("table"), F.count(F.when(F.col("n") > 1, 1)).alias("repeated_uids"),
                 F.lit(0).cast("long").alias("bad_tags"))
        )
    )
    report.write.parquet(report_dir)
    users = (
        lab.select("uid", F.lit(True).alias("labelled"), F.lit(False).alias("to_score"), "tag")
        .unionByName(req.select("uid", F.lit(False).alias("labelled"), F.lit(True).alias("to_score"),
                                F.lit(None).cast("int").alias("tag")))
        .groupBy("uid")
        .agg(F.max("labelled").alias("labelled"), F.max("to_score").alias("to_score"), F.min("tag").alias("tag"))
    )
    users.write.parquet(table_dir)
    return spark.read.parquet(table_dir)


def read_spine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPINE_SCHEMA).parquet(path)
