"""Keeping row-multiplying stages parallel.

Unpivoting identifiers or pairing columns multiplies every event by tens of
rows before the first shuffle. If the scan yields fewer partitions than
the cluster has task slots (a log written as one large row group, say),
that whole stage runs on a few cores. ``spread`` round-robins the projected
rows first in that case; input already split at least as finely as the
session's default parallelism passes through untouched.

``together`` deals rows by a key instead, in partitions whose size does not
grow with the input. What is then grouped by that key and further columns
stays where it is, however many rows each input row becomes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` (default: the default parallelism) partitions."""
    if df.isStreaming:
        return df
    n = int(min_partitions or df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def partitions_of(rows: int, spark: SparkSession, size: int) -> int:
    """How many partitions of about ``size`` rows hold ``rows``, at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // size))


def together(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """``df`` dealt over ``partitions`` by ``keys``."""
    return df.repartition(partitions, *keys)
