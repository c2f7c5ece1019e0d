"""Row-level enrichment of a log: derived columns and placeholder flags.

Everything is a projection, so enrichment adds no shuffle; only finding a
placeholder value (the most frequent value of a column) aggregates, and its
one-row result is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions import columns as C
from riskweave.functions.geohash import with_coordinates


def most_frequent_value(events: DataFrame, column: str, out: str = "value") -> DataFrame:
    """One row: the most frequent non-null value of a column, ties to the smallest."""
    counts = events.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.min_by(F.col(column), F.struct((-F.col("__n")).alias("n"), F.col(column).alias("v"))).alias(out)
    )


def placeholder_value(events: DataFrame, column: str):
    """The most frequent non-null value of a column (ties to the smallest), as a
    Python value; None for an all-null column.

    One aggregated row reaches the driver; flags built from the literal keep
    the event plans free of joins.
    """
    row = most_frequent_value(events, column).first()
    return None if row is None else row[0]


def with_flags(events: DataFrame, flags: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Add 0/1 flags: ``{flag_name: (column, value)}``; ``value`` is a literal or a
    one-row DataFrame whose single column holds it. Nulls give 0."""
    out = events
    for name, (col, value) in flags.items():
        if isinstance(value, DataFrame):
            ref = value.select(F.col(value.columns[0]).alias(f"__ref_{name}"))
            out = out.crossJoin(F.broadcast(ref)).withColumn(name, C.equals_flag(col, F.col(f"__ref_{name}")))
            out = out.drop(f"__ref_{name}")
        else:
            out = out.withColumn(name, C.equals_flag(col, value))
    return out


def enrich_events(events: DataFrame, placeholder_mac: DataFrame | str | None = None) -> DataFrame:
    """Add hour, day part, region, coordinates, brand, major version, system
    label and the placeholder-MAC flags to every row of the operation log."""
    out = with_coordinates(events).select(
        "*",
        C.event_hour("time").alias("hour"),
        C.geo_region("geo_code").alias("geo_region"),
        C.device_brand("device2").alias("brand"),
        C.major_version("version").alias("major_version"),
        C.category_text("os").alias("os_text"),
    ).withColumn("day_part", C.day_part("hour"))
    if placeholder_mac is not None:
        out = with_flags(out, {"mac1_flag": ("mac1", placeholder_mac), "mac2_flag": ("mac2", placeholder_mac)})
    return out
