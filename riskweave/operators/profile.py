"""Per-user behaviour profiles of one log.

All of these are grouped aggregations keyed by user (and sometimes a
category), which Spark combines map-side before the shuffle: an account
holding a tenth of the log still sends one partial row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.geohash import with_coordinates
from riskweave.operators.graph import long_identifiers, popularity_long
from riskweave.operators.partitioning import spread

UID, SPLIT = "uid", "split"


def user_event_count(events: DataFrame, out: str = "n_ops") -> DataFrame:
    """Rows per user over both splits; repeated rows count."""
    return events.groupBy(UID).agg(F.count(F.lit(1)).alias(out))


def user_nonnull_counts(events: DataFrame, columns: Sequence[str], prefix: str = "n_") -> DataFrame:
    """Per split and user, rows with a value in each column."""
    return events.groupBy(SPLIT, UID).agg(*[F.count(c).alias(f"{prefix}{c}") for c in columns])


def user_distinct_counts(events: DataFrame, columns: Sequence[str], prefix: str = "nd_") -> DataFrame:
    """Per split and user, exact distinct non-null values of each column.

    Many distinct aggregates in one ``agg`` become one expand-and-aggregate
    plan, which multiplies rows by the column count, so the projected rows
    are spread over all task slots first; repeated rows change nothing.
    """
    projected = spread(events.select(SPLIT, UID, *columns))
    return projected.groupBy(SPLIT, UID).agg(*[F.countDistinct(c).alias(f"{prefix}{c}") for c in columns])


def value_frequencies(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and non-null value, over both splits."""
    return long_identifiers(events, columns, keys=()).groupBy("attr", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def category_counts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long user-by-category counts: (uid, attr, value, n) for non-null categories."""
    return long_identifiers(events, columns, keys=(UID,)).groupBy(UID, "attr", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def category_count_stats(counts: DataFrame) -> DataFrame:
    """Statistics of each user's per-category counts, over the categories they have.

    ``counts`` is the output of ``category_counts``; so min_n is at least 1.
    """
    n = F.col("n").cast("double")
    return counts.groupBy(UID, "attr").agg(
        F.avg(n).alias("mean_n"),
        F.stddev_samp(n).alias("std_n"),
        F.max(n).alias("max_n"),
        F.min(n).alias("min_n"),
        F.median(n).alias("median_n"),
        (F.max(n) - F.min(n)).alias("range_n"),
    )


def hourly_activity(events: DataFrame, hour: str = "hour", prefix: str = "ops_h") -> DataFrame:
    """One row per user with its rows in each of the 24 hours (0 when none).

    Conditional counts in one aggregation: 24 known columns, no pivot
    discovery pass.
    """
    return events.groupBy(UID).agg(*[
        F.count(F.when(F.col(hour) == h, F.lit(1))).alias(f"{prefix}{h:02d}") for h in range(24)
    ])


def _coords(events: DataFrame) -> DataFrame:
    if "latitude" in events.columns and "longitude" in events.columns:
        return events
    return with_coordinates(events)


def geo_spread(events: DataFrame, prefix: str = "") -> DataFrame:
    """Per user: max, min, sample std and range of latitude and of longitude."""
    ev = _coords(events)
    aggs = []
    for c, short in (("latitude", "lat"), ("longitude", "lon")):
        aggs += [
            F.max(c).alias(f"{prefix}{short}_max"),
            F.min(c).alias(f"{prefix}{short}_min"),
            F.stddev_samp(c).alias(f"{prefix}{short}_std"),
            (F.max(c) - F.min(c)).alias(f"{prefix}{short}_range"),
        ]
    return ev.groupBy(UID).agg(*aggs)


def geo_daily_movement(events: DataFrame, stats: Sequence[str] = ("max", "std", "mean"),
                       prefix: str = "") -> DataFrame:
    """Per user, statistics over days of the daily latitude and longitude range.

    Days without a coordinate are skipped; users without any get nulls.
    """
    ev = _coords(events)
    daily = (
        ev.where(F.col("day").isNotNull())
        .groupBy(UID, "day")
        .agg((F.max("latitude") - F.min("latitude")).alias("lat_r"),
             (F.max("longitude") - F.min("longitude")).alias("lon_r"))
    )
    fns = {"max": F.max, "std": F.stddev_samp, "mean": F.avg}
    aggs = []
    for short in ("lat", "lon"):
        for s in stats:
            aggs.append(fns[s](f"{short}_r").alias(f"{prefix}{short}_day_range_{s}"))
    per_user = daily.groupBy(UID).agg(*aggs)
    users = events.select(UID).distinct()
    return users.join(per_user, UID, "left")


def _most_frequent() -> Column:
    """The popularity with the most events, ties to the smallest."""
    return F.min_by("pop", F.struct((-F.col("w")).alias("nw"), F.col("pop").alias("p")))


def popularity_stats(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per user and column, over the user's events with a value: max, mean,
    sample std and exact median of the value's popularity.

    Events arrive pre-combined as (value, weight); the moments are computed
    from exact integer sums and the median with a frequency-weighted
    percentile, so no event-level rows are rebuilt.
    """
    return _for_all_users(events, columns, popularity_profile(events, columns).drop("pop_mode"))


def popularity_profile(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``popularity_stats`` and the most frequent popularity, ``pop_mode``, for users and columns with a value."""
    return popularity_moments(popularity_long(events, columns).groupBy(UID, "attr", "pop").agg(F.sum("w").alias("w")))


def popularity_moments(per_pop: DataFrame) -> DataFrame:
    """The statistics of ``popularity_profile`` from each user's events (``w``) per column and popularity."""
    n = F.sum("w")
    s1 = F.sum(F.col("w") * F.col("pop"))
    s2 = F.sum((F.col("w") * F.col("pop")).cast("decimal(38,0)") * F.col("pop").cast("decimal(38,0)"))
    agg = per_pop.groupBy(UID, "attr").agg(
        F.max("pop").cast("double").alias("pop_max"),
        (s1 / n).cast("double").alias("pop_mean"),
        n.alias("__n"),
        s1.cast("decimal(38,0)").alias("__s1"),
        s2.alias("__s2"),
        F.expr("percentile(pop, 0.5, w)").cast("double").alias("pop_median"),
        _most_frequent().alias("pop_mode"),
    )
    num = (F.col("__n").cast("decimal(38,0)") * F.col("__s2") - F.col("__s1") * F.col("__s1")).cast("double")
    den = (F.col("__n") * (F.col("__n") - 1)).cast("double")
    std = F.when(F.col("__n") > 1, F.sqrt(F.greatest(num, F.lit(0.0)) / den))
    return agg.select(UID, "attr", "pop_max", "pop_mean", std.alias("pop_std"), "pop_median", "pop_mode")


def _for_all_users(events: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """``stats`` with a row for every user and column, null where there is none."""
    grid = events.select(UID).distinct().select(UID, F.explode(F.array(*[F.lit(c) for c in columns])).alias("attr"))
    return grid.join(stats, [UID, "attr"], "left")


def popularity_summary(marked: DataFrame, columns: Sequence[str], prefix: str = "pop_") -> DataFrame:
    """Per user and column: mode and statistics of popularity, from events that ``attach_popularity`` has marked."""
    parts = ", ".join(f"'{c}', `{prefix}{c}`" for c in columns)
    per_pop = (
        marked.select(UID, F.expr(f"stack({len(columns)}, {parts}) AS (attr, pop)")).where("pop is not null")
        .groupBy(UID, "attr", "pop").agg(F.count(F.lit(1)).alias("w"))
    )
    return _for_all_users(marked, columns, popularity_moments(per_pop)).select(
        UID, "attr", "pop_mode", F.col("pop_max").cast("long").alias("pop_max"), "pop_mean", "pop_std", "pop_median")


def popularity_mode(events: DataFrame, columns: Sequence[str], prefix: str = "mode_") -> DataFrame:
    """Per user and column: the most frequent popularity over the user's events
    (ties to the smallest), 0 when all values are null; one wide row per user."""
    pl = popularity_long(events, columns)
    per_pop = pl.groupBy(UID, "attr", "pop").agg(F.sum("w").alias("w"))
    best = per_pop.groupBy(UID, "attr").agg(_most_frequent().alias("mode"))
    wide = best.groupBy(UID).agg(*[
        F.max(F.when(F.col("attr") == c, F.col("mode"))).alias(f"{prefix}{c}") for c in columns
    ])
    users = events.select(UID).distinct()
    return users.join(wide, UID, "left").select(
        UID, *[F.coalesce(F.col(f"{prefix}{c}"), F.lit(0)).cast("long").alias(f"{prefix}{c}") for c in columns]
    )


def approx_popularity_median(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per user and column, a median of popularity that is one of its values.

    The lower median (the value at rank ceil(n / 2) of the user's sorted
    event popularities) is read from running weights over the user's distinct
    popularity values, which the map-side combine has already reduced to a
    few rows per user, so even the busiest account is a short window.
    """
    pl = popularity_long(events, columns)
    per_pop = pl.groupBy(UID, "attr", "pop").agg(F.sum("w").alias("w"))
    w_all = Window.partitionBy(UID, "attr")
    w_run = w_all.orderBy("pop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_pop.select(
        UID, "attr", "pop",
        F.sum("w").over(w_run).alias("cum_w"),
        F.sum("w").over(w_all).alias("n"),
    )
    est = (
        cum.where(F.col("cum_w") * 2 >= F.col("n"))
        .groupBy(UID, "attr")
        .agg(F.min("pop").cast("double").alias("pop_median_est"))
    )
    return _for_all_users(events, columns, est)


def activity_balance(spine: DataFrame, op_counts: DataFrame, tx_counts: DataFrame) -> DataFrame:
    """ops - txs and (ops + 0.1) / (txs + 0.1) per spine user; 0 and 0 when
    the user is missing from either log."""
    j = spine.select(UID).distinct().join(op_counts, UID, "left").join(tx_counts, UID, "left")
    ops, txs = F.col("n_ops").cast("double"), F.col("n_txs").cast("double")
    both = F.col("n_ops").isNotNull() & F.col("n_txs").isNotNull()
    return j.select(
        UID,
        F.when(both, ops - txs).otherwise(F.lit(0.0)).alias("ops_minus_txs"),
        F.when(both, (ops + F.lit(0.1)) / (txs + F.lit(0.1))).otherwise(F.lit(0.0)).alias("ops_to_txs"),
    )
