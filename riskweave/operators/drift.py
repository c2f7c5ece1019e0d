"""How far the values of a log's test split have moved away from its train split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.graph import SPLIT, long_identifiers
from riskweave.presets import TEST, TRAIN
from riskweave.session import written


def column_drift(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``null_train``, ``null_test``, ``unseen_share`` and ``distance``.

    The first two are shares of rows without a value. ``unseen_share`` is
    the share of test values that no train row has, and ``distance`` half the
    summed difference of the values' shares: 0 for equal distributions, 1 for
    no common value. A share of no rows is null.
    """
    times = lambda split: F.count(F.when(F.col(SPLIT) == split, 1))
    counts = written(
        long_identifiers(events, columns, keys=(SPLIT,), keep_nulls=True)
        .groupBy("attr", "value").agg(times(TRAIN).alias("train"), times(TEST).alias("test")), "value-statistics")
    known = lambda name: F.sum(F.when(F.col("value").isNotNull(), F.col(name)).otherwise(0))
    totals = counts.groupBy("attr").agg(
        F.sum("train").alias("rows_train"), F.sum("test").alias("rows_test"),
        known("train").alias("all_train"), known("test").alias("all_test"))
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    missing = lambda split: F.try_divide(F.col(f"rows_{split}") - F.col(f"all_{split}"), F.col(f"rows_{split}")).alias(f"null_{split}")
    # One row per column of the log is broadcast.
    moved = (
        counts.where("value is not null").join(F.broadcast(totals), "attr").groupBy("attr").agg(
            F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)).alias("unseen"),
            (F.sum(F.abs(share("train", "all_train") - share("test", "all_test"))) / 2).alias("distance"))
    )
    names = events.sparkSession.createDataFrame([(c,) for c in columns], "attr string")
    return names.join(totals, "attr", "left").join(moved, "attr", "left").select(
        "attr", missing("train"), missing("test"), share("unseen", "all_test").alias("unseen_share"), "distance")
