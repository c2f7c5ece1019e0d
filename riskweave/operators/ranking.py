"""Ranking without a single-partition window.

A bare ``Window.orderBy`` moves every row to one task. ``global_rank``
instead range-partitions the rows on the full sort key (ties broken by the
key column, so even one hot score value is split across tasks), numbers
rows inside each range, and adds the counts of all earlier ranges. The ranged
rows are checkpointed first: each plan that ranges them anew samples its own
boundaries, and ranks would not fit the counts. Those
per-range totals have one row per range and group, a size fixed by the
number of ranges, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir

_B = "__range"


def _n_ranges(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: Sequence[Column], within: Sequence[str] = (),
                running: Sequence[str] = (), rank_col: str = "rank", n_ranges: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1..n within each ``within`` group, in ``order``) and,
    for each column in ``running``, its running sum down that order.

    ``order`` must be a total order (end it with a unique key).
    """
    n = _n_ranges(df, n_ranges)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in within], *order).withColumn(_B, F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(*within, _B).orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local_rank", F.row_number().over(w))
    for c in running:
        local = local.withColumn(f"__local_{c}", F.sum(c).over(w_run))
    totals = ranged.groupBy(*within, _B).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s_{c}") for c in running]
    )
    before = Window.partitionBy(*within).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *within, _B,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__s_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in running],
    )
    out = local.join(F.broadcast(offsets), [*within, _B])
    out = out.withColumn(rank_col, (F.col("__local_rank") + F.col("__off_n")).cast("long"))
    for c in running:
        out = out.withColumn(f"cum_{c}", (F.col(f"__local_{c}") + F.col(f"__off_{c}")).cast("long"))
    return out.drop(_B, "__local_rank", "__off_n", *[f"__local_{c}" for c in running],
                    *[f"__off_{c}" for c in running])


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    The ``row_number() <= n`` filter lets Spark insert a partial group
    limit before the shuffle, so each task sends at most ``n`` rows per
    group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
