"""Top-K vocabularies and per-user bucket encodings.

A vocabulary holds at most K values per column, so it is a small
``(attr, value, rank)`` table of proven size and reaches the events through
a broadcast join. Rows outside it, nulls included, fall in ``THE_OTHER``.
Frequency ties go to the smaller value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.graph import long_identifiers
from riskweave.operators.ranking import global_rank, top_n_per_group
from riskweave.presets import OTHER_BUCKET

UID, SPLIT = "uid", "split"


def _value_counts(events: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    return long_identifiers(events, columns, keys=keys).groupBy(*keys, "attr", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _order():
    return [F.desc("n"), F.asc("value")]


def _first_ranked(counts: DataFrame, ks: Mapping[str, int]) -> DataFrame:
    """``counts`` (attr, value, n) cut to the K most frequent values of each column, with their ``rank``.

    One window serves all columns; each task passes on at most the largest K rows of a column.
    """
    top = top_n_per_group(counts, ["attr"], _order(), max(map(int, ks.values())))
    limits = ", ".join(f"'{c}', {int(k)}" for c, k in ks.items())
    return top.where(F.col("rank") <= F.expr(f"map({limits})[attr]"))


def topk_values(events: DataFrame, ks: Mapping[str, int]) -> DataFrame:
    """Per column, the K non-null values with the most rows: (attr, value, n, rank)."""
    return _first_ranked(_value_counts(events, list(ks)), ks).select("attr", "value", "n", "rank")


def ranked_values(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every non-null value of each column with its rank by rows: (attr, value, n, rank)."""
    rank = F.row_number().over(Window.partitionBy("attr").orderBy(*_order()))
    return _value_counts(events, list(columns)).select("attr", "value", "n", rank.alias("rank"))


def top_fraction_values(events: DataFrame, column: str, fraction: float = 0.2) -> DataFrame:
    """The floor(fraction x distinct values) most frequent values of a column.

    K comes from the data and can be large, so the values are ranked with
    the range-partitioned ``global_rank`` and cut against the distinct
    count (a one-row broadcast); K = 0 gives no rows.
    """
    counts = _value_counts(events, [column]).select("value", "n")
    n_distinct = counts.agg(F.count(F.lit(1)).alias("__d"))
    ranked = global_rank(counts, _order())
    return (
        ranked.crossJoin(F.broadcast(n_distinct))
        .where(F.col("rank") <= F.floor(F.col("__d") * F.lit(fraction)))
        .select("value", "n", F.col("rank").cast("int").alias("rank"))
    )


def shared_values(events: DataFrame, column: str, left: str = "test", right: str = "train") -> DataFrame:
    """Values of ``column`` in split ``left`` that also occur in ``right``, with their row counts."""
    lv = events.where((F.col(SPLIT) == left) & F.col(column).isNotNull()).groupBy(
        F.col(column).cast("string").alias("value")
    ).agg(F.count(F.lit(1)).alias("n_test"))
    rv = events.where((F.col(SPLIT) == right) & F.col(column).isNotNull()).select(
        F.col(column).cast("string").alias("value")
    )
    return lv.join(rv, "value", "left_semi")


def shared_topk_values(events: DataFrame, ks: Mapping[str, int]) -> DataFrame:
    """Per column: values present in both splits ranked by test rows, cut to K
    after intersecting; when no value is shared, the K most frequent overall.

    Output (attr, value, n_test, rank).
    """
    per_split = _value_counts(events, list(ks), keys=(SPLIT,))
    by_value = per_split.groupBy("attr", "value").agg(
        F.sum(F.when(F.col(SPLIT) == "test", F.col("n")).otherwise(0)).alias("n_test"),
        F.sum(F.when(F.col(SPLIT) == "train", F.col("n")).otherwise(0)).alias("n_train"),
        F.sum("n").alias("n_all"),
    )
    shared = by_value.where((F.col("n_test") > 0) & (F.col("n_train") > 0))
    with_shared = shared.select("attr").distinct()  # at most one row for each column
    alone = by_value.join(F.broadcast(with_shared), "attr", "left_anti")
    ranked = _first_ranked(
        shared.withColumn("n", F.col("n_test")).unionByName(alone.withColumn("n", F.col("n_all"))), ks)
    return ranked.select("attr", "value", "n_test", "rank")


def bucket_long(events: DataFrame, vocabulary: DataFrame, columns: Sequence[str],
                keys: Sequence[str] = (UID,)) -> DataFrame:
    """Every event and column with its bucket: the value when in the vocabulary, else THE_OTHER.

    Output ``keys + (attr, bucket, rank)``; rank is null for THE_OTHER.
    """
    long = long_identifiers(events, columns, keys=keys, keep_nulls=True)
    vocab = vocabulary.select("attr", "value", F.col("rank").alias("__rank"))
    joined = long.join(F.broadcast(vocab), ["attr", "value"], "left")
    return joined.select(
        *keys, "attr",
        F.when(F.col("__rank").isNotNull(), F.col("value")).otherwise(F.lit(OTHER_BUCKET)).alias("bucket"),
        F.col("__rank").alias("rank"),
    )


def topk_encode(events: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per user, column and bucket the user has: rows (``n``) and the bucket's rank."""
    return bucket_long(events, vocabulary, columns).groupBy(UID, "attr", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.first("rank").alias("rank")
    )


def topk_stats(encoded: DataFrame) -> DataFrame:
    """Per user and column: mean, max, min and range of its non-empty bucket
    counts, and the share of its rows in THE_OTHER."""
    n = F.col("n").cast("double")
    return encoded.groupBy(UID, "attr").agg(
        F.avg(n).alias("mean_n"),
        F.max(n).alias("max_n"),
        F.min(n).alias("min_n"),
        (F.max(n) - F.min(n)).alias("range_n"),
        (F.sum(F.when(F.col("bucket") == OTHER_BUCKET, F.col("n")).otherwise(0)).cast("double")
         / F.sum("n").cast("double")).alias("other_ratio"),
    )


def topk_profile(events: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long profile: (uid, attr, bucket, n) with the per (uid, attr) statistics on each row.

    The statistics are windows over a user's at most K + 1 bucket rows.
    """
    from pyspark.sql import Window

    enc = topk_encode(events, vocabulary, columns)
    w = Window.partitionBy(UID, "attr")
    n = F.col("n").cast("double")
    return enc.select(
        UID, "attr", "bucket", "n",
        F.avg(n).over(w).alias("mean_n"),
        F.max(n).over(w).alias("max_n"),
        F.min(n).over(w).alias("min_n"),
        (F.max(n).over(w) - F.min(n).over(w)).alias("range_n"),
        (F.sum(F.when(F.col("bucket") == OTHER_BUCKET, F.col("n")).otherwise(0)).over(w).cast("double")
         / F.sum("n").over(w).cast("double")).alias("other_ratio"),
    )
