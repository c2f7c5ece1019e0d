"""Laws the jobs must obey, checked on small made-up rows and on the smallest data folder."""

from collections import Counter

from pyspark.sql import functions as F

from riskweave import presets as P
from riskweave.operators import encode, graph
from riskweave.sources import tables as T


def _scored(spark):
    # Made-up scores with ties: 300 users, every seventh positive.
    rows = [(i, (i * 7919 % 101) / 101.0 + 0.001, 1 if i % 7 == 0 else 0) for i in range(300)]
    return spark.createDataFrame(rows, "uid bigint, score double, tag int")


def test_topk_buckets_sum_to_rows(spark, small_dir):
    op = T.op_log(spark, small_dir)
    enc = encode.topk_encode(op, encode.topk_values(op, {"device2": 35}), ["device2"])
    sums = {r.uid: r.n for r in enc.groupBy("uid").agg(F.sum("n").alias("n")).collect()}
    rows = {r.uid: r["count"] for r in op.groupBy("uid").count().collect()}
    assert sums == rows


def test_test_rows_never_change_train_popularity(spark, small_dir):
    op = T.op_log(spark, small_dir)
    cols = P.OP_POPULARITY_ROW
    full = graph.attach_popularity(op, cols).where(F.col("split") == P.TRAIN)
    alone = graph.attach_popularity(op.where(F.col("split") == P.TRAIN), cols)
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, alone.collect()))


def test_pair_users_are_symmetric(spark, small_dir):
    op = T.op_log(spark, small_dir)
    pu = graph.pair_users(op, P.OP_PAIRS)
    fwd = pu.select("split", "center", "neighbor", "value_a", "value_b", "n_users")
    back = pu.select("split", F.col("neighbor").alias("center"), F.col("center").alias("neighbor"),
                     F.col("value_b").alias("value_a"), F.col("value_a").alias("value_b"), "n_users")
    listed = set(P.OP_PAIRS)
    both = [p for p in listed if (p[1], p[0]) in listed]
    keep = F.array(*[F.lit(f"{a}|{b}") for a, b in both])
    key = F.concat_ws("|", "center", "neighbor")
    assert sorted(fwd.where(F.array_contains(keep, key)).collect()) == sorted(back.where(F.array_contains(keep, key)).collect())
