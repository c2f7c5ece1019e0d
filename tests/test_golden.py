"""Hand-worked cases on small invented rows."""

import pytest
from pyspark.sql import functions as F

from riskweave.functions import columns as C
from riskweave.functions.geohash import geohash_centre
from riskweave.operators import encode, graph, profile

OP_SCHEMA = "split string, uid bigint, dev string, ip string"


def _events(spark):
    # Made-up events: (uid, device, address); user 3 has only null devices.
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "y"), (2, "a", "x"), (2, "a", "y"), (2, "a", "z"),
            (2, None, "y"), (3, None, "z")]
    return spark.createDataFrame([("train", u, d, i) for u, d, i in rows], OP_SCHEMA)


def test_identifier_degree(spark):
    deg = {(r.attr, r.value): (r.n_events, r.n_users)
           for r in graph.identifier_degree(_events(spark), ["dev"]).collect()}
    assert deg == {("dev", "a"): (5, 2), ("dev", "b"): (1, 1)}


def test_user_degree_rollup(spark):
    got = {r.uid: (r.events_sum, r.users_sum, r.users_max, r.users_mean)
           for r in graph.user_degree_rollup(_events(spark), ["dev"]).collect()}
    assert got == {1: (6, 3, 2, 1.5), 2: (5, 2, 2, 2.0), 3: (0, 0, -1, -1.0)}


def test_fanout_and_pairs(spark):
    ev = _events(spark)
    pairs = [("dev", "ip"), ("ip", "dev")]
    fan = {(r.center, r.value): r.fanout for r in graph.fanout(ev, pairs).collect()}
    assert fan[("dev", "a")] == 3 and fan[("dev", "b")] == 1 and fan[("ip", "z")] == 1
    roll = {(r.uid, r.center): (r.fan_sum, r.fan_max, r.fan_mean)
            for r in graph.user_fanout_rollup(ev, pairs).collect()}
    assert roll[(1, "dev")] == (4, 3, 2.0)
    assert roll[(2, "dev")] == (3, 3, 3.0)
    assert roll[(3, "dev")] == (0, -1, -1.0)
    pr = {(r.uid, r.center): r.pair_users_sum for r in graph.user_pair_rollup(ev, pairs).collect()}
    assert pr[(1, "dev")] == 3 and pr[(2, "dev")] == 4 and pr[(3, "dev")] == 0
    assert pr[(1, "ip")] == 3
    pu = graph.pair_users(ev, pairs).collect()
    fwd = {(r.value_a, r.value_b): r.n_users for r in pu if r.center == "dev"}
    back = {(r.value_b, r.value_a): r.n_users for r in pu if r.center == "ip"}
    assert fwd == back


def test_repeated_rows_change_no_distinct_count(spark):
    ev = _events(spark)
    a = sorted(graph.distinct_edges(ev, ["dev", "ip"]).collect())
    b = sorted(graph.distinct_edges(ev.unionByName(ev), ["dev", "ip"]).collect())
    assert a == b


def test_test_rows_never_change_train_degrees(spark):
    ev = _events(spark)
    extra = spark.createDataFrame([("test", 9, "a", "x")], OP_SCHEMA)
    a = graph.identifier_degree(ev, ["dev"]).where("split = 'train'").collect()
    b = graph.identifier_degree(ev.unionByName(extra), ["dev"]).where("split = 'train'").collect()
    assert sorted(a) == sorted(b)


def test_popularity_stats_and_mode(spark):
    ev = _events(spark)
    st = {r.uid: (r.pop_mean, r.pop_std, r.pop_median)
          for r in profile.popularity_stats(ev, ["dev"]).collect()}
    assert st[1][0] == pytest.approx(5 / 3) and st[1][1] == pytest.approx(0.577350, abs=1e-6)
    assert st[1][2] == 2.0
    assert st[2] == (2.0, 0.0, 2.0)
    assert st[3] == (None, None, None)


def test_mode_ties_go_to_smallest(spark):
    # Popularity values 3, 3, 1, 1, 2 and three nulls give mode 1.
    rows = [("train", 1, v, None) for v in ["p", "p", "q", "q", "r", None, None, None]]
    others = [("train", u, "p", None) for u in (2, 3)] + [("train", 4, "r", None)]
    ev = spark.createDataFrame(rows + others, OP_SCHEMA)
    got = {r.uid: r.mode_dev for r in profile.popularity_mode(ev, ["dev"]).collect()}
    assert got[1] == 1


def test_event_hour_and_day_part(spark):
    df = spark.createDataFrame([(t,) for t in ["07:15:00", "23:01:59", "7:05:00", "24:13:09", "", "::", None]],
                               "time string")
    hours = [r.h for r in df.select(C.event_hour("time").alias("h")).collect()]
    assert hours == [7, 23, None, None, None, None, None]
    hs = spark.createDataFrame([(h,) for h in [6, 7, 11, 12, 13, 14, 17, 18, 22, 23, None]], "hour int")
    parts = [r.p for r in hs.select(C.day_part("hour").alias("p")).collect()]
    assert parts == [0, 1, 1, 3, 3, 4, 4, 5, 5, 0, None]


def test_geohash_centres(spark):
    codes = ["ezs42", "wx4g", "s", "0000", None, "", "WX4G", " wx4g", "olio"]
    df = spark.createDataFrame([(c,) for c in codes], "geo_code string")
    got = [(r.g.latitude, r.g.longitude) if r.g else None for r in df.select(geohash_centre("geo_code").alias("g")).collect()]
    assert got[0] == (42.60498046875, -5.60302734375)
    assert got[1] == (39.990234375, 116.54296875)
    assert got[2] == (22.5, 22.5)
    assert got[3] == (-89.912109375, -179.82421875)
    assert got[4:] == [None] * 5


def test_text_derivations(spark):
    df = spark.createDataFrame([("KELVO X21 Pro", "7.0.5", 101), (" kelvo", " 7", None), (None, None, 103)],
                               "device2 string, version string, os int")
    got = df.select(C.device_brand("device2").alias("b"), C.major_version("version").alias("v"),
                    C.category_text("os").alias("o")).collect()
    assert [tuple(r) for r in got] == [("KELVO", "7", "101"), ("", " 7", "nan"), (None, "-1", "103")]


def test_topk_encoding(spark):
    rows = [(1, v) for v in ["a", "a", "a", "b", None]] + [(2, "b"), (2, "c")]
    ev = spark.createDataFrame(rows, "uid bigint, d string")
    vocab = encode.topk_values(ev, {"d": 2})
    assert sorted((r.value, r.rank) for r in vocab.collect()) == [("a", 1), ("b", 2)]
    enc = encode.topk_encode(ev, vocab, ["d"])
    stats = {r.uid: tuple(r)[2:] for r in encode.topk_stats(enc).collect()}
    assert stats[1] == pytest.approx((5 / 3, 3.0, 1.0, 2.0, 0.2))
    assert stats[2] == pytest.approx((1.0, 1.0, 1.0, 0.0, 0.5))
    totals = enc.groupBy("uid").agg(F.sum("n").alias("n")).collect()
    assert {r.uid: r.n for r in totals} == {1: 5, 2: 2}


def test_shared_vocabulary_and_fallback(spark):
    ev = spark.createDataFrame(
        [("train", 1, v) for v in "aab"] + [("test", 2, v) for v in "zzzbba"], "split string, uid bigint, d string")
    assert [r.value for r in encode.shared_topk_values(ev, {"d": 1}).collect()] == ["b"]
    ev2 = spark.createDataFrame(
        [("train", 1, v) for v in "aaabc"] + [("test", 2, v) for v in "xxy"], "split string, uid bigint, d string")
    got = encode.shared_topk_values(ev2, {"d": 1}).collect()
    assert [(r.value, r.n_test) for r in got] == [("a", 0)]
    frac = encode.top_fraction_values(ev2, "d").collect()
    assert [r.value for r in frac] == ["a"]


def test_activity_balance(spark):
    spine = spark.createDataFrame([(1,), (2,)], "uid bigint")
    ops = spark.createDataFrame([(1, 3), (2, 5)], "uid bigint, n_ops bigint")
    txs = spark.createDataFrame([(1, 1)], "uid bigint, n_txs bigint")
    got = {r.uid: (r.ops_minus_txs, r.ops_to_txs) for r in profile.activity_balance(spine, ops, txs).collect()}
    assert got[1][0] == 2.0 and got[1][1] == pytest.approx(2.818182, abs=1e-6)
    assert got[2] == (0.0, 0.0)
