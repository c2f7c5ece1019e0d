"""The wide feature tables hold the numbers of the jobs that compute each feature alone."""

import pytest

from riskweave import presets as P
from riskweave.operators import graph, profile
from riskweave.plans import features
from riskweave.sources import tables as T


@pytest.fixture(scope="module")
def logs(spark, small_dir):
    return {"op": T.op_log(spark, small_dir), "tx": T.tx_log(spark, small_dir)}


def test_graph_features(spark, small_dir, logs):
    rows = {(r.split, r.uid): r.asDict() for r in features.graph_feature_table_job(spark, small_dir).collect()}
    assert all(len(r) == 885 for r in rows.values())
    for log, columns, ids, pairs in (("op", P.OP_DISTINCT, P.OP_IDENTIFIERS, P.OP_PAIRS), ("tx", P.TX_DISTINCT, P.TX_IDENTIFIERS, P.TX_ALL_PAIRS)):
        seen = set()
        for found, prefix, names in (
            (profile.user_distinct_counts(logs[log], columns), "", [f"nd_{c}" for c in columns]),
            (profile.user_nonnull_counts(logs[log], ids), "", [f"n_{c}" for c in ids]),
            (graph.user_degree_rollup(logs[log], ids), "{attr}_", ["events_sum", "users_sum", "users_max", "users_mean"]),
            (graph.user_pair_profile(logs[log], pairs), "{center}_{neighbor}_", ["fan_sum", "fan_max", "fan_mean", "pair_users_sum"]),
        ):
            for r in map(lambda r: r.asDict(), found.collect()):
                if (r["split"], r["uid"]) in rows:
                    seen.add((r["split"], r["uid"]))
                    for name in names:
                        assert rows[r["split"], r["uid"]][f"{log}_{prefix.format(**r)}{name}"] == pytest.approx(r[name], rel=1e-12)
        absent = [r for key, r in rows.items() if key not in seen]
        assert seen and all(v == -1 for r in absent for name, v in r.items() if name.startswith(f"{log}_"))


def test_behaviour_features(spark, small_dir, logs):
    rows = {r.uid: r.asDict() for r in features.behaviour_feature_table_job(spark, small_dir).collect()}
    categories = {r.uid: r.asDict() for r in features.categorical_features_job(spark, small_dir).collect()}
    for log, columns in (("op", P.OP_POPULARITY), ("tx", P.TX_POPULARITY)):
        for r in profile.popularity_stats(logs[log], columns).collect():
            for stat in ("pop_max", "pop_mean", "pop_std", "pop_median"):
                assert rows[r.uid][f"{log}_{r.attr}_{stat}"] == pytest.approx(r[stat] or 0)
        for r in profile.popularity_mode(logs[log], columns).collect():
            assert all(rows[r.uid][f"{log}_mode_{c}"] == r[f"mode_{c}"] for c in columns)
        for r in profile.geo_spread(logs[log]).collect():
            assert rows[r.uid][f"{log}_lat_range"] == pytest.approx(r.lat_range or 0)
        events = {r.uid: r["count"] for r in logs[log].where("success IS NOT NULL" if log == "op" else "channel IS NOT NULL").groupBy("uid").count().collect()}
        column = "success" if log == "op" else "channel"
        for uid, r in rows.items():
            assert sum(v for name, v in r.items() if name.startswith(f"{log}_cat_{column}_v")) == events.get(uid, 0)
    for uid, r in categories.items():
        assert all(rows[uid][name] == pytest.approx(v) for name, v in r.items() if name != "uid")


def test_wide_rows_are_made_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(features, "WIDE_PLACES", 50)
    long = spark.range(2000).selectExpr("id % 500 AS uid", "concat('f', id % 2) AS feature", "cast(id % 500 AS double) AS value").distinct()
    wide = features._pivot(long, ["uid"], ["f0", "f1", "f2"])
    assert wide.rdd.getNumPartitions() == 30
    assert {tuple(r) for r in wide.collect()} == {(u, None if u % 2 else u, u if u % 2 else None, None) for u in range(500)}
