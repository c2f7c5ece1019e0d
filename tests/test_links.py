"""Links between users on small hand-made tables, with one value on a third of all rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.operators import graph


@pytest.fixture(scope="module")
def hot_events(spark):
    rows = [("train", u % 700, "hot" if u % 3 == 0 else f"d{u % 500}" if u % 11 else None, f"i{u % 40}") for u in range(9000)]
    return rows, spark.createDataFrame(rows, "split string, uid long, device1 string, ip1 string").repartition(6)


def test_a_hot_value_counts_in_full(hot_events):
    rows, events = hot_events
    users = defaultdict(set)
    for _, uid, device, _ in rows:
        users[device].add(uid)
    n = Counter(r[2] for r in rows)
    found = graph.attach_degree(events, "device1", ["uid", "device1"] + ["split"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.dev_events, r.dev_users) == ((None, None) if r.device1 is None else (n[r.device1], len(users[r.device1])))


def test_estimated_users_are_close(hot_events):
    _, events = hot_events
    exact = graph.identifier_degree(events, ["device1", "ip1"])
    both = exact.join(graph.approx_identifier_degree(events, ["device1", "ip1"]).drop("n_events"), ["split", "attr", "value"])
    worst = both.agg(F.max(F.abs(F.col("n_users_est") / F.col("n_users") - 1)), F.count("*")).first()
    assert worst[0] <= 0.05 and worst[1] == exact.count()


def test_rings_join_chains_of_devices(spark):
    rows = [(5, "a"), (7, "a"), (7, "b"), (9, "b"), (9, "b"), (1, "c"), (2, None), *[(u, f"x{u + d}") for u in range(100, 140) for d in (0, 1)]]
    found = graph.rings(spark.createDataFrame(rows, "uid long, device1 string"), "device1")
    assert {r.uid: (r.ring_id, r.ring_users) for r in found.collect()} == {
        5: (5, 3), 7: (5, 3), 9: (5, 3), 1: (1, 1), **{u: (100, 40) for u in range(100, 140)}}


def test_nobody_shares_anything(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "uid long, device1 string")
    assert sorted(map(tuple, graph.rings(rows, "device1").collect())) == [(1, 1, 1), (2, 2, 1)]
    assert graph.rings(rows.limit(0), "device1").count() == 0


@pytest.mark.parametrize("size", [40, 100_000])
def test_links_of_busy_and_usual_users(spark, size):
    pairs = [("a", "b"), ("b", "a"), ("a", "c"), ("c", "b")]
    # User 0 has a third of all events; some values have one user, some all.
    rows = [("train" if i % 5 else "test", 0 if i % 3 == 0 else i % 23, f"a{i % 7}" if i % 4 else None, f"b{i % 60}", None if i % 2 else f"c{i % 23}")
            for i in range(600)]
    events = spark.createDataFrame(rows, "split string, uid long, a string, b string, c string")
    place = {"a": 2, "b": 3, "c": 4}
    found = graph.written_links(events, pairs, size=size)
    canon = graph.canonical_pairs(pairs)
    users = defaultdict(set)
    for r in rows:
        for i, (x, y) in enumerate(canon):
            if r[place[x]] and r[place[y]]:
                users[r[0], i, r[place[x]], r[place[y]]].add(r[1])
    assert Counter(map(tuple, found.combined().collect())) == Counter((*key, len(who)) for key, who in users.items())
    alone = found.links.where("NOT shared").count()
    assert found.links.count() == sum(map(len, users.values())) and (alone > 0 or size == 40)
    values = {(r[0], r[1], c, r[place[c]]) for r in rows for c in place if r[place[c]]}
    assert Counter(tuple(r)[:4] for r in found.values.collect()) == Counter(values)


def test_partitions_grow_with_the_rows(spark):
    events = spark.range(3000).selectExpr("'train' AS split", "id % 900 AS uid", "cast(id % 70 AS string) AS a", "cast(id AS string) AS b")
    few, many = (graph._by_user(events, ["a", "b"], size).usual.rdd.glom().map(len).collect() for size in (3000, 50))
    assert len(many) == 60 > len(few) and max(many) < 150


@pytest.mark.parametrize("size", [40, 100_000])
def test_links_of_one_user_are_counted_not_listed(spark, size):
    pairs = [("a", "b"), ("b", "a"), ("a", "c")]
    rows = [("train", 0 if i % 3 == 0 else i % 23, f"a{i % 7}" if i % 4 else None, f"b{i % 90}", f"own{i}" if i % 2 else None) for i in range(600)]
    events = spark.createDataFrame(rows, "split string, uid long, a string, b string, c string")
    place = {"a": 2, "b": 3, "c": 4}
    seen, users = defaultdict(set), defaultdict(set)
    for r in rows:
        for a, b in pairs:
            if r[place[a]] and r[place[b]]:
                seen[a, b, r[place[a]]].add(r[place[b]])
                users[a, b, r[place[a]], r[place[b]]].add(r[1])
    found = graph.counted_links(events, pairs, ["a", "b", "c"], size=size)
    fans = {(r.attr, r.value): (r.fan_0, r.fan_1, r.fan_2) for r in graph.linked_values(found, ["a", "b"], pairs, ["a", "b", "c"]).collect()}
    assert fans == {(c, v): tuple(len(seen[c, b, v]) for b in "abc") for c in "ab" for v in {r[place[c]] for r in rows} - {None}}
    sums = Counter()
    for (a, b, _, _), who in users.items():
        if (a, b) != ("b", "a"):
            sums.update({(uid, "bc".index(b)): len(who) for uid in who})
    assert {(r.uid, r.pair): r.n for r in graph.pair_user_sums(found).collect()} == sums
    # Each value of c has one user, so of the usual users none of its links is listed.
    assert found.links.where("pair = 1" if size > 40 else "pair = 1 AND uid <> 0").isEmpty()
