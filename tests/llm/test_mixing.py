import random
from collections import Counter, defaultdict

from riskweave.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents


def plain_targets(sizes, weights, most):
    """Reshare what is over the limit until none is above."""
    total, target = sum(sizes.values()), {}
    free = dict(zip(sizes, (weights[i % len(weights)] for i in range(len(sizes))), strict=True))
    while free:
        rest = total - sum(target.values())
        over = [s for s in free if rest * free[s] / sum(free.values()) > most * sizes[s]]
        if not over:
            return target | {s: rest * w / sum(free.values()) for s, w in free.items()}
        for s in over:
            target[s] = most * sizes[s]
            del free[s]
    return target


def test_highest_quotients_win(spark):
    rng = random.Random(3)
    for seats in (0, 1, 17, 400):
        votes = {f"p{i}": rng.choice([0, 1, 5, 50, 1000, 7777]) + i / 100 for i in range(12)}
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda p: (votes[p] / (2 * won[p] + 1), p))] += 1
        parties = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes double, seats long")
        assert {r.party: r.won for r in mixing.apportion(parties, "votes", "seats").collect()} == {p: won[p] for p in votes}


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 700)
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(0, 90), rng.choice(["a", "a", "a", "b", "Z", "é", None])) for i in range(600)]
    rows += [(1000, "tiny source of five", "c"), (1001, None, "d"), (None, "no id", "a"), (3, "again", "a"), (3, "again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in sorted(rows, key=lambda r: (r[2] is None, r[2] or "")):
        sizes[source] += len((text or "").split())
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    expected, taken = plain_targets(sizes, [1, 2, 3], 3), Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 3 * r.size and r.copies in (0, 1, 2, 3)
        taken[r.source] += r.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 32 + 0.02 * target
    assert sorted(map(str, mixing.mix(docs.repartition(5)).drop("document_row").collect())) == sorted(
        str(r) for r in mixing.mix(docs).drop("document_row").collect())


def test_odd_and_empty_tables(spark):
    assert mixing.mix(documents(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert mixing.mix(documents(spark, [(1, None), (2, "")])).filter("taken = 0 and target = 0").count() == 2
    assert mixing.mix(documents(spark, [])).count() == 0
