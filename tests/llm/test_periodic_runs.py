import random
from hashlib import sha256

import pytest

from riskweave.llm import periodic_runs
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(words):
    """Runs found by comparing all words with those one period on, for every period."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            inside = words[start : start + length]
            if length >= max(6, 4 * period) and not any(inside[q:] == inside[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_words(rng):
    """Made-up texts in which few words repeat in many ways."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.randint(1, 12))
        part = part[:3] * rng.randint(1, 5) + part[3:]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 70)]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_one_text(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = some_words(rng)
        assert periodic_runs.runs_of([ord(w) for w in words]) == brute_force(words)


def test_documents_match_brute_force(spark):
    rng = random.Random(9)
    texts = [" ".join(some_words(rng)) for _ in range(300)] + [text for _, text in ODD_TEXTS]
    docs = documents(spark, list(enumerate(texts))).selectExpr("*", "1 as runs", "2 as collapsed", "3 as longest")
    rows = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) > 10_000:
            runs = [(0, len(words), 1)]
        else:
            runs = brute_force(words)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        dropped = {j for a, n, p in runs for j in range(a + p, a + n)}
        collapsed = " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert rows[i].collapsed == collapsed
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert (d.runs_sha256, d.collapsed_sha256) == tuple(sha256(x.encode()).hexdigest() for x in (lines, collapsed))


def test_no_documents_and_repeated_rows(spark):
    assert periodic_runs.run_digests(documents(spark, [])).count() == 0
    found = periodic_runs.find_runs(documents(spark, [(1, "a " * 9), (1, "a " * 9), (None, "a " * 9)])).collect()
    assert [r.collapsed for r in found] == ["a"] * 3
