import math
import random
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import quality
from tests.llm.rows import ODD_TEXTS, documents


def plain_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)})


def entropy(p):
    return -sum(x * math.log2(x) for x in p if x)


def test_distance():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(0, 9, 12), rng.integers(1, 9, 12)
        p, q = (c / c.sum() for c in counts)
        assert quality.distance(*counts) ** 2 == pytest.approx(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
    assert quality.distance(np.array([1, 0]), np.array([0, 1])) == 1


def test_counts_and_verdicts(spark):
    rng = random.Random(6)
    common = ["the", "of", "and", "to", "in", "is"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else f"word{chr(97 + rng.randrange(26))}" for _ in range(n))
    rows = ODD_TEXTS + [(100 + i, prose(rng.randint(60, 300))) for i in range(200)]
    rows += [(900, " ".join(w + "$$%" for w in prose(100).split())), (901, prose(100).upper()), (902, "a b\n\na b\n c\n\n a b\na b d e f g h i j"), (903, "#*$%&|<>")]
    texts = Counter((i, (t or "")) for i, t in rows)
    # The odd texts have a language of their own, as two of them are longer than all the prose.
    docs = documents(spark, ODD_TEXTS, lang="odd").unionByName(documents(spark, rows[len(ODD_TEXTS):]))
    found = quality.judge(docs).collect()
    assert len(found) == len(rows)
    by_id = {i: t for i, t in texts if [x for x, _ in texts].count(i) == 1}
    for r in found:
        if r.doc_id in by_id:
            text = by_id[r.doc_id]
            words = text.encode().split()
            lines = [line for line in text.split("\n") if line.encode().split()]
            assert r.n_words == len(words)
            assert r.word_chars == sum(len(w.decode()) for w in words)
            assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
            assert r.n_dup_lines == len(lines) - len(set(lines))
            assert r.n_repeat_words == plain_repeats(words)
            assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
    assert all(r.kept for r in found if r.doc_id and 100 <= r.doc_id < 300 and not r.base_failed)
    assert not any(r.kept for r in found if r.doc_id in (900, 901))
    assert quality.judge(documents(spark, [])).count() == 0


def test_texts_without_a_language_and_many_languages(spark):
    rng = random.Random(8)
    # Made-up languages, each with common words of its own.
    prose = lambda lang: " ".join(f"{lang}{chr(97 + rng.randrange(5))}" if rng.random() < 0.5 else f"{lang}rare{chr(97 + rng.randrange(26))}" for _ in range(150))
    names = [f"{a}{b}" for a in "bcdfghklmnprst" for b in "aeiouvwxyzjqbcd"]
    docs = documents(spark, []).select("doc_id", "text", "lang")
    rows = [(3 * i + j, prose(name), name if j < 2 else None) for i, name in enumerate(names) for j in range(3)]
    found = quality.judge(docs.unionByName(spark.createDataFrame(rows, docs.schema))).collect()
    assert len(names) > 200 and len(found) == len(rows)
    assert all(r.kept for r in found if not r.base_failed)
    known = quality.references(spark.createDataFrame(rows, docs.schema))
    nearest = quality.Nearest(known)
    assert [nearest.find(text.encode().split()) for _, text, lang in rows if lang is None] == names
