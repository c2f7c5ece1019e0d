import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import language_model, recurrent
from tests.llm.rows import ODD_TEXTS, documents


def some_model(seed=1):
    rng = np.random.default_rng(seed)
    return recurrent.Weights(recurrent.initial(rng.integers(0, 50, recurrent.FREQUENT + recurrent.ENDING_CLASSES)))


def test_probabilities_of_all_next_words_add_up_to_one():
    w, states = some_model(), np.random.default_rng(2).uniform(-1, 1, (1, recurrent.HIDDEN)).astype(np.float32)
    words = np.arange(recurrent.FREQUENT + recurrent.ENDING_CLASSES)
    found, _ = recurrent.predict(w, np.repeat(states, len(words), axis=0), words)
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_outputs_that_a_word_needs_grow_slowly():
    needed = {}
    for distinct in (10_000, 100_000_000):
        places = recurrent.tree(recurrent.frequent_words(distinct))
        assert len(places.classes) > 64 * distinct**0.5
        needed[distinct] = places.classes.max() + 1 + places.choices.max()
    assert needed[100_000_000] < 2.5 * needed[10_000] < 250


def test_score_does_not_depend_on_window_or_neighbours():
    rng, w = np.random.default_rng(3), some_model()
    texts = [rng.integers(0, recurrent.FREQUENT, n).astype(np.int32) for n in (1, 300, 2, 70, 70, 5)]
    alone = [recurrent.score(w, [text], length=1000)[0] for text in texts]
    assert recurrent.score(w, texts, most_lanes=3, length=7) == pytest.approx(alone, rel=1e-4)


def test_learning_steps_follow_the_slope():
    rng, w = np.random.default_rng(4), some_model()
    text = [rng.integers(0, 90, 12).astype(np.int32)]
    before, seen = w.vector.copy(), np.full(recurrent.SIZE, 1e-12, np.float32)
    recurrent.learn(w, seen, text, length=12)
    steepest = np.argsort(-seen)[:: recurrent.SIZE // 4000][:12]
    for i in [*steepest, *np.argsort(-seen)[:10]]:
        moved = [before.copy() for _ in range(2)]
        moved[0][i] += 1e-2
        moved[1][i] -= 1e-2
        up, down = (recurrent.score(recurrent.Weights(m), text)[0] for m in moved)
        assert abs((up - down) / 2e-2 / 12) == pytest.approx(math.sqrt(seen[i]), rel=0.03, abs=2e-3)


def test_documents(spark):
    rng = random.Random(7)
    # Texts of two made-up languages: only the words before tell which words may follow.
    rows = ODD_TEXTS + [(100 + i, " ".join(f"{'ab'[i % 2]}{rng.randint(0, 20)}" for _ in range(80)) + f" Once{i}") for i in range(800)]
    found = language_model.score_texts(documents(spark, rows)).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    words = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for i, text in rows if not held(i) for w in words(text))
    n, v = sum(counts.values()), len(counts)
    base = lambda text: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(text))
    expected = sorted((i or 0, held(i), len(words(t)), sum(w in counts for w in words(t)), n, round(base(t), 3)) for i, t in rows)
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    unseen = [r for r in found if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in found)


def test_rare_words_are_looked_up(spark, monkeypatch):
    rows = [(i, f"common word{i % 50} word{i % 7}") for i in range(200)]
    whole = language_model.score_texts(documents(spark, rows)).collect()
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    joined = language_model.score_texts(documents(spark, rows)).collect()
    for a, b in zip(sorted(whole), sorted(joined), strict=True):
        assert (a.doc_id, a.n_known) == (b.doc_id, b.n_known) and a.base_score == pytest.approx(b.base_score)
    assert language_model.score_texts(documents(spark, [])).count() == 0


def test_network_grows_with_the_vocabulary(spark, monkeypatch):
    sizes, initial = [], recurrent.initial
    monkeypatch.setattr(recurrent, "initial", lambda counts: sizes.append(np.count_nonzero(counts[: -recurrent.ENDING_CLASSES])) or initial(counts))
    for n in (100, 20_000):
        rows = [(i, " ".join(f"word{j}" for j in range(i % 100, n, 100))) for i in range(300)]
        assert all(r.score < 0 for r in language_model.score_texts(documents(spark, rows)).collect())
    # All words of the small vocabulary have outputs of their own, and over 8,000 of the large one.
    assert sizes[0] == 101 and sizes[1] > 8000
