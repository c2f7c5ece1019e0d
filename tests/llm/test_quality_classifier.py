import random

import numpy as np

from riskweave.llm import quality_classifier
from tests.llm.rows import ODD_TEXTS, documents


def labelled(spark, n=800):
    """Made-up documents: bad ones are shouted, full of symbols or repeat a few words."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(1, 9))) for _ in range(rng.randint(20, 400))]
        good = int(rng.random() < 0.8)
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "$$$" for w in words], words[:4] * (len(words) // 4)])
        rows.append((i, " ".join(words)))
        labels.append((i, good, 0))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "'x' as statistics")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    found = quality_classifier.document_scores(docs, labels).join(labels, "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 800 and 100 < len(held) < 220
    assert np.mean([r.predicted == r.quality for r in held]) > 0.97


def test_held_out_labels_change_nothing(spark):
    docs, labels = labelled(spark, 300)
    turned = labels.selectExpr("doc_id", "case when crc32(cast(cast(doc_id as string) as binary)) % 5 = 0 then 1 - quality else quality end as quality")
    a, b = ({r.doc_id: r.score for r in quality_classifier.document_scores(docs, some).collect()} for some in (labels, turned))
    assert a.keys() == b.keys() and all(abs(a[i] - b[i]) < 1e-9 for i in a)


def test_odd_texts_and_missing_labels(spark):
    docs, labels = labelled(spark, 200)
    odd = documents(spark, [(None if i is None else i + 1000, text) for i, text in ODD_TEXTS])
    found = quality_classifier.document_scores(docs.unionByName(odd), labels).filter("doc_id is null or doc_id > 900").collect()
    assert len(found) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in found)
    for few in (labels.limit(0), labels.filter("quality = 1"), labels.filter("quality = 0"), labels.limit(1), labels.selectExpr("doc_id", "cast(null as int) as quality")):
        assert all(0 <= r.score <= 1 for r in quality_classifier.document_scores(odd.unionByName(docs), few).collect())
    assert quality_classifier.document_scores(docs.limit(0), labels).count() == 0


def test_density_of_known_moments():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(5000, quality_classifier.N_STATISTICS)) * 2 + 1
    rows = np.hstack([np.ones((len(x), 1)), x])
    bad, good = quality_classifier.densities({1: rows.T @ rows})
    assert bad is None and np.allclose(good.mean, 1, atol=0.2)
    assert np.allclose(good.whiten @ np.cov(x.T) @ good.whiten.T, np.eye(len(good.mean)), atol=0.1)
