import random

import numpy as np

from riskweave.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents

# Made-up insults, so that the test can tell which texts are toxic.
BAD = {"en": ["scumbag", "moronic"], "fr": ["crétin", "ordure"]}


def labelled(spark, n=900):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(n):
        lang, toxic = rng.choice(["en", "fr"]), int(rng.random() < 0.3)
        words = [f"{lang}{rng.randint(0, 300)}" for _ in range(rng.randint(5, 300))]
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(BAD[lang]).title() + ",")
        rows.append((i, " ".join(words), lang))
        labels.append((i, 1, toxic))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    found = toxicity.document_scores(docs, labels).join(labels.selectExpr("doc_id", "toxic as label"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 900 and 100 < len(held) < 260
    assert np.mean([r.predicted == r.label for r in held]) > 0.97
    assert np.mean([r.toxic == bool(r.label) for r in held]) > 0.97


def test_odd_texts_and_missing_labels(spark):
    docs, labels = labelled(spark, 200)
    net = toxicity.fit(docs, labels)
    scored = toxicity.score(documents(spark, ODD_TEXTS), net)
    assert scored.columns[:-2] == documents(spark, []).columns
    assert all(0 <= r.toxicity <= 1 for r in scored.collect()) and scored.count() == len(ODD_TEXTS)
    for none in (labels.limit(0), labels.withColumn("toxic", labels["toxic"] * 0), labels.selectExpr("doc_id", "cast(null as int) as toxic")):
        rows = toxicity.document_scores(documents(spark, ODD_TEXTS), none).collect()
        assert len(rows) == len(ODD_TEXTS) and not any(r.predicted for r in rows)
    assert toxicity.document_scores(documents(spark, []), labels).count() == 0


def test_all_labelled_texts_set_thresholds(spark):
    docs, labels = labelled(spark)
    # Few texts are trained on, but the others are enough for a threshold of each language.
    assert set(toxicity.fit(docs, labels, rows=200).thresholds) == {None, "en", "fr"}


def test_repeated_identifier_is_trained_on_once(spark, monkeypatch):
    docs, labels = labelled(spark, 200)
    sizes, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: sizes.append(len(texts)) or train(texts, toxic))
    toxicity.fit(docs, labels)
    for i in range(0, 200, 20):
        docs = docs.unionByName(docs.sparkSession.range(100).selectExpr(f"{i}L as doc_id", "concat('text ', id) as text", "'en' as lang"))
    toxicity.fit(docs, labels)
    assert sizes[0] == sizes[1] <= 200
