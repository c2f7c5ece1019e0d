import random

import corpus_pipeline
from riskweave.llm import exact_copies, language_model, mixing, near_copies, toxicity
from tests.llm.rows import ODD_TEXTS, documents


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join(f"w{rng.randint(0, 400)}" for _ in range(120))
    # Made-up insult, so that the test can tell which texts are toxic.
    rows = [(100 + i, prose() + (" moronic scumbag moronic" if i % 4 == 0 else "")) for i in range(600)]
    clean = [text for i, text in rows if i % 4]
    rows += [(2000 + i, clean[i].upper()) for i in range(20)] + [(3000 + i, clean[40 + i] + " more") for i in range(20)] + ODD_TEXTS
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = documents(spark, rows)
    docs.select(columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in rows if i and 100 <= i < 700], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    toxic, exact, near, mix = (set(ids) for ids in kept.values())
    assert not {i for i in toxic if i and 100 <= i < 700 and i % 4 == 0}
    assert len({i for i in toxic if i and i >= 100}) >= 480
    assert exact & set(range(2000, 2020)) and len(kept["exact dedup"]) <= len(kept["toxicity"]) - 20
    assert len(near) <= len(exact) and mix <= near
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in final.collect()) == sorted(i or 0 for i in kept["source mix"])


def test_no_documents_and_columns_with_the_stages_names(spark, tmp_path):
    docs = documents(spark, [(i, f"some words of text {i % 7} " * 9) for i in range(60)] + ODD_TEXTS)
    docs = docs.selectExpr("*", "'a' as toxic", "'b' as copies", "'c' as document_row", "'d' as rest", "'e' as ids")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:4]:
            found = stage(spark, some, str(tmp_path))
            assert found.columns == docs.columns
            assert all((r.toxic, r.copies, r.document_row, r.rest, r.ids) == tuple("abcde") for r in found.collect())
        assert corpus_pipeline.encode(spark, some, str(tmp_path)).count() == some.count()


def test_operators_with_clashing_columns(spark):
    docs = documents(spark, [(i, f"text {i % 3}") for i in range(9)]).selectExpr("*", "'a' as toxic", "'b' as copies", "1 as document_row")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(9)], "doc_id long, quality int, toxic int")
    assert toxicity.document_scores(docs, labels).count() == 9
    assert exact_copies.find_copies(docs).filter("kept").count() == 3
    assert near_copies.find_near_copies(docs).count() == mixing.mix(docs).count() == language_model.score_texts(docs).count() == 9
