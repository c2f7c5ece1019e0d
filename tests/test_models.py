"""The model jobs end to end on the smallest data folder, with few boosting rounds."""

import pytest

from riskweave import presets as P
from riskweave.plans import models
from riskweave.sources import tables as T


@pytest.fixture(scope="module", autouse=True)
def few_rounds():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(P, "GRAPH_GBT", P.GRAPH_GBT | {"depth": 3})
        patch.setattr(P, "GRAPH_MAX_ROUNDS", 12)
        patch.setattr(P, "GRAPH_FIRST_ROUNDS", 6)
        patch.setattr(P, "GRAPH_PATIENCE", 4)
        patch.setattr(P, "BEHAVIOUR_GBT", P.BEHAVIOUR_GBT | {"rounds": 40, "depth": 3, "min_leaf": 3})
        patch.setattr(P, "TUNING_ROUNDS", 5)
        yield


def users(spark, folder, table):
    return {r.uid: r.tag for r in spark.read.parquet(T.table_path(folder, table)).collect()}


def test_every_requested_user_gets_scores(spark, small_dir):
    wanted = users(spark, small_dir, "score_requests").keys()
    graph = {r.uid: r.tag for r in models.graph_model_job(spark, small_dir).collect()}
    behaviour = {r.uid: r.tag for r in models.behaviour_model_job(spark, small_dir).collect()}
    final = {r.uid: r.tag for r in models.risk_score_job(spark, small_dir).collect()}
    assert graph.keys() == behaviour.keys() == final.keys() == wanted
    assert all(0 <= s <= 1 for s in [*graph.values(), *behaviour.values()])
    ratio = (sum(graph.values()) / len(graph)) / (sum(behaviour.values()) / len(behaviour))
    assert all(abs(final[u] - behaviour[u] ** 0.4 * (graph[u] / ratio) ** 0.5) < 1e-9 for u in wanted)


def test_tuning_chooses_the_best_weight(spark, small_dir):
    rows = models.tune_behaviour_model(spark, small_dir).collect()
    assert {r.positive_weight for r in rows} == {0.1, 0.3, 1.0}
    best = max(rows, key=lambda r: (r.mean_weighted_tpr, -r.positive_weight))
    assert [r.positive_weight for r in rows if r.chosen] == [best.positive_weight]
