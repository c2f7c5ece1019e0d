"""Model jobs: the behaviour model and the cross-validated graph model.

Behaviour model: one boosted-tree classifier over the behaviour feature
table, fitted on every labelled user with tag-1 users weighted 0.3, scoring
every user to be scored; its in-sample weighted TPR is reported every 20
rounds.

Graph model: the labelled users' graph features (train split) are dealt
into five stratified folds; per fold a classifier is trained on the other
four and cut at its round of least held-out log-loss (early stopping with
patience 30). Labelled users get out-of-fold scores; users to be scored
(test split) get the mean of the five fold models.

Feature tables and fitted models are kept in the session's store
(``riskweave.plans.store``), so the jobs below share one fit per input.
The five fold fits are independent and run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import presets as P
from riskweave.operators import boosting as B
from riskweave.operators import blend, metrics
from riskweave.operators.trees import BoostedTreesModel
from riskweave.operators.tuning import WeightedTprEvaluator
from riskweave.plans import features
from riskweave.plans.store import complete_run, fingerprint, new_run, store_path, stored_table
from riskweave.session import job_dir
from riskweave.sources import csv
from riskweave.sources import tables as T

UID, TAG = "uid", "tag"
_INPUTS = ("op_log", "tx_log", "user_tags", "score_requests")


def _key(spark: SparkSession, data_dir: str, **params) -> str:
    return fingerprint(spark, [T.table_path(data_dir, t) for t in _INPUTS], **params)


def _feature_cols(table: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [c for c in table.columns if c not in keys]


# --- behaviour model ---------------------------------------------------------

def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour feature table of all spine users, materialised once per input."""
    key = _key(spark, data_dir, table="behaviour_features")
    return stored_table(spark, "behaviour_features", key,
                        lambda: features.behaviour_feature_table_job(spark, data_dir))


def _behaviour_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(labelled users with label, weight and features; users to score with features).

    Both sets are assembled once per input and stored with their vectors,
    sorted by user.
    """
    key = _key(spark, data_dir, sets="behaviour", weight=P.POSITIVE_WEIGHT, layout="sorted")

    def build_train() -> DataFrame:
        table = behaviour_features(spark, data_dir)
        labelled = T.user_tags(spark, data_dir).select(UID, TAG)
        return B.assemble(table.join(labelled, UID), _feature_cols(table, (UID,)), [UID, TAG]).select(
            UID, TAG, F.col(TAG).cast("double").alias(B.LABEL),
            F.when(F.col(TAG) == 1, F.lit(P.POSITIVE_WEIGHT)).otherwise(F.lit(1.0)).alias(B.WEIGHT),
            B.FEATURES,
        )

    def build_to_score() -> DataFrame:
        table = behaviour_features(spark, data_dir)
        requested = T.score_requests(spark, data_dir).select(UID).distinct()
        return B.assemble(table.join(requested, UID), _feature_cols(table, (UID,)), [UID])

    return (stored_table(spark, "behaviour_train_set", key, lambda: build_train().orderBy(UID)),
            stored_table(spark, "behaviour_score_set", key, lambda: build_to_score().orderBy(UID)))


def behaviour_model(spark: SparkSession, data_dir: str) -> BoostedTreesModel:
    """The weighted behaviour classifier, fitted once per input and saved."""
    params = dict(P.BEHAVIOUR_GBT)
    base = store_path(spark, "behaviour_model", _key(spark, data_dir, model="behaviour", **params,
                                                     weight=P.POSITIVE_WEIGHT, layout="sorted-sets"))
    found = complete_run(spark, base, "_SUCCESS")
    if found is None:
        train, _ = _behaviour_sets(spark, data_dir)
        found = new_run(base)
        B.classifier(**params, weighted=True).fit(train).save(spark, found)
    return BoostedTreesModel.load(spark, found)


def train_weighted_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample probabilities of the labelled users: (uid, tag, score)."""
    train, _ = _behaviour_sets(spark, data_dir)
    model = behaviour_model(spark, data_dir)
    return B.positive_probability(model, train.select(UID, TAG, B.FEATURES))


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of tag 1 for every user to be scored: (uid, tag)."""
    _, to_score = _behaviour_sets(spark, data_dir)
    return B.positive_probability(behaviour_model(spark, data_dir), to_score, out=TAG)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample weighted TPR after every 20 rounds: (round, weighted_tpr)."""
    def build() -> DataFrame:
        train, _ = _behaviour_sets(spark, data_dir)
        model = behaviour_model(spark, data_dir)
        rounds = list(range(P.CURVE_EVERY, len(model.trees.leaf) + 1, P.CURVE_EVERY))
        staged = B.staged_scores(model, train.select(UID, TAG, B.FEATURES), rounds)
        curve = metrics.weighted_tpr_of(staged, within=["round"])
        return curve.select(F.col("round").cast("int").alias("round"), "weighted_tpr")

    key = _key(spark, data_dir, curve="behaviour", every=P.CURVE_EVERY, weight=P.POSITIVE_WEIGHT,
               layout="sorted-sets", **P.BEHAVIOUR_GBT)
    return stored_table(spark, "behaviour_training_curve", key, build)


def behaviour_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, report the training curve, and write the score file of the users to score."""
    out = job_dir(spark, "behaviour_model")
    training_curve(spark, data_dir).write.parquet(f"{out}/training_curve")
    csv.write_scores(score_users(spark, data_dir), f"{out}/scores")
    return csv.read_scores(spark, f"{out}/scores")


def behaviour_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each behaviour feature's share in what the model's splits gain, ranked: (feature, importance, importance_rank)."""
    names = _feature_cols(behaviour_features(spark, data_dir), (UID,))
    gains = behaviour_model(spark, data_dir).importances()
    # One row per feature, ranked where the fitted model is.
    ranked = sorted(zip(names, map(float, gains), strict=True), key=lambda x: (-x[1], x[0]))
    rows = [(name, gain, i) for i, (name, gain) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, importance_rank int")


def tune_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted TPR over five folds for each candidate weight of risky users: (positive_weight, mean_weighted_tpr, chosen)."""
    def build() -> DataFrame:
        train, _ = _behaviour_sets(spark, data_dir)
        columns = {w: f"weight_{i}" for i, w in enumerate(P.WEIGHT_CANDIDATES)}
        rows = train.join(stratified_folds(spark, data_dir).select(UID, "fold"), UID).select(
            UID, TAG, "fold", B.LABEL, B.FEATURES,
            *[F.when(F.col(TAG) == 1, F.lit(w)).otherwise(F.lit(1.0)).alias(c) for w, c in columns.items()])
        rows = rows.cache()
        gbt = B.classifier(**(P.BEHAVIOUR_GBT | {"rounds": P.TUNING_ROUNDS}))
        found = CrossValidator(
            estimator=gbt, estimatorParamMaps=[{gbt.weightCol: c} for c in columns.values()],
            evaluator=WeightedTprEvaluator(), numFolds=P.FOLDS, foldCol="fold", parallelism=len(columns)).fit(rows)
        rows.unpersist()
        means = dict(zip(P.WEIGHT_CANDIDATES, found.avgMetrics, strict=True))
        best = min(means, key=lambda w: (-means[w], w))
        return spark.createDataFrame([(w, float(mean), w == best) for w, mean in means.items()],
                                     "positive_weight double, mean_weighted_tpr double, chosen boolean")

    key = _key(spark, data_dir, tuned="behaviour", rounds=P.TUNING_ROUNDS, candidates=P.WEIGHT_CANDIDATES, **{k: v for k, v in P.BEHAVIOUR_GBT.items() if k != "rounds"})
    return stored_table(spark, "behaviour_tuning", key, build)


# --- graph model ---------------------------------------------------------------

def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spine (split, uid) with its graph features as one vector, materialised once per input."""
    def build() -> DataFrame:
        vectors, _ = features.graph_feature_vectors(*features.graph_feature_inputs(spark, data_dir))
        return vectors.select("split", UID, array_to_vector("numbers").alias(B.FEATURES))

    return stored_table(spark, "graph_features", _key(spark, data_dir, table="graph_features"), build)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled user with its fold: (uid, tag, fold)."""
    return B.stratified_folds(T.user_tags(spark, data_dir).select(UID, TAG), P.FOLDS, P.FOLD_SEED)


def _graph_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(labelled users with fold, label and train-split features; users to score with test-split features)."""
    key = _key(spark, data_dir, sets="graph", folds=P.FOLDS, seed=P.FOLD_SEED, layout="sorted")

    def build_train() -> DataFrame:
        users = graph_features(spark, data_dir).where(F.col("split") == P.TRAIN).join(stratified_folds(spark, data_dir), UID)
        return users.select(UID, TAG, "fold", B.FEATURES, F.col(TAG).cast("double").alias(B.LABEL))

    def build_to_score() -> DataFrame:
        requested = T.score_requests(spark, data_dir).select(UID).distinct()
        return graph_features(spark, data_dir).where(F.col("split") == P.TEST).join(requested, UID).select(UID, B.FEATURES)

    return (stored_table(spark, "graph_train_set", key, lambda: build_train().orderBy(UID)),
            stored_table(spark, "graph_score_set", key, lambda: build_to_score().orderBy(UID)))


def _fit_fold(spark: SparkSession, train: DataFrame, to_score: DataFrame, fold: int, path: str) -> None:
    """Fit one fold model with early stopping; save it cut at the kept round, with its loss curve
    and its scores of its held-out users and of the users to score."""
    fit_rows = train.where(F.col("fold") != fold)
    valid_rows = train.where(F.col("fold") == fold)
    gbt = B.classifier(rounds=P.GRAPH_MAX_ROUNDS, **P.GRAPH_GBT)
    model, best, stop = B.fit_early_stopped(gbt, fit_rows, valid_rows, P.GRAPH_PATIENCE, P.GRAPH_MAX_ROUNDS, P.GRAPH_FIRST_ROUNDS)
    train_loss = B.round_losses(model, fit_rows)[:stop]
    valid_loss = B.round_losses(model, valid_rows)[:stop]
    kept = model.first(best)
    kept.save(spark, f"{path}/model")
    # At most GRAPH_MAX_ROUNDS rows: one per computed round.
    rows = [(fold, r + 1, float(t), float(v), r + 1 == best) for r, (t, v) in enumerate(zip(train_loss, valid_loss))]
    curve = spark.createDataFrame(rows, "fold int, round int, train_logloss double, valid_logloss double, kept boolean")
    curve.write.parquet(f"{path}/curve")
    for name, rows_ in (("oof", valid_rows.select(UID, TAG, B.FEATURES)), ("test", to_score)):
        B.positive_probability(kept, rows_).withColumn("fold", F.lit(fold).cast("int")).write.parquet(f"{path}/{name}")


def _fold_models(spark: SparkSession, data_dir: str) -> list[str]:
    """Folders of the five fold models, each with its loss curve (``curve``), held-out scores
    (``oof``) and scores of the users to score (``test``). Each is built once per input, so a
    run that is cut short leaves its finished folds to the next."""
    key = _key(spark, data_dir, model="graph", folds=P.FOLDS, fold_seed=P.FOLD_SEED, max=P.GRAPH_MAX_ROUNDS,
               patience=P.GRAPH_PATIENCE, layout="vectors-cut-models-curves-scores", **P.GRAPH_GBT)
    bases = [store_path(spark, f"graph_fold_{k}", key) for k in range(P.FOLDS)]
    # The scores of the users to score are written last: their marker says the fold is complete.
    found = [complete_run(spark, base, "test/_SUCCESS") for base in bases]
    missing = [k for k, path in enumerate(found) if path is None]
    if missing:
        train, to_score = _graph_sets(spark, data_dir)
        for k in missing:
            found[k] = new_run(bases[k])
        with ThreadPoolExecutor(max_workers=P.FOLDS) as pool:
            list(pool.map(lambda k: _fit_fold(spark, train, to_score, k, found[k]), missing))
    return found


def _of_folds(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{part}" for path in _fold_models(spark, data_dir)])


def best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and computed round: train and held-out log-loss, and the kept round."""
    curves = _of_folds(spark, data_dir, "curve")
    return curves.select("fold", "round", "train_logloss", "valid_logloss", "kept")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled user scored by the fold model that held it out: (uid, tag, fold, score).

    The weighted TPR of these scores is written as a report.
    """
    scores = _of_folds(spark, data_dir, "oof").select(UID, TAG, "fold", "score")
    report = metrics.weighted_tpr_of(scores, score="score", label=TAG)
    report.write.parquet(f"{job_dir(spark, 'out_of_fold')}/weighted_tpr")
    return scores


def fold_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out binary log-loss of each fold's kept model: (fold, logloss)."""
    oof = _of_folds(spark, data_dir, "oof")
    return metrics.binary_logloss(oof, "score", TAG, within=["fold"]).select(
        F.col("fold").cast("int").alias("fold"), "logloss")


def cross_validated_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fold: kept round, users trained on and held out, held-out log-loss."""
    curves = _of_folds(spark, data_dir, "curve")
    folds = stratified_folds(spark, data_dir)
    total = folds.agg(F.count(F.lit(1)).alias("__all"))
    sizes = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n_valid")).crossJoin(F.broadcast(total))
    kept = curves.where("kept").select("fold", F.col("round").alias("best_round"))
    loss = fold_logloss(spark, data_dir)
    return kept.join(sizes, "fold").join(loss, "fold").select(
        F.col("fold").cast("int").alias("fold"), F.col("best_round").cast("int").alias("best_round"),
        (F.col("__all") - F.col("n_valid")).cast("long").alias("n_train"), F.col("n_valid").cast("long"),
        F.col("logloss").alias("valid_logloss"),
    )


def fold_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user to score with the mean of the five fold models' probabilities, as a score file (uid, tag)."""
    out = f"{job_dir(spark, 'fold_average')}/scores"
    csv.write_scores(_of_folds(spark, data_dir, "test").groupBy(UID).agg(F.avg("score").alias(TAG)), out)
    return csv.read_scores(spark, out)


def graph_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, report held-out losses and the out-of-fold weighted TPR,
    and write the fold-average score file of the users to score."""
    out = job_dir(spark, "graph_model")
    oof = out_of_fold_scores(spark, data_dir)
    oof.write.parquet(f"{out}/out_of_fold")
    metrics.weighted_tpr_of(spark.read.parquet(f"{out}/out_of_fold"), score="score", label=TAG).write.parquet(
        f"{out}/out_of_fold_weighted_tpr")
    fold_logloss(spark, data_dir).write.parquet(f"{out}/fold_logloss")
    scores = fold_average_scores(spark, data_dir)
    csv.write_scores(scores, f"{out}/scores")
    return csv.read_scores(spark, f"{out}/scores")


def risk_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One blended risk score for every user to be scored, from the logs alone: (uid, tag).

    Fits both models, writes each one's scores and its report, and blends the
    scores of the same users. The models are fitted side by side, as each
    keeps only a part of the task slots busy.
    """
    out = job_dir(spark, "risk_score")
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda fit: fit(spark, data_dir), (behaviour_model, _fold_models)))
    training_curve(spark, data_dir).write.parquet(f"{out}/behaviour_in_sample_weighted_tpr")
    metrics.weighted_tpr_of(_of_folds(spark, data_dir, "oof")).write.parquet(f"{out}/graph_out_of_fold_weighted_tpr")
    each = score_users(spark, data_dir).withColumn("model", F.lit("behaviour")).unionByName(
        fold_average_scores(spark, data_dir).withColumn("model", F.lit("graph")))
    csv.write_model_score_files(each.withColumnRenamed(TAG, "score"), f"{out}/scores")
    paired = blend.join_model_scores(csv.scan_score_files(spark, f"{out}/scores").withColumnRenamed(TAG, "score"))
    csv.write_scores(blend.geometric_blend(blend.align_score_means(paired), out=TAG), f"{out}/blend")
    return csv.read_scores(spark, f"{out}/blend")
