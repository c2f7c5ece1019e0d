"""Named jobs over a data folder.

Each function takes a Spark session and the folder holding the project's
tables (``op_log``, ``tx_log``, ``user_tags``, ``score_requests``,
``model_scores``) and returns a DataFrame. The functions only wire tables
to operators; the work is in ``riskweave.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import presets as P
from riskweave.functions import columns as C
from riskweave.functions.geohash import with_coordinates
from riskweave.operators import blend, drift, encode, enrich, evidence, graph, metrics, profile, threads
from riskweave.session import job_dir, written
from riskweave.sources import tables as T


# --- link graph -----------------------------------------------------------

def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_edges(T.op_log(spark, data_dir), P.OP_IDENTIFIERS)


def identifier_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.identifier_degree(T.op_log(spark, data_dir), P.OP_IDENTIFIERS)


def payment_identifier_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.identifier_degree(T.tx_log(spark, data_dir), P.TX_IDENTIFIERS)


def approx_identifier_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.approx_identifier_degree(T.op_log(spark, data_dir), P.OP_IDENTIFIERS)


def hot_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hot_identifiers(T.op_log(spark, data_dir), P.OP_IDENTIFIERS, top=20)


def user_degree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_degree_rollup(T.op_log(spark, data_dir), P.OP_IDENTIFIERS)


def device_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.fanout(T.op_log(spark, data_dir), P.OP_PAIRS)


def account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.fanout(T.tx_log(spark, data_dir), P.TX_ACCOUNT_PAIRS)


def device_pair_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pair_users(T.op_log(spark, data_dir), P.OP_PAIRS)


def account_pair_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pair_users(T.tx_log(spark, data_dir), P.TX_ACCOUNT_PAIRS)


def user_fanout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_fanout_rollup(T.op_log(spark, data_dir), P.OP_PAIRS)


def user_pair_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_pair_rollup(T.op_log(spark, data_dir), P.OP_PAIRS)


def account_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_pair_profile(T.tx_log(spark, data_dir), P.TX_ACCOUNT_PAIRS)


def payment_degree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_degree_rollup(T.tx_log(spark, data_dir), P.TX_IDENTIFIERS)


def payment_device_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.user_pair_profile(T.tx_log(spark, data_dir), P.TX_PAIRS)


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of users connected through shared devices, and how many risky users each holds."""
    ringed = written(graph.rings(T.op_log(spark, data_dir), "device1"), "device-rings")
    risky = T.user_tags(spark, data_dir).where("tag = 1").select("uid")
    tagged = ringed.join(risky, "uid", "left_semi").groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_tagged"))
    return ringed.join(written(tagged, "device-rings"), "ring_id", "left").select(
        "uid", "ring_id", "ring_users", F.coalesce("ring_tagged", F.lit(0)).cast("long").alias("ring_tagged"))


def join_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.attach_degree(T.op_log(spark, data_dir), "device1", ["uid", "split", "device1"])


def join_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.attach_pair_users(T.op_log(spark, data_dir), "mac1", "ip1", ["uid", "split", "mac1", "ip1"])


def identifier_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.attach_popularity(T.op_log(spark, data_dir), P.OP_POPULARITY_ROW)


def payment_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every payment with the popularity of its identifiers, and sum that up per user."""
    marked = graph.attach_popularity(T.tx_log(spark, data_dir), P.TX_POPULARITY, keep=("uid", "split", "day", "time"))
    return profile.popularity_summary(written(marked, "payment_popularity"), P.TX_POPULARITY)


def popularity_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.popularity_mode(T.op_log(spark, data_dir), P.OP_POPULARITY)


def popularity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.popularity_stats(T.op_log(spark, data_dir), P.OP_POPULARITY)


def approx_popularity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_popularity_median(T.op_log(spark, data_dir), P.OP_POPULARITY)


def shared_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-sharing roll-ups for every user to train on (train split) or to
    score (test split); users without rows in their split get -1."""
    op = T.op_log(spark, data_dir)
    rolled = graph.user_degree_rollup(op, ["device1"]).select(
        "split", "uid", "users_sum", "users_max", "users_mean"
    )
    spine = (
        T.user_tags(spark, data_dir).select("uid", F.lit(P.TRAIN).alias("split"))
        .unionByName(T.score_requests(spark, data_dir).select("uid", F.lit(P.TEST).alias("split")))
        .distinct()
    )
    return spine.join(rolled, ["split", "uid"], "left").select(
        "split", "uid",
        F.coalesce("users_sum", F.lit(-1)).cast("long").alias("users_sum"),
        F.coalesce("users_max", F.lit(-1)).cast("long").alias("users_max"),
        F.coalesce("users_mean", F.lit(-1.0)).alias("users_mean"),
    )


# --- row derivations -------------------------------------------------------

def _op_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.op_log(spark, data_dir)


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _op_rows(spark, data_dir).select("uid", "split", "day", "time", C.event_hour("time").alias("hour"))


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    h = C.event_hour("time")
    return _op_rows(spark, data_dir).select("uid", "split", "day", h.alias("hour"), C.day_part(h).alias("day_part"))


def geo_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _op_rows(spark, data_dir).select("uid", "split", "day", "geo_code", C.geo_region("geo_code").alias("geo_region"))


def geolocate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    located = with_coordinates(_op_rows(spark, data_dir).select("uid", "split", "day", "geo_code"))
    return located.select("uid", "split", "day", "geo_code", "latitude", "longitude")


def device_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _op_rows(spark, data_dir).select("uid", "split", "day", "device2", C.device_brand("device2").alias("brand"))


def major_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return _op_rows(spark, data_dir).select(
        "uid", "split", "day", "version", C.major_version("version").alias("major_version")
    )


def os_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _op_rows(spark, data_dir).select("uid", "split", "day", "os", C.category_text("os").alias("os_text"))


def sentinel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    mac = enrich.placeholder_value(op, "mac1")
    code3 = enrich.placeholder_value(op, "device_code3")
    flagged = enrich.with_flags(op, {
        "mac1_flag": ("mac1", mac), "mac2_flag": ("mac2", mac), "device_code3_flag": ("device_code3", code3),
    })
    return flagged.select("uid", "split", "day", "mac1_flag", "mac2_flag", "device_code3_flag")


def payment_sentinel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    mac = enrich.placeholder_value(_op_rows(spark, data_dir), "mac1")
    flagged = enrich.with_flags(T.tx_log(spark, data_dir), {
        "mac1_flag": ("mac1", mac), "bal_flag": ("bal", P.PLACEHOLDER_BALANCE),
    })
    return flagged.select("uid", "split", "mac1_flag", "bal_flag")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    out = enrich.enrich_events(op, enrich.placeholder_value(op, "mac1"))
    return out.select(
        "uid", "split", "day", "hour", "day_part", "geo_region", "latitude", "longitude", "brand",
        "major_version", "os_text", "mac1_flag", "mac2_flag",
    )


def bucket_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    vocab = encode.topk_values(op, {"device2": 35})
    keyed = op.select("uid", "split", "day", "device2", F.lit("device2").alias("attr"),
                      F.col("device2").alias("value"))
    return keyed.join(F.broadcast(vocab.select("attr", "value", "rank")), ["attr", "value"], "left").select(
        "uid", "split", "day", "device2",
        F.when(F.col("rank").isNotNull(), F.col("device2")).otherwise(F.lit(P.OTHER_BUCKET)).alias("bucket"),
    )


# --- profiles ---------------------------------------------------------------

def user_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_event_count(_op_rows(spark, data_dir))


def user_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_nonnull_counts(_op_rows(spark, data_dir), P.OP_IDENTIFIERS)


def user_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_distinct_counts(_op_rows(spark, data_dir), P.OP_DISTINCT)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequencies(_op_rows(spark, data_dir), ["mode", "device1", "device2", "version", "wifi", "ip1_sub"])


def _op_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    return op.withColumn("hour", C.event_hour("time")).withColumn("day_part", C.day_part("hour"))


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_counts(_op_categories(spark, data_dir), ["success", "os", "hour", "day_part"])


def payment_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = T.tx_log(spark, data_dir).withColumn("hour", C.event_hour("time")).withColumn("day_part", C.day_part("hour"))
    return profile.category_counts(
        tx, ["channel", "trans_type1", "trans_type2", "market_type", "amt_src1", "hour", "day_part"]
    )


def category_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_count_stats(
        profile.category_counts(_op_categories(spark, data_dir), ["success", "os", "hour", "day_part"])
    )


def hourly_activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_activity(_op_categories(spark, data_dir))


def geo_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.geo_spread(_op_rows(spark, data_dir))


def geo_daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.geo_daily_movement(_op_rows(spark, data_dir))


def payment_geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = T.tx_log(spark, data_dir)
    spread = profile.geo_spread(tx)
    daily = profile.geo_daily_movement(tx, stats=("mean",))
    return spread.join(daily, "uid").select(
        "uid", "lat_max", "lat_min", "lat_std", "lat_range", "lat_day_range_mean",
        "lon_max", "lon_min", "lon_std", "lon_range", "lon_day_range_mean",
    )


def activity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = T.user_tags(spark, data_dir).select("uid").unionByName(T.score_requests(spark, data_dir).select("uid"))
    ops = profile.user_event_count(_op_rows(spark, data_dir), "n_ops")
    txs = profile.user_event_count(T.tx_log(spark, data_dir), "n_txs")
    return profile.activity_balance(spine, ops, txs)


def join_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = T.user_tags(spark, data_dir).select("uid", F.lit(True).alias("labelled"))
    req = T.score_requests(spark, data_dir).select("uid", F.lit(False).alias("labelled"))
    spine = tags.unionByName(req).groupBy("uid").agg(F.max("labelled").alias("labelled"))
    ops = profile.user_event_count(_op_rows(spark, data_dir), "n_ops")
    txs = profile.user_event_count(T.tx_log(spark, data_dir), "n_txs")
    return spine.join(ops, "uid", "left").join(txs, "uid", "left").select(
        "uid", "labelled",
        F.coalesce("n_ops", F.lit(0)).cast("long").alias("n_ops"),
        F.coalesce("n_txs", F.lit(0)).cast("long").alias("n_txs"),
    )


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_ops"), F.countDistinct("device1").alias("nd_device1")
    )
    tx = T.tx_log(spark, data_dir).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_txs"), F.countDistinct("merchant").alias("nd_merchant")
    )
    return op.join(tx, "uid", "full").select("uid", "n_ops", "nd_device1", "n_txs", "nd_merchant")


def log_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each log column of the users to score has moved away from the training data."""
    skipped = ("day", "time")
    op = drift.column_drift(T.op_log(spark, data_dir), [c for c in P.OP_COLUMNS if c not in skipped])
    tx = drift.column_drift(T.tx_log(spark, data_dir), [c for c in P.TX_COLUMNS if c not in skipped])
    return op.select(F.lit("op_log").alias("log"), "*").unionByName(tx.select(F.lit("tx_log").alias("log"), "*"))


# --- vocabularies and encodings ---------------------------------------------

def topk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.topk_values(_op_rows(spark, data_dir), {"device2": 35}).select("value", "n", "rank")


def top_fraction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.top_fraction_values(_op_rows(spark, data_dir), "mode")


def join_shared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.shared_values(_op_rows(spark, data_dir), "wifi")


def shared_topk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.shared_topk_values(_op_rows(spark, data_dir), P.OP_SHARED_TOPK)


def _device2_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    return encode.topk_encode(op, encode.topk_values(op, {"device2": 35}), ["device2"])


def topk_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _device2_encoding(spark, data_dir).select("uid", "bucket", "n")


def topk_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.topk_stats(_device2_encoding(spark, data_dir)).select("uid", "mean_n", "max_n", "min_n", "range_n")


def topk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.topk_stats(_device2_encoding(spark, data_dir)).select(
        "uid", "other_ratio", (F.lit(1.0) - F.col("other_ratio")).alias("known_ratio")
    )


def topk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir).withColumn("brand", C.device_brand("device2"))
    return encode.topk_profile(op, encode.topk_values(op, P.OP_TOPK), list(P.OP_TOPK))


def payment_topk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = T.tx_log(spark, data_dir).withColumn("brand", C.device_brand("device2"))
    return encode.topk_profile(tx, encode.topk_values(tx, P.TX_TOPK), list(P.TX_TOPK))


def shared_topk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    op = _op_rows(spark, data_dir)
    return encode.topk_profile(op, encode.shared_topk_values(op, P.OP_SHARED_TOPK), list(P.OP_SHARED_TOPK))


# --- scores: ranking, metric, blend -------------------------------------------

def _labelled_scores(spark: SparkSession, data_dir: str, model: str | None = "graph") -> DataFrame:
    scores = T.model_scores(spark, data_dir)
    if model:
        scores = scores.where(F.col("model") == model)
    return scores.join(T.user_tags(spark, data_dir), "uid")


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_scores(_labelled_scores(spark, data_dir)).select("uid", "score", "tag", "rank")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_labelled_scores(spark, data_dir)).select("uid", "rank", "tp", "fp", "tpr", "fpr")


def tpr_at_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tpr_at_fpr(metrics.roc_curve(_labelled_scores(spark, data_dir)))


def weighted_tpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_tpr(metrics.roc_curve(_labelled_scores(spark, data_dir)))


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality(_labelled_scores(spark, data_dir, model=None))


def _quality(scored: DataFrame) -> DataFrame:
    """Users, risky users and weighted TPR per ``model`` of labelled scores."""
    wt = metrics.weighted_tpr(metrics.roc_curve(scored, within=["model"]), within=["model"])
    counts = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum(F.col("tag").cast("long")).alias("n_positive")
    )
    return counts.join(wt, "model").select("model", "n_users", "n_positive", "weighted_tpr")


def blend_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted TPR of the blend and of each model alone, on the labelled users that both models scored."""
    tags = T.user_tags(spark, data_dir).select("uid", "tag")
    scores = T.model_scores(spark, data_dir).join(tags, "uid", "left_semi")
    aligned = written(blend.align_score_means(blend.join_model_scores(scores)), "blend_quality")
    each = aligned.join(blend.geometric_blend(aligned), "uid").join(tags, "uid").select(
        "uid", "tag", F.expr("stack(3, 'behaviour', s1, 'graph', s2, 'blend', blend) AS (model, score)"))
    return _quality(each)


def _requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = T.model_scores(spark, data_dir).join(T.score_requests(spark, data_dir).select("uid"), "uid", "left_semi")
    return blend.join_model_scores(scores)


def join_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores side by side; users that only one model scored are counted in a report."""
    paired = blend.join_model_scores(T.model_scores(spark, data_dir))
    blend.single_model_report(paired).write.json(f"{job_dir(spark, 'model_scores')}/missing_report")
    return paired


def align_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return blend.align_score_means(_requested_pairs(spark, data_dir))


def geometric_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return blend.geometric_blend(blend.align_score_means(_requested_pairs(spark, data_dir)))


def shared_risk_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identifier values that each user to score shares with known risky accounts."""
    return evidence.shared_risk(
        [T.op_log(spark, data_dir), T.tx_log(spark, data_dir)], P.EVIDENCE_COLUMNS, T.user_tags(spark, data_dir), T.score_requests(spark, data_dir))


def payment_device_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the user of each payment has known its device, and how many devices came before it."""
    return evidence.device_ages(
        T.tx_log(spark, data_dir), T.op_log(spark, data_dir), ["uid", "split", "day", "time", "device1", "trans_amt"])


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support questions and their answers as trees, the answers to each message ranked by score."""
    return threads.reply_trees(spark.read.parquet(T.table_path(data_dir, "messages")))
