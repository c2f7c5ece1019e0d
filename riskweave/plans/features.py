"""Per-user feature tables for the two models.

Graph features come as rows of numbers, one for each column and column pair of
a user, and are read by their place. Behaviour features are produced in long
form, ``uid + (feature, value)``, and pivoted once at the end against an
explicit list of names. The plans therefore have a fixed number of joins
however many features there are.

* graph features: per split and user, identifier degrees, fan-outs and
  pair-user sums of both logs; a spine user without rows gets -1;
* behaviour features: per user over both splits, category pivots and
  count statistics, shared top-K encodings, identifier popularity,
  geography and activity counts; missing values are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import presets as P
from riskweave.functions import columns as C
from riskweave.operators import encode, enrich, graph, profile
from riskweave.operators.partitioning import partitions_of, together
from riskweave.session import ensure_checkpoint_dir, written
from riskweave.sources import tables as T

UID, SPLIT = "uid", "split"

# Numbers in a partition of wide rows, each row with one for every feature.
WIDE_PLACES = 2_000_000


def _long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str) -> DataFrame:
    """Wide per-user columns to (keys, feature, value)."""
    parts = ", ".join(f"'{prefix}{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.select(*keys, F.expr(f"stack({len(cols)}, {parts}) AS (feature, value)"))


def _long_stats(df: DataFrame, keys: Sequence[str], name: Column, stats: Sequence[str], prefix: str) -> DataFrame:
    """Long per-user statistics (one row per name) to (keys, feature, value)."""
    arr = F.array(*[
        F.struct(F.concat(F.lit(prefix), name, F.lit(f"_{s}")).alias("feature"), F.col(s).cast("double").alias("value"))
        for s in stats
    ])
    return df.select(*keys, F.inline(arr))


def _pivot(long: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One wide row for each of ``keys``, made where its numbers have been dealt to.

    A wide row has a place for every name, so partitions are sized by the
    places of their rows.
    """
    places = long.select(*keys).distinct().count() * len(names)
    dealt = together(long, keys, partitions_of(places, long.sparkSession, WIDE_PLACES))
    return dealt.groupBy(*keys).pivot("feature", list(names)).agg(F.first("value"))


# --- graph features ------------------------------------------------------------

def _graph_columns(log: str) -> tuple[list[str], list[str], list[tuple[str, str]]]:
    """Columns with distinct counts, identifier columns and column pairs of a log."""
    if log == "op":
        return P.OP_DISTINCT, P.OP_IDENTIFIERS, P.OP_PAIRS
    return P.TX_DISTINCT, P.TX_IDENTIFIERS, P.TX_ALL_PAIRS


def graph_feature_slots(log: str) -> dict[str, tuple[int, int, float]]:
    """Where each graph feature stands: its row among a user's rows, its place in that row, and its value if the user has none.

    There is a row for each column, and one for each unordered column pair.
    """
    distinct, ids, pairs = _graph_columns(log)
    columns = list(dict.fromkeys([*distinct, *ids]))
    slots = {f"{log}_nd_{c}": (columns.index(c), 0, 0.0) for c in distinct}
    slots |= {f"{log}_n_{c}": (columns.index(c), 1, 0.0) for c in ids}
    stats = (("events_sum", 0.0), ("users_sum", 0.0), ("users_max", -1.0), ("users_mean", -1.0))
    slots |= {f"{log}_{c}_{s}": (columns.index(c), 2 + i, none) for c in ids for i, (s, none) in enumerate(stats)}
    pair_rows = {frozenset(pair): len(columns) + i for i, pair in enumerate(graph.canonical_pairs(pairs))}
    for a, b in pairs:
        first = 6 + 3 * ids.index(b)
        slots |= {f"{log}_{a}_{b}_{s}": (columns.index(a), first + i, none) for i, (s, none) in enumerate((("fan_sum", 0.0), ("fan_max", -1.0), ("fan_mean", -1.0)))}
        slots[f"{log}_{a}_{b}_pair_users_sum"] = (pair_rows[frozenset((a, b))], 0, 0.0)
    return slots


def graph_feature_rows(events: DataFrame, log: str) -> DataFrame:
    """(split, uid, slot, numbers): the graph features of one log, a row for each column and column pair that a user has values in.

    A row without numbers (slot -1) says that the user is in the log.
    """
    distinct, ids, pairs = _graph_columns(log)
    columns = list(dict.fromkeys([*distinct, *ids]))
    found = graph.counted_links(events, pairs, ids, columns)
    counts = found.values.groupBy(SPLIT, UID, "attr").agg(F.count("*").alias("nd"), F.sum("n").alias("n"))
    rolled = graph.user_value_rollup(graph.linked_values(found, ids, pairs, ids), len(ids))
    per_column = counts.join(rolled, [SPLIT, UID, "attr"], "left")
    numbers = [c for c in per_column.columns if c not in (SPLIT, UID, "attr")]
    slot = (F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("attr")) - 1).cast("int").alias("slot")
    per_column = per_column.select(SPLIT, UID, slot, F.array(*[F.col(c).cast("double") for c in numbers]).alias("numbers"))
    per_pair = graph.pair_user_sums(found).select(
        SPLIT, UID, (F.col("pair") + len(columns)).alias("slot"), F.array(F.col("n").cast("double")).alias("numbers"))
    present = events.select(SPLIT, UID).distinct().select(SPLIT, UID, F.lit(-1).alias("slot"), F.array().cast("array<double>").alias("numbers"))
    return per_column.unionByName(per_pair).unionByName(present)


def spine_by_split(labelled: DataFrame, to_score: DataFrame) -> DataFrame:
    """Labelled users in the train split, users to score in the test split."""
    return (
        labelled.select(UID, F.lit(P.TRAIN).alias(SPLIT))
        .unionByName(to_score.select(UID, F.lit(P.TEST).alias(SPLIT)))
        .distinct()
    )


def graph_feature_vectors(op: DataFrame, tx: DataFrame, spine: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per spine (split, uid) with all graph features in one array, ``numbers``, and the features' names.

    A user's rows of both logs meet once, and each feature is read from its
    place in them. Without events in a log, its features are -1.
    """
    apart = 1000  # more than the rows of one log
    rows = graph_feature_rows(op, "op").unionByName(graph_feature_rows(tx, "tx").withColumn("slot", F.col("slot") + apart))
    found = rows.groupBy(SPLIT, UID).agg(F.map_from_entries(F.collect_list(F.struct("slot", "numbers"))).alias("rows"))
    slots = {name: (first + slot, place, none, first - 1) for log, first in (("op", 0), ("tx", apart))
             for name, (slot, place, none) in graph_feature_slots(log).items()}
    # One constant list that is walked for every user; as text, since hundreds of column objects take seconds to make.
    wanted = ", ".join(f"struct({slot} AS slot, {place} AS place, {none}D AS none, {log} AS log)" for slot, place, none, log in slots.values())
    number = "coalesce(get(try_element_at(rows, w.slot), w.place), if(map_contains_key(rows, w.log), w.none, -1D))"
    joined = spine.select(SPLIT, UID).join(found, [SPLIT, UID], "left")
    return joined.select(SPLIT, UID, F.expr(f"transform(array({wanted}), w -> {number})").alias("numbers")), list(slots)


def graph_feature_table(op: DataFrame, tx: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per spine (split, uid) with the 883 graph features; missing is -1."""
    vectors, names = graph_feature_vectors(op, tx, spine)
    return written(vectors, "graph-features").selectExpr(SPLIT, UID, *[f"numbers[{i}] AS `{n}`" for i, n in enumerate(names)])


def graph_feature_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both logs and the spine by split."""
    spine = spine_by_split(T.user_tags(spark, data_dir), T.score_requests(spark, data_dir))
    return T.op_log(spark, data_dir), T.tx_log(spark, data_dir), spine


def graph_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph features of all users to train on or to score, one column each."""
    return graph_feature_table(*graph_feature_inputs(spark, data_dir))


# --- behaviour features ----------------------------------------------------------

def _enriched_op(op: DataFrame) -> DataFrame:
    mac = enrich.placeholder_value(op, "mac1")
    code3 = enrich.placeholder_value(op, "device_code3")
    ev = op.withColumn("hour", C.event_hour("time")).withColumn("day_part", C.day_part("hour"))
    ev = ev.withColumn("brand", C.device_brand("device2"))
    return enrich.with_flags(ev, {"mac1_flag": ("mac1", mac), "mac2_flag": ("mac2", mac),
                                  "device_code3_flag": ("device_code3", code3)})


def _enriched_tx(tx: DataFrame, op: DataFrame) -> DataFrame:
    mac = enrich.placeholder_value(op, "mac1")
    ev = tx.withColumn("hour", C.event_hour("time")).withColumn("day_part", C.day_part("hour"))
    ev = ev.withColumn("brand", C.device_brand("device2"))
    return enrich.with_flags(ev, {"mac1_flag": ("mac1", mac), "bal_flag": ("bal", P.PLACEHOLDER_BALANCE)})


def _category_block(events: DataFrame, columns: Sequence[str], log: str) -> DataFrame:
    """Category counts per user, one feature for every value, named by the value's frequency rank."""
    counts = profile.category_counts(events, columns)
    ranked = counts.join(encode.ranked_values(events, columns).select("attr", "value", "rank"), ["attr", "value"])
    cat = ranked.select(
        UID, F.concat(F.lit(f"{log}_cat_"), F.col("attr"), F.lit("_v"), F.col("rank").cast("string")).alias("feature"),
        F.col("n").cast("double").alias("value"))
    stats = _long_stats(profile.category_count_stats(counts), [UID], F.col("attr"),
                        ["mean_n", "std_n", "max_n", "min_n", "median_n", "range_n"], f"{log}_catstat_")
    return cat.unionByName(stats)


def _shared_topk_block(events: DataFrame, ks: dict, log: str) -> DataFrame:
    vocab = encode.shared_topk_values(events, ks)
    enc = encode.topk_encode(events, vocab, list(ks))
    slot = F.when(F.col("rank").isNotNull(), F.concat(F.lit("top"), F.col("rank").cast("string"))).otherwise(F.lit("other"))
    counts = enc.select(UID, F.concat(F.lit(f"{log}_shared_"), F.col("attr"), F.lit("_"), slot).alias("feature"),
                        F.col("n").cast("double").alias("value"))
    stats = encode.topk_stats(enc).withColumn("known_ratio", 1 - F.col("other_ratio"))
    return counts.unionByName(_long_stats(stats, [UID], F.col("attr"),
                                          ["mean_n", "max_n", "min_n", "range_n", "other_ratio", "known_ratio"],
                                          f"{log}_shared_"))


def _popularity_block(events: DataFrame, columns: Sequence[str], log: str) -> DataFrame:
    found = profile.popularity_profile(events, columns)
    number = lambda name, value: F.struct(name.alias("feature"), F.col(value).cast("double").alias("value"))
    stats = [number(F.concat(F.lit(f"{log}_"), "attr", F.lit(f"_{s}")), s) for s in ("pop_max", "pop_mean", "pop_std", "pop_median")]
    return found.select(UID, F.inline(F.array(*stats, number(F.concat(F.lit(f"{log}_mode_"), "attr"), "pop_mode"))))


def _geo_block(events: DataFrame, log: str) -> DataFrame:
    spread = profile.geo_spread(events)
    daily = profile.geo_daily_movement(events)
    s_cols = [c for c in spread.columns if c != UID]
    d_cols = [c for c in daily.columns if c != UID]
    return _long(spread, [UID], s_cols, f"{log}_").unionByName(_long(daily, [UID], d_cols, f"{log}_"))


def behaviour_features_long(op: DataFrame, tx: DataFrame, spine: DataFrame) -> DataFrame:
    """(uid, feature, value) of every behaviour feature."""
    eop, etx = _enriched_op(op), _enriched_tx(tx, op)
    ops = profile.user_event_count(op, "n_ops")
    txs = profile.user_event_count(tx, "n_txs")
    activity = profile.activity_balance(spine, ops, txs)
    counts = spine.select(UID).distinct().join(ops, UID, "left").join(txs, UID, "left")
    blocks = [
        _category_block(eop, P.OP_CATEGORIES, "op"),
        _category_block(etx, P.TX_CATEGORIES, "tx"),
        _shared_topk_block(eop, P.OP_SHARED_TOPK, "op"),
        _shared_topk_block(etx, P.TX_SHARED_TOPK, "tx"),
        _popularity_block(op, P.OP_POPULARITY, "op"),
        _popularity_block(tx, P.TX_POPULARITY, "tx"),
        _geo_block(op, "op"),
        _geo_block(tx, "tx"),
        _long(activity, [UID], ["ops_minus_txs", "ops_to_txs"], "act_"),
        _long(counts, [UID], ["n_ops", "n_txs"], "act_"),
    ]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def behaviour_feature_table(op: DataFrame, tx: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per spine user with every behaviour feature; missing values are 0.

    The feature names come from the data (category values, vocabularies).
    The list read back to the driver has one name per column of the result;
    scoring a user with no events gives all zeros.
    """
    users = spine.select(UID).distinct()
    # Computed once: the feature names are read from it and it is then pivoted.
    ensure_checkpoint_dir(spine.sparkSession)
    long = behaviour_features_long(op, tx, users).join(users, UID, "left_semi").checkpoint()
    names = sorted(r.feature for r in long.select("feature").distinct().collect())
    return users.join(_pivot(long, [UID], names), UID, "left").selectExpr(UID, *[f"coalesce(`{n}`, 0D) AS `{n}`" for n in names])


def behaviour_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = T.user_tags(spark, data_dir).select(UID).unionByName(T.score_requests(spark, data_dir).select(UID))
    return behaviour_feature_table(T.op_log(spark, data_dir), T.tx_log(spark, data_dir), spine)


def categorical_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pivots, count statistics and shared top-K profiles of both logs, one wide row per user."""
    op, tx = T.op_log(spark, data_dir), T.tx_log(spark, data_dir)
    eop, etx = _enriched_op(op), _enriched_tx(tx, op)
    long = (
        _category_block(eop, P.OP_CATEGORIES, "op").unionByName(_category_block(etx, P.TX_CATEGORIES, "tx"))
        .unionByName(_shared_topk_block(eop, P.OP_SHARED_TOPK, "op"))
        .unionByName(_shared_topk_block(etx, P.TX_SHARED_TOPK, "tx"))
    )
    ensure_checkpoint_dir(spark)
    long = long.checkpoint()
    names = sorted(r.feature for r in long.select("feature").distinct().collect())
    return _pivot(long, [UID], names).selectExpr(UID, *[f"coalesce(`{n}`, 0D) AS `{n}`" for n in names])
