"""Cases that only show on larger tables or with unusual text."""

import random

from pyspark.sql import functions as F

from riskweave.functions import columns as C
from riskweave.functions.geohash import valid_geohash
from riskweave.operators.ranking import global_rank
from riskweave.plans import features


def test_ranks_of_a_table_larger_than_the_range_sample(spark):
    n = 300_000
    rows = spark.range(n).withColumn("score", F.pmod(F.xxhash64("id"), F.lit(1000))).withColumn("extra", F.rand(1))
    ranked = global_rank(rows, [F.desc("score"), F.asc("id")], n_ranges=8)
    found = ranked.select("id", "score", "rank").toPandas().sort_values(["score", "id"], ascending=[False, True])
    assert (found["rank"].to_numpy() == range(1, n + 1)).all()


def test_every_category_is_a_feature(spark):
    events = spark.createDataFrame([(u, f"c{u % 300}") for u in range(900)], "uid long, channel string")
    names = {r.feature for r in features._category_block(events, ["channel"], "tx").select("feature").distinct().collect()}
    assert len([n for n in names if "_cat_" in n]) == 300


def test_line_breaks_are_not_ignored(spark):
    rows = spark.createDataFrame([("9q8y", "10:00:00"), ("9q8y\n", "10:00:00\n")], "geo_code string, time string")
    assert [tuple(r) for r in rows.select(valid_geohash(), C.well_formed_time()).collect()] == [(True, True), (False, False)]
