"""Mixing sources to target weights in blocks of equal length.

The mix is as long as the corpus. It is made of blocks of ``block_words``
words, which Sainte-Laguë apportionment gives to the sources by their
targets, and then to the shards of a source by their lengths: each block
goes where target / (2 * blocks so far + 1) is highest. In a shard the
documents stand in a seeded order, and the mix takes the shard's first
blocks, starting over when it wants more than there is.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.texts import ROW, as_bytes, map_batches, numbered
from riskweave.session import written

#: Words of a shard, about; a shard is put in order by one task.
SHARD_WORDS = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """``target`` words of each ``source`` from its ``source_size``.

    Sources in the order of their names, null last, get ``weights`` in turn.
    Targets stop at ``most_repeats`` times the size, and what is over goes to
    the others by weight. The sources that stop are those with the smallest
    limit per weight, so one pass in that order finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
        .withColumn("limit", most_repeats * F.col("source_size"))
    )
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    share = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    stopped = limited.withColumn("stops", share * F.col("weight") > F.col("limit")).withColumn("total", total)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("limit"))).over(everything), F.lit(0))
    free = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(everything)
    return stopped.select(
        "source", "source_size", "total",
        F.when(F.col("stops"), F.col("limit").cast("double")).otherwise(rest * F.col("weight") / free).alias("target"))


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
    """``parties`` with ``won``: how many of ``seats`` go to each by the highest quotients votes / (2 n + 1).

    Each group of ``within`` shares out its own seats. A party's seats differ
    from its exact share by less than that share of half the number of
    parties, plus one, so only quotients that near have to be ranked.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(group)), F.lit(0.0))
    near = F.ceil(share * F.count("*").over(group) / 2).cast("long") + 1
    exact = F.floor(share * F.col(seats)).cast("long")
    certain = parties.withColumn("certain", F.greatest(exact - near, F.lit(0).cast("long"))).withColumn("most", exact + near)
    open_seats = certain.withColumn("open", F.col(seats) - F.sum("certain").over(group))
    ranked = open_seats.withColumn("seat", F.explode(F.sequence("certain", "most"))).withColumn(
        "place", F.row_number().over(group.orderBy(
            (F.col(votes) / (2 * F.col("seat") + 1)).desc(), *(F.col(c).asc_nulls_last() for c in order), "seat")))
    won = F.first("certain") + F.sum((F.col("place") <= F.col("open")).cast("long"))
    return ranked.groupBy(*parties.columns).agg(F.when(F.col(votes) > 0, won).otherwise(0).alias("won"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, block_words: int = 32, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What a mix takes of every document: one row per document, in any case.

    Columns: the row number, ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of the source), ``taken``
    (words taken, repeats counted) and ``copies`` (the same in whole
    documents, to the nearest). A text without words is never taken. The
    same rows and seed give the same mix.
    """
    def measure(batch: pa.RecordBatch) -> dict:
        return {ROW: batch.column(0), "doc_id": batch.column(1), "source": batch.column(2),
                "size": pa.array([len(text.split()) for text in as_bytes(batch.column(3))], pa.int64())}

    rows = numbered(docs).select(ROW, F.col(id_col).cast("long"), F.col(source_col).cast("string"), text_col)
    sizes = written(map_batches(rows, measure, f"{ROW} long, doc_id long, source string, size long"), "mixing")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(by_source, weights, most_repeats).withColumn("blocks", F.round(F.col("total") / block_words).cast("long"))
    targets = written(apportion(targets, "target", "blocks", order=["source"]).withColumnRenamed("won", "source_blocks"), "mixing")

    same = sizes["source"].eqNullSafe(targets["source"])
    mixed = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = sizes.join(targets.hint("broadcast") if targets.count() <= 10_000 else targets, same).select(
        sizes["*"], "source_size", "target", "source_blocks",
        F.pmod(mixed, F.ceil(F.col("source_size") / SHARD_WORDS) + 1).alias("shard"))
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, "shard_size", "source_blocks", within=["source"], order=["shard"]).select(
        F.col("source").alias("of"), F.col("shard").alias("of_shard"), "shard_size",
        F.least(F.col("won") * block_words, most_repeats * F.col("shard_size")).alias("quota"))
    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size", ROW)
    start = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    whole = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(0)
    part = F.col("quota") - F.col("whole") * F.col("shard_size") - F.col("start")
    taken = F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part))
    return (
        placed.withColumn("start", start)
        .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))
        .withColumn("whole", whole).withColumn("taken", taken.cast("long"))
        .select(ROW, "doc_id", "source", "size", "source_size", "target", "taken",
                F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("copies"))
    )
