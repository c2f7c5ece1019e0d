"""From raw documents to the token ids of a training mix.

Each stage gets the documents that the stage before has kept. ``run`` writes
the result of every stage to the shared folder and reads it back, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import bpe, exact_copies, jobs, mixing, near_copies, toxicity
from riskweave.llm.texts import ROW, numbered
from riskweave.session import written


#: Columns that the stages read.
READ = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads in one, ``rest``, so that none can clash with a stage's own."""
    return docs.select(*READ, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in READ]).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*READ, "rest.*").select([F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language; the network learns from the labelled ones.

    A null text counts as empty, and stays unless empty texts are toxic.
    """
    network = toxicity.fit(docs, jobs.table(spark, data_dir, "labels"))
    return unpacked(toxicity.score(packed(docs), network).filter(~F.col("toxic")), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, letter case aside: the one with the largest identifier.

    All null and empty texts are copies of each other.
    """
    rows = written(numbered(packed(docs)), "pipeline")
    return unpacked(rows.join(exact_copies.find_copies(rows).filter("kept").select(ROW), ROW, "left_semi"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest identifier.

    Texts without a word, null ones included, are near copies of each other.
    """
    rows = written(numbered(packed(docs)), "pipeline")
    return unpacked(rows.join(near_copies.find_near_copies(rows).filter("kept").select(ROW), ROW, "left_semi"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix has it. Texts without a word are in no mix."""
    rows = written(numbered(packed(docs)), "pipeline")
    copies = mixing.mix(rows).filter("copies > 0").select(ROW, "copies")
    repeated = rows.join(copies, ROW).select(*READ, "rest", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return unpacked(repeated, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encode(docs, jobs.rank_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return docs
