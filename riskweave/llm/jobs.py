"""Corpus jobs over a folder that holds the tables as Parquet.

Each takes the session and the folder; most read ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    bpe, exact_copies, filter_audit, language_model, mixing, near_copies, quality, quality_classifier,
    repeats, toxicity, url_filter,
)
from riskweave.llm.texts import ROW


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests that show its ids and their exact round trip."""
    return bpe.token_digests(table(spark, data_dir, "documents"), rank_file())


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return near_copies.find_near_copies(table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a network fitted on the labelled ones."""
    return toxicity.document_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources at weights 1, 2, 3 takes of every document."""
    return mixing.mix(table(spark, data_dir, "documents")).drop(ROW)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every text stays, the one with the largest identifier."""
    return exact_copies.find_copies(table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distance from its language and verdict for every document."""
    return quality.judge(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("class_distance", 6).alias("class_distance"), F.round("word_distance", 6).alias("word_distance"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by the recurrent model."""
    return language_model.score_texts(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses if passages of 50 bytes stay only in the first document that has them."""
    return repeats.removal_digests(table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each order, by language."""
    return filter_audit.audit_orders(filter_audit.failure_cells(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, by a discriminant fitted on the labelled ones."""
    return quality_classifier.document_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
