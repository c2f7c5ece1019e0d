"""Small tables for the tests of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Empty, null, very long, repeated and unusual texts.
ODD_TEXTS = [
    (1, "One two three four five six seven."), (2, "one two three four five six seven."), (3, None), (4, ""),
    (5, " \t\n "), (6, "word " * 30_000), (7, "é à 日本語 \U0001f600  x y"), (7, "é à 日本語 \U0001f600  x y"),
    (8, "One two three four five six eight."), (None, "no identifier"), (9, "a"), (9, "another text with the same id"),
    (10, "x" * 100_000),
]


def documents(spark: SparkSession, rows: list[tuple], **more) -> DataFrame:
    """Documents with extra columns whose names operators use themselves."""
    lang, source = more.get("lang", "en"), more.get("source", "s")
    full = [(i, text, lang, source, len(text or ""), "extra", 0.5, True) for i, text in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, digest string, score double, kept boolean")
