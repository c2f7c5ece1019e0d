"""Connected components of a graph given as links.

In each round every node points at the neighbour with the smallest hash
(or at itself), and links move to what their ends point at. Hashes make
long chains in the order of the identifiers shrink like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import written


def components(links: DataFrame) -> DataFrame:
    """``component`` (one of its nodes) of every ``node`` in ``links`` (a, b: long)."""
    edges = written(links.select("a", "b"), "components")
    steps = []
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hashed = lambda name: F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("node"))
        step = written(
            both.groupBy("a").agg(F.least(F.min(hashed("b")), hashed("a"))["node"].alias("to"))
            .select(F.col("a").alias("node"), "to"), "components")
        steps.append(step)
        at = lambda name: step.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        edges = written(
            edges.join(at("a"), "a").join(at("b"), "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .filter("a <> b").distinct(), "components")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("to", "component")
    while steps:
        step = steps.pop()
        later = found.select(F.col("node").alias("to"), "component")
        found = step.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
        found = written(found, "components")
    return found
