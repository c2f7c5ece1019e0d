"""Near copies of texts: SimHash fingerprints linked by covering bit masks.

Each of the 64 bit positions gets a non-zero vector of ``distance + 1`` bits.
For every non-zero vector v, a mask holds the positions whose vector has an
odd product with v. Up to ``distance`` differing bits never span all
vectors, so some v is orthogonal to all of them, and under its mask the two
fingerprints are equal: no pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import ROW, as_bytes, map_batches, numbered
from riskweave.operators.components import components
from riskweave.session import written

#: Buckets with more distinct fingerprints are linked through shared neighbours instead of by comparison.
COMPARED_BUCKET = 4096


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of the lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64, n)
    bits = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        bits += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def covering_masks(distance: int) -> list[int]:
    """Masks under which any two fingerprints within ``distance`` bits agree at least once."""
    vectors = range(1, 1 << (distance + 1))
    return [sum(1 << bit for bit in range(64) if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, distance: int = 3, compared_bucket: int = COMPARED_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Not every close pair is listed, but each is connected through listed
    links of close pairs.
    """
    keyed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(distance))))
        .alias("mask", "key"),
    )
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = written(keyed.join(sizes, ["mask", "key"]), "near-copies")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([left, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.any(np.diff(rows[:2], axis=1, prepend=rows[:2, :1] - 1), axis=0))
            yield from _bucket_links(rows[2], starts, distance)
            left = rows[:, starts[-1]:] if len(starts) else rows
        yield from _bucket_links(left[2], np.array([0, left.shape[1]]), distance)

    small = (
        buckets.filter(F.col("size") <= compared_bucket).select("mask", "key", "fingerprint")
        .repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(compare, "a long, b long")
    )
    large = buckets.filter(F.col("size") > compared_bucket).select("fingerprint").distinct()
    return small.unionByName(_neighbour_links(large, distance)).distinct()


def _bucket_links(values: np.ndarray, starts: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets that begin at ``starts``, but for the last start, where an open bucket begins."""
    a, b = [], []
    for start, stop in zip(starts[:-1], starts[1:], strict=True):
        waiting = values[start:stop]
        # Breadth first: each fingerprint is linked once, to the one that reached it.
        while len(waiting):
            reached, waiting = waiting[:1], waiting[1:]
            while len(reached) and len(waiting):
                close = np.bitwise_count((waiting ^ reached[0]).view(np.uint64)) <= distance
                found, waiting = waiting[close], waiting[~close]
                a.append(np.full(len(found), reached[0]))
                b.append(found)
                reached = np.concatenate([reached[1:], found])
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, in time proportional to their number.

    Two fingerprints within the distance share a neighbour that is at most
    ``distance // 2`` bits from one and the rest from the other. All those
    around a neighbour are linked to the smallest one that is near it. A
    neighbour has at most as many around it as there are bit patterns.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [sum(1 << bit for bit in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    n_near = sum(1 for flip in flips if flip.bit_count() <= near)
    patterns = np.array([_signed(flip) for flip in flips], np.int64)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for some in np.array_split(values, len(values) // 256 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((some[:, None] ^ patterns).ravel()), pa.array(np.repeat(some, len(patterns))),
                     pa.array(np.tile(np.arange(len(patterns)) < n_near, len(some)))], names=["at", "b", "near"])

    return (
        prints.mapInArrow(around, "at long, b long, near boolean")
        .groupBy("at").agg(F.min(F.when(F.col("near"), F.col("b"))).alias("a"), F.collect_list("b").alias("all"))
        .filter("a is not null and size(all) > 1")
        .select("a", F.explode("all").alias("b")).filter("a <> b")
    )


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     distance: int = 3, compared_bucket: int = COMPARED_BUCKET) -> DataFrame:
    """Groups of near copies: one row per document.

    Texts are linked if their fingerprints differ in ``distance`` bits or
    fewer. Columns: the row number, ``doc_id``, ``fingerprint`` (hex),
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (true for one document of each group). Null and empty texts have
    fingerprint 0 and are linked like others. Null identifiers come last.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(text, shingle_words) for text in as_bytes(batch.column(2))], np.uint64)
        return {ROW: batch.column(0), "doc_id": batch.column(1), "fingerprint": pa.array(found.view(np.int64))}

    rows = numbered(docs).select(ROW, F.col(id_col).cast("long").alias("doc_id"), text_col)
    rows = written(map_batches(rows, compute, f"{ROW} long, doc_id long, fingerprint long"), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW))
    prints = written(rows.groupBy("fingerprint").agg(first.alias("first")), "near-copies")
    groups = components(links(prints, distance, compared_bucket))
    grouped = written(prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "near-copies")
    # A component can hold a large share of all fingerprints; its first document is found by partial minimums.
    smallest = written(grouped.groupBy("component").agg(F.min("first").alias("first")), "near-copies")
    firsts = grouped.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "first")
    return rows.join(firsts, "fingerprint").select(
        ROW, "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))
