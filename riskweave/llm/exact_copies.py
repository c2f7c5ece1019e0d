"""Exact copies of texts, found by merging sorted runs of digests.

Each partition of the corpus makes one run: its distinct digests in order,
each with the copy to keep and the number of copies. In every round
``FAN_IN`` neighbouring runs are merged into one, and equal digests leave one
entry, until a single run is left. All tasks share the merging of a run, each
for some of the digests. A text that fills a third of the corpus is one entry
per run and never a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import ROW, as_bytes, map_batches, numbered
from riskweave.session import written

#: Runs that are merged into one in a round.
FAN_IN = 16


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 and byte length of every text in lower case (A-Z only), by row number."""

    def compute(batch: pa.RecordBatch) -> dict:
        texts = [text.lower() for text in as_bytes(batch.column(2))]
        return {ROW: batch.column(0), "doc_id": batch.column(1),
                "digest": pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                "n_bytes": pa.array(map(len, texts), pa.int64())}

    rows = numbered(docs).select(ROW, F.col(id_col).cast("long").alias("doc_id"), text_col)
    return map_batches(rows, compute, f"{ROW} long, doc_id long, digest binary, n_bytes long")


def first_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of each row of neighbours with the same run, digest and text length, with the sum of their ``copies``."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.concat_batches([last, batch])
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, bool)
        before, after = batch.slice(0, batch.num_rows - 1), batch.slice(1)
        new[1:] = np.any([pc.not_equal(before[key], after[key]).to_numpy(zero_copy_only=False) for key in ("run", "digest", "n_bytes")], axis=0)
        at = np.flatnonzero(new)
        copies = pa.array(np.add.reduceat(batch["copies"].to_numpy(), at))
        found = batch.take(pa.array(at)).set_column(batch.schema.get_field_index("copies"), batch.schema.field("copies"), copies)
        # The next batch may go on with the last entry.
        last = found.slice(found.num_rows - 1)
        yield found.slice(0, found.num_rows - 1)
    if last is not None:
        yield last


def merge_runs(rows: DataFrame, keep: str = "largest") -> DataFrame:
    """One entry per digest: ``keep_id`` and ``keep_row`` (identifier and row number of the copy to keep) and ``copies``.

    Entries merge if digest and text length agree. Equal identifiers are told
    apart by their row numbers; null counts as smaller than any identifier.
    """
    order = {"largest": F.desc, "smallest": F.asc}[keep]
    n_runs = rows.rdd.getNumPartitions()
    runs = rows.select(F.spark_partition_id().alias("run"), "digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                       F.col(ROW).alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    in_order = lambda df: df.sortWithinPartitions("run", "digest", "n_bytes", order("keep_id"), order("keep_row")).mapInArrow(first_of_equals, df.schema)
    runs = in_order(runs)
    while n_runs > 1:
        n_runs = -(-n_runs // FAN_IN)
        runs = in_order(runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).repartition("run", "digest"))
    return runs.drop("run")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """Which copy of every text stays: one row per document, dropped ones too.

    Texts are equal if they agree after lower-casing A-Z; a null text is an
    empty one. Columns: the row number, ``doc_id``, ``keep_id`` (the copy that
    stays), ``group_size``, ``kept`` and ``text_sha256``. If rows repeat with
    the same identifier, exactly one of them is kept.
    """
    rows = written(digests(docs, id_col, text_col), "exact-copies")
    merged = written(merge_runs(rows, keep), "exact-copies")
    return rows.join(merged, ["digest", "n_bytes"]).select(
        ROW, "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col(ROW) == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
