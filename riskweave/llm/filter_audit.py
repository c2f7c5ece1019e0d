"""How filters that drop documents overlap, in every order in which they can be applied.

Each document becomes a bit mask of the filters it fails, and documents with
equal masks are counted together, so all further work is on at most 32 cells
for each part of the corpus. A recursive query then extends the orders by one
filter at a time: it carries the filters applied so far as bits, and every
level reads from the cells what its last filter removes.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import as_bytes, map_batches
from riskweave.session import written

#: Filters by bit: short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"
COPY = 16
UPPER, SYMBOLS, CONTINUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|", bytes(range(0x80, 0xC0))
#: Setting that ends recursive queries with more rows.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: One row per part and order of some filters, with what the last of them does.
ORDERS = """
WITH RECURSIVE orders (part, filter_order, step, filter, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
    UNION ALL
    SELECT o.part, concat(o.filter_order, f.filter), o.step + 1, f.filter, o.applied | f.bit,
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & (o.applied | f.bit) = 0, x.documents, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit > 0 AND x.mask & o.applied = 0, x.documents, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit > 0 AND x.mask & o.applied > 0, x.documents, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask = f.bit, x.documents, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit > 0 AND x.mask & o.applied = 0, x.good, 0L)),
        aggregate(c.cells, 0L, (n, x) -> n + if(x.mask & f.bit > 0 AND x.mask & o.applied = 0, x.toxic, 0L))
    FROM orders o JOIN {cells} c ON c.part = o.part LATERAL VIEW inline(c.filters) f AS filter, bit
    WHERE o.applied & f.bit = 0
)
SELECT * FROM orders WHERE step > 0
"""


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part``, ``digest`` of the text and ``mask`` of the filters that the text alone fails.

    A: under 200 words. B: under half of the words are different. C: over 3%
    of the characters are A-Z. D: one of ``#$%&*|``. A null text counts as
    empty, a null part as the empty string.
    """
    def compute(batch: pa.RecordBatch) -> dict:
        masks, digests = [], []
        for text in as_bytes(batch.column(1)):
            words, size = text.split(), len(text)
            shouted = size - len(text.translate(None, UPPER))
            masks.append((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
                         + 4 * (100 * shouted > 3 * len(text.translate(None, CONTINUATION))) + 8 * (len(text.translate(None, SYMBOLS)) < size))
            digests.append(sha256(text).digest())
        return {"id": batch.column(0), "part": batch.column(2), "digest": pa.array(digests, pa.binary()), "mask": pa.array(masks, pa.int32())}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    return map_batches(rows, compute, f"id {rows.schema['id'].dataType.simpleString()}, part string, digest binary, mask int")


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents of each ``part`` by ``mask``: ``documents``, and how many of them are labelled ``good`` and ``toxic``.

    A copy (E) has the text of a document with a smaller identifier, in any
    part. A null identifier comes after all others. ``labels`` holds doc_id,
    quality and toxic; of several labels for one document, the highest count.
    """
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    kind = [*(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")), "part", "digest", "mask"]
    rows = failed_filters(docs, id_col, text_col, part_col).join(known, "id", "left").select("id", *kind)
    # Copies are summed up before they meet, so a text that a third of all documents share leaves a few rows.
    same = ["digest", "part", "good", "toxic", "mask"]
    groups = rows.groupBy("id", *same).agg(F.count("*").alias("n")).groupBy(*same).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"))
    first = groups.groupBy("digest").agg(F.min("first").alias("first_of_all"))
    groups = groups.join(first, "digest").withColumn(
        "originals", F.when(F.col("first_of_all").isNull(), F.col("n")).when(F.col("first") == F.col("first_of_all"), F.col("n_first")).otherwise(0))
    split = F.inline(F.array(F.struct(F.col("originals").alias("documents"), F.col("mask").alias("failed")),
                             F.struct((F.col("n") - F.col("originals")).alias("documents"), F.col("mask").bitwiseOR(COPY).alias("failed"))))
    counted = groups.select("part", "good", "toxic", split).groupBy("part", F.col("failed").alias("mask"))
    return counted.agg(F.sum("documents").alias("documents"), *(
        F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at its place in every order of all ``filters``, by part.

    ``cells`` is as from ``failure_cells``, with bits in the order of
    ``filters``. Columns: ``part``, ``filter_order``, ``step``, ``kept`` after
    this step, ``removed`` by it, ``redundant`` (fail this filter, but an
    earlier one removed them), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, the
    filter's ``removed`` summed over all orders.
    """
    spark = cells.sparkSession
    letters = F.array(*(F.struct(F.lit(letter).alias("filter"), F.lit(1 << i).alias("bit")) for i, letter in enumerate(filters)))
    packed = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))
    packed = written(packed.withColumn("filters", letters), "filter-audit")
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # rows grow with the parts: 326 each for five filters
    try:
        steps = written(spark.sql(ORDERS, cells=packed).drop("applied"), "filter-audit")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    orders = steps.filter(F.col("step") == len(filters)).select(
        "part", F.col("filter_order").alias("whole"), F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    placed = orders.withColumn("filter_order", F.expr("left(whole, step)")).join(steps, ["part", "filter_order", "step"])
    shapley = placed.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return placed.join(shapley, ["part", "filter"]).select(
        "part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
