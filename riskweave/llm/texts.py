"""What the corpus operators share: text columns as bytes, row numbers.

Words are runs of characters other than the space and the control
characters 9 to 13, which is how ``bytes.split()`` cuts UTF-8 text; lower
case means A-Z only, which is what ``bytes.lower()`` changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Unique number of a row, where operators have to tell rows with equal ids apart.
ROW = "document_row"
#: Bytes of text that are worked on at once where the work takes many times their memory.
PORTION = 2 << 20


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def portions(batch: pa.RecordBatch, text: int, most: int = PORTION) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that have at most ``most`` bytes in column ``text``; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = before = 0
    while first < batch.num_rows:
        stop = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, stop - first)
        first, before = stop, ends[stop - 1]


def map_batches(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str | StructType, text: int | None = None) -> DataFrame:
    """``compute`` on each Arrow batch of ``df``; it returns the columns of ``schema`` by name.

    With the number of a ``text`` column, batches are cut so that few bytes of text are worked on at once.
    """
    names = schema.names if isinstance(schema, StructType) else [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in ([whole] if text is None else portions(whole, text))):
            if batch.num_rows:
                columns = compute(batch)
                yield pa.RecordBatch.from_arrays([_array(columns[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``ROW``, unless an earlier call has added it. Another column of this name is replaced."""
    if ROW in docs.columns and docs.schema[ROW].metadata.get("numbered"):
        return docs
    return docs.withColumn(ROW, F.monotonically_increasing_id().alias(ROW, metadata={"numbered": True}))
