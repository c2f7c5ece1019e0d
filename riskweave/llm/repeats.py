"""Passages that repeat across documents, found by refining buckets of q-grams.

Every string gets an identifier made from those of its two halves, so longer
strings are named from shorter ones without reading the text again. Of the
q-grams in each passage of ``PASSAGE`` bytes, the one with the smallest
identifier is its anchor; equal passages have equal anchors. Anchors fall
into buckets by q-gram. A bucket is split by the identifiers of the bytes
around the anchors, which cover all passages that contain it. Where the
surroundings agree, everything there repeats; only where a q-gram has
different surroundings are the single passages compared, in a second
refinement. There, a q-gram that very many anchors share is not compared in
one place: its passages are named, and partial minimums find the first
document of each name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import as_bytes, map_batches, portions
from riskweave.session import written

PASSAGE, GRAM = 50, 19
#: Passages that contain a given q-gram, and the bytes that those before it add.
PLACES = PASSAGE - GRAM + 1
BEFORE = PLACES - 1
AROUND = BEFORE + PASSAGE
#: Text positions that are named at a time.
SEGMENT = 1 << 20
LAST = (1 << 63) - 1
#: Undecided anchors of one q-gram that are compared in one place, at most.
CROWDED = 20_000


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of their two parts."""
    named = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    named ^= named >> np.uint64(29)
    named += right
    named *= np.uint64(0xBF58476D1CE4E5B9)
    return named ^ (named >> np.uint64(32))


def names(codes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of all strings of the given (ascending) lengths along the last axis of ``codes``."""
    found, known, size = [], codes, 1
    for length in lengths:
        while 2 * size <= length:
            known = join_names(known[..., :-size], known[..., size:])
            size *= 2
        rest = length - size
        found.append(join_names(known[..., : known.shape[-1] - rest], known[..., rest:]) if rest else known)
    return found


def slide(best, values: np.ndarray) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``PLACES`` values in a row; that is a power of two."""
    size = 1
    while size < PLACES:
        values, size = best(values[:-size], values[size:]), 2 * size
    return values


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, place in the text, q-gram and surroundings of all anchors."""
    gap = bytes(AROUND)
    joined = np.frombuffer(gap + b"".join(part for text in texts for part in (text, gap)), np.uint8)
    starts = np.cumsum([AROUND] + [len(text) + AROUND for text in texts])
    real = np.zeros(len(joined), bool)
    for start, text in zip(starts, texts, strict=False):
        real[start : start + len(text)] = True
    for first in range(AROUND, starts[-1] - AROUND, SEGMENT):  # the last text ends there
        stop = min(first + SEGMENT, starts[-1] - AROUND)  # passages that start here
        at = np.arange(first - BEFORE, min(stop + BEFORE, len(joined) - PASSAGE))  # q-grams that belong to them
        codes = (joined[at[0] - BEFORE : at[-1] + PASSAGE].astype(np.uint64) + np.uint64(1)) * real[at[0] - BEFORE : at[-1] + PASSAGE]
        whole = np.concatenate([[0], np.cumsum(real[at[0] : at[-1] + PASSAGE + 1])])
        gram, around = names(codes, GRAM, AROUND)
        gram, around = gram[BEFORE : BEFORE + len(at)], around[: len(at)]
        gram = np.where(whole[at - at[0] + GRAM] - whole[at - at[0]] == GRAM, gram, np.uint64(2**64 - 1))
        least = slide(np.minimum, gram)
        passage = at[: len(least)]
        counts = (whole[passage - at[0] + PASSAGE] - whole[passage - at[0]] == PASSAGE) & (passage >= first) & (passage < stop)
        chosen = slide(np.maximum, np.concatenate([np.zeros(BEFORE, np.uint64), np.where(counts, least, np.uint64(0)), np.zeros(BEFORE, np.uint64)]))
        hit = np.flatnonzero((chosen[: len(gram)] == gram) & (gram < np.uint64(2**64 - 1)))
        text = np.searchsorted(starts, at[hit], side="right") - 1
        yield text, at[hit] - starts[text], gram[hit], around[hit]


def refine(gram: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors repeat a smaller document with all that surrounds them, and which have to be looked at more closely."""
    order = np.lexsort((doc, around, gram))
    gram, around, doc = gram[order], around[order], doc[order]
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new_around = new_gram | np.concatenate([[True], around[1:] != around[:-1]])
    bucket, at = np.cumsum(new_gram) - 1, np.flatnonzero(new_gram)
    several = (np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at)) & (np.add.reduceat(new_around.astype(np.int64), at) > 1)
    covered = doc > doc[np.flatnonzero(new_around)][np.cumsum(new_around) - 1]
    result = np.empty((2, len(order)), bool)
    result[:, order] = covered, several[bucket] & ~covered
    return result[0], result[1]


def pack(*columns: np.ndarray) -> bytes:
    """Numbers as rows of six bytes each: text number (2) and place (4), or the lower part of an identifier."""
    return np.concatenate([c.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :6] for c in columns], axis=1).tobytes()


def unpack(rows: bytes, n: int) -> list[np.ndarray]:
    found = np.zeros((len(rows) // (6 * n), n, 8), np.uint8)
    found[:, :, :6] = np.frombuffer(rows, np.uint8).reshape(-1, n, 6)
    return list(np.ascontiguousarray(found.transpose(1, 0, 2)).view(np.uint64)[:, :, 0])


def first_refinement(docs: DataFrame, buckets: int) -> DataFrame:
    """Anchors that repeat with their surroundings (``open`` false) or are undecided (true): ``doc``, ``print``, ``at``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (few.slice(first, 1 << 16) for whole in batches for few in portions(whole, 2) for first in range(0, few.num_rows, 1 << 16)):
            texts, doc = as_bytes(batch.column(2)), batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy()
            for text, at, gram, around in anchors(texts):
                if not len(at):
                    continue
                covered, _ = refine(gram, around, doc[text])
                # What repeats within the batch is settled, so a frequent passage leaves one entry per batch.
                rows = [(int(gram[0] % np.uint64(buckets)), True, text[covered], at[covered], gram[:0], gram[:0])]
                order = np.argsort(gram % np.uint64(buckets), kind="stable")
                order = order[~covered[order]]
                bucket = (gram[order] % np.uint64(buckets)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                rows += [(int(bucket[cut]), False, text[o], at[o], gram[o] // np.uint64(buckets), around[o]) for cut, o in zip(cuts, np.split(order, cuts[1:]), strict=True)]
                packed = []
                for bucket_id, settled, t, a, g, c in rows:
                    used, place = np.unique(t, return_inverse=True)
                    packed.append((bucket_id, settled, doc[used].tolist(), prints[used].tolist(), pack(place | a << 16) if settled else pack(place | a << 16, g, c)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packed, strict=True), kinds, strict=True)], names=names_of)

    names_of = ["bucket", "settled", "docs", "prints", "rows"]
    kinds = [pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                doc, prints = np.array(row["docs"], np.int64), np.array(row["prints"], np.int64)
                place, *more = unpack(row["rows"], 1 if row["settled"] else 3)
                place = place.astype(np.int64)
                columns = (doc[place & 0xFFFF], prints[place & 0xFFFF], place >> 16, *more) if len(place) else None
                if row["bucket"] != bucket:
                    yield from decide(parts)
                    bucket, parts = row["bucket"], []
                if row["settled"] and columns:
                    yield result(*columns, np.zeros(len(place), bool))
                elif columns:
                    parts.append(columns)
        yield from decide(parts)

    def decide(parts: list) -> Iterator[pa.RecordBatch]:
        if parts:
            doc, prints, at, gram, around = map(np.concatenate, zip(*parts, strict=True))
            covered, undecided = refine(gram, around, doc)
            keep = covered | undecided
            yield result(doc[keep], prints[keep], at[keep], undecided[keep])

    def result(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "print", "at", "open"])

    return (
        docs.select("doc", "print", "text").mapInArrow(collect, "bucket int, settled boolean, docs array<long>, prints array<long>, rows binary")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(split, "doc long, print long, at long, open boolean")
    )


def second_refinement(docs: DataFrame, undecided: DataFrame) -> DataFrame:
    """Runs of repeated passages around undecided anchors: ``doc``, ``print``, ``start`` and ``stop`` (bytes)."""

    def surroundings(batch: pa.RecordBatch) -> dict:
        doc, prints, at, found = [], [], [], []
        for d, p, text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2)), batch.column(3).to_pylist(), strict=True):
            for place in places:
                doc.append(d)
                prints.append(p)
                at.append(place)
                found.append(text[max(0, place - BEFORE) : place + PASSAGE])
        gram = [zlib.crc32(text[min(BEFORE, a) :][:GRAM]) for text, a in zip(found, at, strict=True)]
        return {"gram": pa.array(gram, pa.int64()), "doc": pa.array(doc, pa.int64()), "print": pa.array(prints, pa.int64()),
                "at": pa.array(at, pa.int64()), "around": pa.array(found, pa.binary())}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            table = batch if left is None else pa.concat_tables([left, batch])
            gram = table["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            yield from runs(table.slice(0, cut))
            left = table.slice(cut)
        if left is not None:
            yield from runs(left)

    def passages(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Document, print and place of each anchor; anchor, number and identifier of each whole passage around them."""
        doc, prints, at = (table[c].to_numpy() for c in ("doc", "print", "at"))
        before = np.minimum(at, BEFORE)
        codes = np.zeros((len(at), AROUND), np.uint64)
        for i, (text, skip) in enumerate(zip(table["around"].to_pylist(), BEFORE - before, strict=True)):
            codes[i, skip : skip + len(text)] = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        passage = names(codes, PASSAGE)[0]
        whole = (codes[:, :PLACES] > 0) & (codes[:, PASSAGE - 1 :] > 0)
        row, place = np.nonzero(whole)
        return doc, prints, at, row, place, passage[row, place]

    def runs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        doc, prints, at, row, place, named = passages(table)
        owner = doc[row]
        order = np.lexsort((owner, named))
        new = np.concatenate([[True], named[order][1:] != named[order][:-1]]) if len(order) else np.zeros(0, bool)
        repeated = np.zeros((len(at), PLACES + 2), np.int8)
        later = owner[order] > owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated[row[order][later], place[order][later] + 1] = 1
        edges = np.diff(repeated, axis=1)
        row, start = np.nonzero(edges == 1)
        _, stop = np.nonzero(edges == -1)
        first = at[row] - BEFORE
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[row], prints[row], first + start, first + stop - 1 + PASSAGE)], names=["doc", "print", "start", "stop"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, CROWDED) for whole in batches for first in range(0, whole.num_rows, CROWDED)):
            doc, prints, at, row, place, named = passages(pa.Table.from_batches([batch]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (named.view(np.int64), doc[row], prints[row], at[row] - BEFORE + place)], names=["name", "doc", "print", "start"])

    places = undecided.groupBy("doc", "print").agg(F.collect_list("at").alias("places"))
    around = written(
        map_batches(docs.select("doc", "print", "text").dropDuplicates(["doc", "print"]).join(places, ["doc", "print"]), surroundings,
                    "gram long, doc long, print long, at long, around binary", text=2), "repeats")
    crowded = written(around.groupBy("gram").count().filter(F.col("count") > CROWDED).select("gram"), "repeats")
    few = (
        around.join(F.broadcast(crowded), "gram", "left_anti")
        .repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "doc long, print long, start long, stop long")
    )
    if crowded.isEmpty():
        return few
    named = around.join(F.broadcast(crowded), "gram", "left_semi").mapInArrow(name, "name long, doc long, print long, start long")
    firsts = written(named.groupBy("name").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last").select("name", "first"), "repeats")
    later = named.join(firsts, "name").filter("doc > first").select("doc", "print", "start", (F.col("start") + PASSAGE).alias("stop"))
    return few.unionByName(later)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of passages that a document with a smaller identifier has too.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed runs: start
    and stop in bytes) and ``kept`` (binary, as runs may cut characters).
    Null texts are empty; null identifiers come last. Rows that share an
    identifier don't count as smaller than each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"),
                       F.crc32(text.cast("binary")).alias("print"), text.alias("text"))
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = written(first_refinement(docs, buckets), "repeats")
    near = written(second_refinement(docs, found.filter("open")), "repeats")
    spans = found.filter("not open").select("doc", "print", F.greatest(F.col("at") - BEFORE, F.lit(0)).alias("start"), (F.col("at") + PASSAGE).alias("stop"))
    spans = spans.unionByName(near).groupBy("doc", "print").agg(F.collect_list(F.struct("start", "stop")).alias("covers"))

    def cut(batch: pa.RecordBatch) -> dict:
        n, removed, kept = [], [], []
        for text, covers in zip(as_bytes(batch.column(1)), batch.column(2), strict=True):
            edges = np.zeros(len(text) + 2, np.int64)
            if covers.is_valid:
                start, stop = (c.to_numpy() for c in covers.values.flatten())
                stop = np.minimum(stop, len(text))
                real = stop - start >= PASSAGE
                np.add.at(edges, start[real] + 1, 1)
                np.subtract.at(edges, stop[real] + 1, 1)
            gone = np.cumsum(edges) > 0
            starts, stops = np.flatnonzero(~gone[:-1] & gone[1:]), np.flatnonzero(gone[:-1] & ~gone[1:])
            n.append(len(text))
            removed.append([{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops, strict=True)])
            kept.append(np.frombuffer(text, np.uint8)[~gone[1 : len(text) + 1]].tobytes())
        return {"doc_id": batch.column(0), "n_bytes": pa.array(n, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "spans": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))}

    joined = docs.join(spans, ["doc", "print"], "left").select("doc_id", "text", "covers")
    return map_batches(joined, cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,stop:long>>", text=1)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document what was removed, and a digest of what is left."""
    length: Column = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
