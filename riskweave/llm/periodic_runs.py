"""Passages that repeat the same words over and over, found in compressed texts.

A run is a stretch of words that are all equal to the word one period further
on. Only words whose neighbourhood occurs several times can be in one; such
stretches are compressed by Re-Pair, which replaces the most frequent pair of
neighbours by a new symbol again and again. Every run is cut by the middle of
exactly one smallest symbol that holds all of it. So for each symbol, however
often it stands in the text, the runs across its middle are computed once and
then translated to all its places, where the longest of overlapping ones stay.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import as_bytes, map_batches

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def repetitive_stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """First and last (exclusive) places of stretches outside which there is no run.

    ``texts`` numbers the text of each word. Within a run, any three words in
    a row occur at least three times. What is left of the texts is looked
    through again, as its words may have been frequent elsewhere.
    """
    at, piece = np.arange(len(words)), texts
    for _ in range(4):
        if len(at) < LEAST_WORDS:
            return []
        code = words[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        code = (code[:-2] >> np.uint64(9)) * np.uint64(0xBF58476D1CE4E5B9) ^ code[1:-1]
        code = (code >> np.uint64(9)) * np.uint64(0x94D049BB133111EB) ^ words[at[2:]].astype(np.uint64) ^ (piece[2:].astype(np.uint64) << np.uint64(32))
        slot = (code * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(61 - len(at).bit_length())).astype(np.int64)
        within = piece[:-2] == piece[2:]
        # Different words that share a slot can only keep a stretch too many.
        often = within & (np.bincount(slot[within], minlength=slot.max() + 1)[slot] >= 3)
        edges = np.diff(np.concatenate([[False], often, [False]]).astype(np.int8))
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 2
        long = stops - starts >= LEAST_WORDS
        starts, lengths = starts[long], (stops - starts)[long]
        found = [(int(a), int(a + n)) for a, n in zip(at[starts], lengths, strict=True)]
        piece = np.repeat(np.arange(len(starts)), lengths)
        at = np.arange(len(piece)) + np.repeat(at[starts] - np.cumsum(lengths) + lengths, lengths)
    return found


def re_pair(words: list[int]) -> tuple[list[tuple[int, int]], list[int], int]:
    """Symbols that derive ``words``: the two parts of each, the place where it first stands, and the number of words.

    Numbers below that of the words are places of single words; symbols have
    the numbers after those. The last symbol derives everything.
    """
    n = len(words)
    name, following, before = list(words), list(range(1, n + 1)), list(range(-1, n - 1))
    # What a name in the sequence stands for: a word, at the place where it first occurs, or a pair of symbols.
    symbol = {}
    for i, word in enumerate(words):
        symbol.setdefault(word, i)
    places = defaultdict(list)
    for i in range(n - 1):
        places[words[i], words[i + 1]].append(i)
    # Of equally frequent pairs the oldest comes first, which keeps symbols balanced.
    age = count()
    queue = [(-len(at), next(age), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    parts, first, fresh = [], [], max(words, default=0) + 1
    while queue:
        frequency, _, pair = heappop(queue)
        a, b = pair
        at, last = [], -1
        for i in places.pop(pair, ()):
            j = following[i]
            if name[i] == a and j < n and name[j] == b and i != last:
                at.append(i)
                last = j
        if len(at) < 2:
            continue
        if queue and len(at) < -queue[0][0] and len(at) < -frequency:
            places[pair] = at
            heappush(queue, (-len(at), next(age), pair))
            continue
        new, touched = fresh, set()
        fresh += 1
        symbol[new] = n + len(parts)
        parts.append((symbol[a], symbol[b]))
        first.append(at[0])
        for i in at:
            j = following[i]
            k = following[j]
            name[i], name[j], following[i] = new, -1, k
            if k < n:
                before[k] = i
                places[new, name[k]].append(i)
                touched.add((new, name[k]))
            if before[i] >= 0:
                places[name[before[i]], new].append(before[i])
                touched.add((name[before[i]], new))
        for pair in touched:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), next(age), pair))
    row, i = [], 0
    while i < n:
        row.append((symbol[name[i]], i))
        i = following[i]
    # What no pair repeats any more is joined two by two.
    while len(row) > 1:
        joined = []
        for (a, i), (b, _) in zip(row[::2], row[1::2], strict=False):
            joined.append((n + len(parts), i))
            parts.append((a, b))
            first.append(i)
        row = joined + row[len(joined) * 2 :]
    return parts, first, n


def agreement(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many words from ``a`` on are equal to those from ``b`` on, up to ``most``."""
    same, size = 0, 32
    while same < most:
        some = min(size, most - same)
        different = words[a + same : a + same + some] != words[b + same : b + same + some]
        if different.any():
            return same + int(different.argmax())
        same, size = same + some, 4 * size
    return most


def runs_after(words: np.ndarray, start: int, middle: int, stop: int) -> list[tuple[int, int, int]]:
    """Runs within ``start`` and ``stop`` that cross ``middle`` and have two periods or more after it: start, stop, period."""
    most = min((stop - middle) // 2, (stop - start) // LEAST_PERIODS)
    periods, found, step = np.flatnonzero(words[middle + 1 : middle + most + 1] == words[middle]) + 1, [], 1
    while len(periods) > 4 and step < most:
        periods = periods[(periods <= step) | (words[np.minimum(middle + step + periods, stop - 1)] == words[middle + step])]
        step += 1 + step // 2
    while len(periods):
        period = int(periods[0])
        periods = periods[1:]
        ahead = agreement(words, middle, middle + period, stop - middle - period)
        if ahead < period:
            continue
        end = middle + period + ahead
        back = agreement(words[::-1], len(words) - middle, len(words) - middle - period, middle - start)
        if back and end - middle + back >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.append((middle - back, end, period))
        # Multiples of a period are not the smallest one.
        periods = periods[(periods % period > 0) | (middle + 2 * periods > end)]
    return found


def runs_across(words: np.ndarray, start: int, middle: int, stop: int) -> list[tuple[int, int, int]]:
    """All runs within ``start`` and ``stop`` that have words before and after ``middle``."""
    n = len(words)
    found = runs_after(words, start, middle, stop)
    return found + [(n - b, n - a, p) for a, b, p in runs_after(words[::-1], n - stop, n - middle, n - start)]


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period."""
    parts, first, n = re_pair(words)
    if not parts:
        return []
    row = np.array(words)
    following, before = next_equal(row)
    sizes, own, busy = [1] * n, {}, set()
    for i, ((a, b), start) in enumerate(zip(parts, first, strict=True), start=n):
        sizes.append(sizes[a] + sizes[b])
        middle, stop = start + sizes[a], start + sizes[i]
        if a in busy or b in busy:
            busy.add(i)
        # A period is at least as long as the way to the next equal word.
        if sizes[i] >= LEAST_WORDS and (2 * following[middle] <= stop - middle or 2 * before[middle - 1] <= middle - start):
            runs = runs_across(row, start, middle, stop)
            if runs:
                own[i] = np.array(runs) - [start, start, 0]
                busy.add(i)
    # From the largest symbol down, each hands its places on to its parts.
    at, found = {len(sizes) - 1: [np.zeros(1, np.int64)]}, [np.zeros((0, 3), np.int64)]
    for i in range(len(sizes) - 1, n - 1, -1):
        if i not in busy or i not in at:
            continue
        places = np.concatenate(at.pop(i))
        if i in own:
            found.append((places[:, None, None] * [1, 1, 0] + own[i]).reshape(-1, 3))
        a, b = parts[i - n]
        for part, offset in ((a, 0), (b, sizes[a])):
            if part in busy:
                at.setdefault(part, []).append(places + offset)
    runs = np.concatenate(found)
    start, stop, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    # Within a period, a run that ends no later than one that started before it is a part of that.
    reach = np.maximum.accumulate(stop + period * (2 * n)) - period * (2 * n)
    whole = np.concatenate([[True], (stop[1:] > reach[:-1]) | (period[1:] != period[:-1])])[: len(start)]
    return sorted(zip(start[whole].tolist(), (stop - start)[whole].tolist(), period[whole].tolist(), strict=True), key=lambda r: (r[0], r[2]))


def next_equal(row: np.ndarray) -> tuple[list[int], list[int]]:
    """The way from each word to the next and to the last equal word; very long if there is none."""
    order = np.argsort(row, kind="stable")
    gaps = np.where(row[order][1:] == row[order][:-1], np.diff(order), 1 << 40)
    following, before = np.full((2, len(row)), 1 << 40)
    following[order[:-1]], before[order[1:]] = gaps, gaps
    return following.tolist(), before.tolist()


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its ``runs`` and its text without their repetitions, ``collapsed``.

    ``runs`` holds start (number of the word, from 0), length and period of
    each longest stretch of at least 6 words and 4 periods, by start and
    period. ``collapsed`` keeps the first period of each run; its words are
    joined by one space. A null text has no words.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> dict:
        texts = [text.split() for text in as_bytes(batch.column(1))]
        number = defaultdict(count().__next__)
        row = np.fromiter((number[word] for words in texts for word in words), np.int64)
        ends = np.cumsum([0, *map(len, texts)])
        found = [[] for _ in texts]
        for start, stop in repetitive_stretches(row, np.repeat(np.arange(len(texts)), np.diff(ends))):
            text = int(np.searchsorted(ends, start, side="right")) - 1
            found[text] += [(start - int(ends[text]) + a, n, p) for a, n, p in runs_of(row[start:stop].tolist())]
        collapsed = []
        for words, runs in zip(texts, found, strict=True):
            runs.sort(key=lambda r: (r[0], r[2]))
            kept, at = [], 0
            for start, stop in sorted((a + p, a + n) for a, n, p in runs):
                kept += words[at:start]
                at = max(at, stop)
            collapsed.append(b" ".join(kept + words[at:]).decode())
        return {"doc_id": batch.column(0), "n_words": pa.array(list(map(len, texts)), pa.int64()),
                "runs": pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs] for runs in found], kind), "collapsed": pa.array(collapsed, pa.string())}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(
        rows, compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string", text=1)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
