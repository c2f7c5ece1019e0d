"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern and each piece is merged separately,
lowest rank first and leftmost first among equals. Pending merges wait in
one bucket per rank; a bitmap of two levels finds the lowest non-empty
bucket. A merge changes only its two neighbours, so a piece of n
bytes takes about n steps however long it is. Entries whose pair has
changed since are skipped when they come up.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.texts import map_batches

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged words and pieces that a Python worker remembers of each kind, and their greatest length in characters.
REMEMBERED_PIECES = 400_000
REMEMBERED_LENGTH = 40


class RankQueue:
    """Bitmaps for positions that wait by merge rank; the lowest rank comes first, then the lowest position.

    The upper bitmap marks the words of the lower one that are not zero, and
    those mark the buckets that hold positions. ``places`` has for each rank
    its word, its bit there and the word's bit in the upper bitmap. Between
    pieces nothing waits, and all of ``lower`` is zero.
    """

    def __init__(self, n_ranks: int):
        self.width = isqrt(n_ranks) + 1
        self.lower = [0] * self.width
        bits = [1 << i for i in range(self.width)]
        self.places = [(word, bit, bits[word]) for word in range(self.width) for bit in bits]


class Encoder(dict):
    """Token ids (32-bit, as bytes) of words with a space before them; as a dictionary it holds those met lately."""

    def __init__(self, rank_file: bytes, pattern: str):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.queue = RankQueue(max(self.ranks.values()) + 1)
        self.pieces = regex.compile(pattern).findall
        self.merged: dict[str, bytes] = {}
        self.tokens: list[bytes] = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __missing__(self, word: str) -> bytes:
        ids = self.split(" " + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[word] = ids
        return ids

    def split(self, text: str) -> bytes:
        ids = []
        for piece in self.pieces(text):
            known = self.merged.get(piece)
            if known is None:
                known = self.merge(piece.encode("utf-8", "replace"))
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(self.merged) >= REMEMBERED_PIECES:
                        self.merged.clear()
                    self.merged[piece] = known
            ids.append(known)
        return b"".join(ids)

    def merge(self, piece: bytes) -> bytes:
        ranks = self.ranks
        if piece in ranks:
            return array("i", (ranks[piece],)).tobytes()
        # The queue is written out here, since calls would take longer than its steps.
        n, rank_of, width, places, lower = len(piece), ranks.get, self.queue.width, self.queue.places, self.queue.lower
        upper, buckets = 0, {}
        # A symbol is named by the position where it starts.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        waiting = [rank_of(piece[i : i + 2]) for i in range(n - 1)]  # rank of the pair that starts here
        waiting.append(None)
        for i, rank in enumerate(waiting):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    word, bit, mark = places[rank]
                    lower[word] |= bit
                    upper |= mark
        while upper:
            word = (upper & -upper).bit_length() - 1
            bits = lower[word]
            rank = word * width + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                lower[word] = bits = bits & (bits - 1)
                if not bits:
                    upper &= upper - 1
            if waiting[i] != rank:
                continue
            middle = end[i]
            waiting[middle] = None
            stop = end[i] = end[middle]
            changed = []
            if stop < n:
                before[stop] = i
                waiting[i] = rank = rank_of(piece[i : end[stop]])
                if rank is not None:
                    changed.append((rank, i))
            else:
                waiting[i] = None
            left = before[i]
            if left >= 0:
                waiting[left] = rank = rank_of(piece[left:stop])
                if rank is not None:
                    changed.append((rank, left))
            for rank, i in changed:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word, bit, mark = places[rank]
                    lower[word] |= bit
                    upper |= mark
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Splitting at a space before a visible character first never cuts a piece of the pattern."""
        first, *words = text.split(" ") if self.plain(text) else self.spaces.split(text)
        return np.frombuffer(b"".join([self.split(first), *map(self.__getitem__, words)]), np.int32)

    #: A space before a visible character, and what to find if other spaces are there too.
    spaces = re.compile(r" (?=\S)")

    @staticmethod
    def plain(text: str, other=re.compile(r" (?!\S)").search) -> bool:
        return other(text) is None

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(rank_file, pattern)


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each text's token ids: (``id_col``, ``ids`` array<int>), one row per input row.

    ``rank_file`` (base64 token and rank on each line) is read where the job
    is started and sent with its tasks. Null and empty texts have no ids.
    Control strings of other vocabularies are ordinary text.
    """
    ranks = _read(rank_file)

    def compute(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(ranks, pattern)
        ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {id_col: batch.column(0), "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), compute, f"{id_col} {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, the ids and ``decoded``: the bytes that they stand for (binary, as ids may cut characters)."""
    ranks = _read(rank_file)

    def compute(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(ranks, SPLIT_PATTERN)
        flat, offsets = batch.column(1).flatten().to_numpy(zero_copy_only=False), batch.column(1).offsets.to_numpy()
        offsets = offsets - offsets[0]
        decoded = [encoder.decode(flat[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return {id_col: batch.column(0), ids_col: batch.column(1), "decoded": pa.array(decoded, pa.binary())}

    kind = encoded.schema[id_col].dataType.simpleString()
    known = encoded.select(id_col, F.coalesce(ids_col, F.array().cast("array<int>")).alias(ids_col))
    return map_batches(known, compute, f"{id_col} {kind}, {ids_col} array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the ids and of the decoded bytes."""
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
