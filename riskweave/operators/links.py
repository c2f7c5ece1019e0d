"""Links between the values on one event, found where a user's events lie together.

A partition holds all events of its users. Their values become numbers, so each
column pair takes one sort of whole numbers. A combination of two values can
have several users only if both values have. Just these links leave the
partition one by one; the others are complete and can be counted on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A row is a link (``pair``), a user's value (``attr``) or a user's number of counted links by pair (neither).
SCHEMA = "split string, uid bigint, pair int, x string, y string, shared boolean, attr string, n bigint, counts array<int>"
_TYPES = pa.schema([
    ("split", pa.string()), ("uid", pa.int64()), ("pair", pa.int32()), ("x", pa.string()), ("y", pa.string()), ("shared", pa.bool_()),
    ("attr", pa.string()), ("n", pa.int64()), ("counts", pa.list_(pa.int32()))])
# Rows handed on at once.
BATCH_ROWS = 50_000


class Wanted(NamedTuple):
    """Which links to find, and how to give them back."""

    canon: Sequence[tuple[str, str]]  # unordered column pairs
    listed: frozenset[tuple[str, str]]  # ordered ones whose neighbours are counted
    neighbors: Sequence[str]  # columns that ``counts`` of a value has a place for
    counted: bool  # count the links that no other user can have, instead of giving each
    busy: bool  # the users have events elsewhere too, so no link is complete here


class _Values(NamedTuple):
    """Each user's different values of one column."""

    of_event: np.ndarray  # place among them, -1 for null
    user: np.ndarray
    text: pa.Array
    several: np.ndarray  # whether other users have the value, too
    n: np.ndarray


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    found = column.combine_chunks().dictionary_encode()
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    return pc.fill_null(found.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def _values(codes: np.ndarray, texts: pa.Array, user: np.ndarray, is_event: np.ndarray, busy: bool) -> _Values:
    """The values of the events; further rows name those that several users have."""
    width = max(len(texts), 1)
    there = codes >= 0
    key = user * width + codes
    events = is_event & there
    distinct, place, n = np.unique(key[events], return_inverse=True, return_counts=True)
    of_event = np.full(len(codes), -1)
    of_event[events] = place
    several = np.full(len(distinct), True) if busy else np.isin(distinct, key[~is_event & there])
    return _Values(of_event[is_event], distinct // width, texts.take(pa.array(distinct % width)), several, n)


def _rows(split: pa.Array, uid: pa.Array, user: np.ndarray, **columns) -> Iterator[pa.RecordBatch]:
    """Rows of ``user`` with the given columns; the others are null."""
    for low in range(0, len(user), BATCH_ROWS):
        part = slice(low, low + BATCH_ROWS)
        at = pa.array(user[part])
        given = {"split": split.take(at), "uid": uid.take(at)} | {
            name: pa.array([value], _TYPES.field(name).type).take(pa.array(np.zeros(len(at), np.int64))) if isinstance(value, (int, str)) else value[part]
            for name, value in columns.items()}
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(at), f.type) if f.name not in given else _typed(given[f.name], f.type) for f in _TYPES], schema=_TYPES)


def _typed(values: pa.Array | np.ndarray, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.int32()), pa.array(values.ravel(), pa.int32()))
    return pa.array(values, kind) if isinstance(values, np.ndarray) else values


def find(batches: Iterator[pa.RecordBatch], want: Wanted) -> Iterator[pa.RecordBatch]:
    """The rows of ``SCHEMA`` for one partition.

    It holds events (split, uid and a text for each column) and, with
    ``several_attr`` and ``several_value`` instead of texts, each user's values
    that other users have, too.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    splits, split_names = _codes(rows["split"])
    uids, uid_names = _codes(rows["uid"])
    users, user = np.unique((splits + 1) * (len(uid_names) + 1) + uids + 1, return_inverse=True)
    of_user = [names.take(pa.array(code, mask=code < 0)) for names, code in (
        (split_names, users // (len(uid_names) + 1) - 1), (uid_names, users % (len(uid_names) + 1) - 1))]
    is_event = pc.is_null(rows["several_attr"]).to_numpy(zero_copy_only=False)
    columns = {}
    for c in dict.fromkeys(c for pair in want.canon for c in pair):
        several = pc.if_else(pc.equal(rows["several_attr"], c), rows["several_value"], None)
        columns[c] = _values(*_codes(pc.coalesce(rows[c], several)), user, is_event, want.busy)
    counts = {c: np.zeros((len(v.user), len(want.neighbors)), np.int32) for c, v in columns.items()}
    alone = np.zeros((len(users), len(want.canon)), np.int32)
    for i, (a, b) in enumerate(want.canon):
        x, y = columns[a], columns[b]
        both = (x.of_event >= 0) & (y.of_event >= 0)
        left, right = np.divmod(np.unique(x.of_event[both] * max(len(y.user), 1) + y.of_event[both]), max(len(y.user), 1))
        shared = x.several[left] & y.several[right]
        if want.counted:
            for one, other, place in ((a, b, left), (b, a, right)):
                if (one, other) in want.listed and other in want.neighbors:
                    counts[one][:, want.neighbors.index(other)] += np.bincount(place[~shared], minlength=len(counts[one])).astype(np.int32)
            alone[:, i] = np.bincount(x.user[left[~shared]], minlength=len(users))
            left, right, shared = left[shared], right[shared], shared[shared]
        yield from _rows(*of_user, x.user[left], pair=i, x=x.text.take(pa.array(left)), y=y.text.take(pa.array(right)), shared=shared)
    if want.counted:
        for c, v in columns.items():
            yield from _rows(*of_user, v.user, attr=c, x=v.text, shared=v.several, n=v.n, counts=counts[c])
        yield from _rows(*of_user, np.arange(len(users)), counts=alone)
