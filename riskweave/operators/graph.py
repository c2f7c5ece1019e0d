"""Link-graph statistics: users linked through shared identifier values.

Values on one event row are linked. Everything here is a fixed-length path
count, computed per split, as aggregate-then-join plans:

* identifiers are unpivoted into a long ``(split, uid, attr, value)`` table
  once, so one aggregation covers every column instead of one join per
  column;
* distinct counts use Spark's two-phase distinct aggregation, which combines
  map-side on ``(key, uid)`` before the shuffle, so a value shared by a
  third of all users (a placeholder MAC, a carrier gateway) never gathers
  its raw rows in one task;
* per-value statistics are written before events or users are joined with
  them, so that adaptive execution can split the rows of a hot value;
* events are dealt by user before their columns are paired, so a user's
  repeated links collapse where they are made, and only links between
  values that several users have are compared across users;
* null values link nobody and never enter a join, so no hot null key forms;
* users whose values are all null get their defaults from a presence row per
  ``(split, uid)`` unioned before the final aggregation, not from a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators import links
from riskweave.operators.components import components
from riskweave.operators.links import Wanted
from riskweave.operators.partitioning import partitions_of, spread, together
from riskweave.session import written

SPLIT, UID = "split", "uid"

# Events in a partition that is grouped by user. Pairing the columns makes tens of rows of each.
USER_ROWS = 50_000

def _stack(columns: Sequence[str], name_col: str = "attr", value_col: str = "value") -> Column:
    parts = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return F.expr(f"stack({len(columns)}, {parts}) AS (`{name_col}`, `{value_col}`)")


def long_identifiers(events: DataFrame, columns: Sequence[str], keys: Sequence[str] = (SPLIT, UID),
                     keep_nulls: bool = False) -> DataFrame:
    """One row per event and identifier column: ``keys + (attr, value)``.

    Values are cast to text; null values are dropped unless ``keep_nulls``.
    Repeated events stay repeated.
    """
    out = spread(events.select(*keys, *[c for c in columns if c not in keys])).select(*keys, _stack(columns))
    return out if keep_nulls else out.where(F.col("value").isNotNull())


def distinct_edges(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The user-identifier link table: each (split, uid, attr, value) once."""
    return long_identifiers(events, columns).distinct()


def identifier_degree(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per split and identifier value: events carrying it and distinct users."""
    return (
        long_identifiers(events, columns)
        .groupBy(SPLIT, "attr", "value")
        .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct(UID).alias("n_users"))
    )


def approx_identifier_degree(events: DataFrame, columns: Sequence[str], size: int = 13) -> DataFrame:
    """As ``identifier_degree`` with an estimate of the users by HyperLogLog sketches.

    A sketch starts as a short list and grows with its users up to a fixed
    size, so no ``(value, uid)`` rows are shuffled. Its relative standard
    error is about 1.04 / sqrt(2 ** size).
    """
    return (
        long_identifiers(events, columns)
        .groupBy(SPLIT, "attr", "value")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.hll_sketch_estimate(F.hll_sketch_agg(UID, size)).cast("double").alias("n_users_est"),
        )
    )


def hot_identifiers(events: DataFrame, columns: Sequence[str], top: int = 20) -> DataFrame:
    """The ``top`` values per split and column shared by the most users.

    Ranked by distinct users, then events (both descending), then value.
    The ranking window runs per (split, attr) over the already aggregated
    degree table, whose rows are distinct values, not events.
    """
    from riskweave.operators.ranking import top_n_per_group

    deg = identifier_degree(events, columns)
    return top_n_per_group(
        deg, [SPLIT, "attr"], [F.desc("n_users"), F.desc("n_events"), F.asc("value")], top
    ).select(SPLIT, "attr", "value", "n_users", "n_events", "rank")


def _user_presence(events: DataFrame, names: Sequence[str], name_col: str) -> DataFrame:
    """One row per (split, uid) and listed column, no statistics.

    Built by exploding a literal list next to the distinct users, so it needs
    no join; its rows give users with only null values their defaults.
    """
    return events.select(SPLIT, UID).distinct().select(SPLIT, UID, F.explode(F.array(*[F.lit(n) for n in names])).alias(name_col))


def user_degree_rollup(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per split, user and column, over the user's distinct non-null values:
    sum of their events, sum, max and mean of their users.

    The user counts themself. A user whose values of a column are all null
    gets sums 0 and max and mean -1.
    """
    values = written(user_values(events, columns), "value-statistics")
    statistics = values.groupBy(SPLIT, "attr", "value").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"))
    linked = values.join(written(statistics, "value-statistics"), [SPLIT, "attr", "value"])
    rolled = user_value_rollup(linked, 0, _user_presence(events, columns, "attr"))
    return rolled.select(
        SPLIT, UID, "attr", F.coalesce("events_sum", F.lit(0)).cast("long").alias("events_sum"), F.coalesce("users_sum", F.lit(0)).cast("long").alias("users_sum"),
        F.coalesce("users_max", F.lit(-1)).cast("long").alias("users_max"), F.coalesce("users_mean", F.lit(-1.0)).alias("users_mean"))


def canonical_pairs(pairs: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Unordered pairs, each in the orientation it is first listed."""
    seen: set[frozenset] = set()
    out = []
    for a, b in pairs:
        k = frozenset((a, b))
        if k not in seen:
            seen.add(k)
            out.append((a, b))
    return out


def _entry(values: Sequence[str | int | None], place: str) -> Column:
    """The entry of a literal list at the column ``place``, counted from 0."""
    parts = ", ".join("NULL" if v is None else repr(v) for v in values)
    return F.expr(f"get(array({parts}), {place})")


class _ByUser(NamedTuple):
    """Events with the rows of each user in one of ``partitions``, and apart from them those of very busy users, if any."""

    usual: DataFrame
    busy: DataFrame | None
    partitions: int

    def each(self, group: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
        """``group`` of both parts. It must group by user and may have further keys."""
        return [group(part) for part in (self.usual, self.busy) if part is not None]


def _by_user(events: DataFrame, columns: Sequence[str], size: int) -> _ByUser:
    """``columns`` of the events in partitions of about ``size`` rows. Users with more rows are busy; theirs stay spread."""
    rows = events.select(*dict.fromkeys([SPLIT, UID, *columns]))
    busy = written(rows.groupBy(SPLIT, UID).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size), "busy-users")
    partitions = partitions_of(rows.count(), events.sparkSession, size)
    n_busy = busy.agg(F.sum("n")).first()[0]
    if not n_busy:
        return _ByUser(together(rows, [SPLIT, UID], partitions), None, partitions)
    busy = F.broadcast(busy.select(SPLIT, UID))  # less than one for ``size`` rows
    return _ByUser(together(rows.join(busy, [SPLIT, UID], "left_anti"), [SPLIT, UID], partitions),
                   rows.join(busy, [SPLIT, UID], "left_semi").repartition(partitions_of(n_busy, events.sparkSession, size)), partitions)


def _values_of(events: _ByUser, columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, events.each(
        lambda rows: rows.select(SPLIT, UID, _stack(columns)).where("value IS NOT NULL").groupBy(SPLIT, UID, "attr", "value").agg(F.count(F.lit(1)).alias("n"))))


def user_values(events: DataFrame, columns: Sequence[str], size: int = USER_ROWS) -> DataFrame:
    """Each (split, uid, attr, value) once, with the user's events that carry it (``n``)."""
    return _values_of(_by_user(events, columns, size), columns)


def _found_links(events: _ByUser, values: DataFrame, want: Wanted) -> DataFrame:
    """The rows of ``links.SCHEMA``, written. ``values`` are the ``user_values`` of all columns in the pairs.

    Links of busy users are all ``shared``, and each is there once.
    """
    columns = list(dict.fromkeys(c for pair in want.canon for c in pair))
    texts = [F.col(c).cast("string").alias(c) for c in columns]
    none = F.lit(None).cast("string")
    several = written(values.where(F.col("attr").isin(columns)).groupBy(SPLIT, "attr", "value").agg(F.count(F.lit(1)).alias("users"))
                      .where("users > 1").drop("users"), "value-statistics")
    known = values.join(several, [SPLIT, "attr", "value"], "left_semi").select(
        SPLIT, UID, *[none.alias(c) for c in columns], F.col("attr").alias("several_attr"), F.col("value").alias("several_value"))
    usual, *busy = [part.select(SPLIT, UID, *texts, none.alias("several_attr"), none.alias("several_value")) for part in events.each(lambda rows: rows)]
    known = together(known, [SPLIT, UID], events.partitions).persist(StorageLevel.DISK_ONLY)
    rows = usual.unionByName(known)
    if rows.rdd.getNumPartitions() != events.partitions:  # else both sides of a user already lie together
        rows = together(rows, [SPLIT, UID], events.partitions)
    found = rows.mapInArrow(partial(links.find, want=want), links.SCHEMA)
    for part in busy:
        # Their events lie in several partitions, so what these find meets once more.
        parts = written(part.mapInArrow(partial(links.find, want=want._replace(busy=True)), links.SCHEMA), "pair-links")
        once = parts.where("pair IS NOT NULL").select(SPLIT, UID, "pair", "x", "y", "shared").distinct()
        own = parts.where("attr IS NOT NULL").groupBy(SPLIT, UID, "attr", "x", "shared").agg(F.sum("n").alias("n")).withColumn(
            "counts", F.array_repeat(F.lit(0), len(want.neighbors)))
        found = found.unionByName(once, allowMissingColumns=True).unionByName(own, allowMissingColumns=True)
    found = written(found, "pair-links")
    known.unpersist()
    return found


def pair_link_users(links: DataFrame) -> DataFrame:
    """Users of each combination of values among the ``shared`` links."""
    # Links are distinct, so rows are distinct users.
    return links.where("shared").groupBy(SPLIT, "pair", "x", "y").agg(F.count(F.lit(1)).alias("n_users"))


class Links(NamedTuple):
    """Every link of a user, each part written once."""

    values: DataFrame  # ``user_values``
    links: DataFrame  # (split, uid, pair, x, y, shared): the values of a column pair on one event
    shared: DataFrame  # ``pair_link_users``

    def combined(self) -> DataFrame:
        """Every combination of values of a split once, with its users: (split, pair, x, y, n_users)."""
        alone = self.links.where("NOT shared").select(SPLIT, "pair", "x", "y", F.lit(1).cast("long").alias("n_users"))
        return alone.unionByName(self.shared)


class LinkCounts(NamedTuple):
    """What the statistics of column pairs are made from: links that only one user can have are counted, not listed."""

    values: DataFrame  # ``user_values``
    own: DataFrame  # (split, uid, attr, value, shared, n, counts): each user's value with its counted links to each neighbour
    alone: DataFrame  # (split, uid, counts): each user's counted links by ``pair``
    links: DataFrame  # (split, uid, pair, x, y): all other links
    shared: DataFrame  # ``pair_link_users``


def _linked(events: DataFrame, pairs: Sequence[tuple[str, str]], columns: Sequence[str], size: int, neighbors: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
    """The values of the events and the rows of ``links.SCHEMA``."""
    used = list(dict.fromkeys([*columns, *(c for pair in pairs for c in pair)]))
    rows = _by_user(events, used, size)
    rows.usual.persist(StorageLevel.DISK_ONLY)  # dealt once for both tables
    values = written(_values_of(rows, used), "value-statistics")
    found = _found_links(rows, values, Wanted(canonical_pairs(pairs), frozenset(pairs), neighbors or (), neighbors is not None, False))
    rows.usual.unpersist()
    return values, found


def written_links(events: DataFrame, pairs: Sequence[tuple[str, str]], columns: Sequence[str] = (), size: int = USER_ROWS) -> Links:
    """The ``Links`` of ``pairs``, with the values of further ``columns``.

    ``pair`` is a place in ``canonical_pairs(pairs)``; both values are
    non-null. Only a combination of two values that each have several users
    can have several users itself. The others are not ``shared``: they occur once.
    """
    values, found = _linked(events, pairs, columns, size, None)
    every = found.select(SPLIT, UID, "pair", "x", "y", "shared").where("pair IS NOT NULL")
    return Links(values, every, written(pair_link_users(every), "value-statistics"))


def counted_links(events: DataFrame, pairs: Sequence[tuple[str, str]], neighbors: Sequence[str], columns: Sequence[str] = (), size: int = USER_ROWS) -> LinkCounts:
    """The ``LinkCounts`` of ``pairs``; ``counts`` of a value has a place for each of ``neighbors``."""
    values, found = _linked(events, pairs, columns, size, neighbors)
    own = found.where("attr IS NOT NULL").select(SPLIT, UID, "attr", F.col("x").alias("value"), "shared", "n", "counts")
    alone = found.where("pair IS NULL AND attr IS NULL").select(SPLIT, UID, "counts")
    several = found.where("pair IS NOT NULL").select(SPLIT, UID, "pair", "x", "y", "shared")
    return LinkCounts(values, own, alone, several, written(pair_link_users(several), "value-statistics"))


def _directed(value_pairs: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """Each listed direction of value pairs as ``keep + (place, value, other)``; ``place`` is one in ``pairs``."""
    at = {pair: i for i, pair in enumerate(pairs)}
    canon = canonical_pairs(pairs)
    both = F.array(
        F.struct(_entry([at.get((a, b)) for a, b in canon], "pair").alias("place"), F.col("x").alias("value"), F.col("y").alias("other")),
        F.struct(_entry([at.get((b, a)) for a, b in canon], "pair").alias("place"), F.col("y").alias("value"), F.col("x").alias("other")))
    return value_pairs.select(*keep, F.inline(both)).where("place IS NOT NULL AND value IS NOT NULL")


def _listed(pairs: Sequence[tuple[str, str]], fields: Callable[[int], dict[str, Column]]) -> Column:
    """The rows of one column ``attr``: its neighbours in ``pairs`` with ``fields`` of each neighbour's place among all, sorted."""
    centres, neighbors = sorted({a for a, _ in pairs}), sorted({b for _, b in pairs})
    listed = {a: F.array(*[F.lit((a, b) in set(pairs)) for b in neighbors]) for a in centres}
    return F.inline(F.array(*[
        F.struct(F.lit(b).alias("neighbor"), *[column.alias(name) for name, column in fields(i).items()],
                 F.coalesce(*[F.when(F.col("attr") == a, flags[i]) for a, flags in listed.items()]).alias("listed"))
        for i, b in enumerate(neighbors)]))


def fanout(events: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per split, ordered pair and non-null centre value: distinct non-null
    neighbour values seen with it (0 when all are null).

    The fan-outs of a value to all neighbour columns are counted in one row.
    """
    centres, neighbors = sorted({a for a, _ in pairs}), sorted({b for _, b in pairs})
    found = counted_links(events, pairs, neighbors)
    statistics = _alone(found, centres, len(neighbors)).drop(UID).unionByName(value_statistics(found, centres, pairs, neighbors))
    return statistics.select(SPLIT, F.col("attr").alias("center"), "value", _listed(pairs, lambda i: {"fanout": F.col(f"fan_{i}")})).where("listed").select(
        SPLIT, "center", "neighbor", "value", "fanout")


def pair_users(events: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per split, ordered pair and co-occurring non-null values (a, b): distinct
    users with an event carrying both. Symmetric by construction."""
    return _directed(written_links(events, pairs).combined(), pairs, (SPLIT, "n_users")).select(
        SPLIT, _entry([a for a, _ in pairs], "place").alias("center"), _entry([b for _, b in pairs], "place").alias("neighbor"),
        F.col("value").alias("value_a"), F.col("other").alias("value_b"), "n_users")


def _alone(found: LinkCounts, centres: Sequence[str], n_neighbors: int) -> DataFrame:
    """The statistics of values that only one user has, with that user."""
    return found.own.where(~F.col("shared") & F.col("attr").isin(list(centres))).select(
        SPLIT, UID, "attr", "value", F.col("n").alias("n_events"), F.lit(1).cast("long").alias("n_users"),
        *[F.col("counts")[i].cast("long").alias(f"fan_{i}") for i in range(n_neighbors)])


def value_statistics(found: LinkCounts, centres: Sequence[str], pairs: Sequence[tuple[str, str]], neighbors: Sequence[str]) -> DataFrame:
    """One row per (split, attr, value) of the other values: ``n_events``, ``n_users`` and its fan-out to each of ``neighbors`` (``fan_0``, ...).

    A neighbour that only one user has was counted with that user; those
    that several have are counted among the ``shared`` combinations.
    """
    place = {c: i for i, c in enumerate(neighbors)}
    fans = [f"fan_{i}" for i in range(len(neighbors))]
    directed = _directed(found.shared, pairs, (SPLIT,)).select(
        SPLIT, _entry([a for a, _ in pairs], "place").alias("attr"), "value", _entry([place[b] for _, b in pairs], "place").alias("neighbor"))
    # Most combinations end here: a value has a few rows after this.
    several = directed.groupBy(SPLIT, "attr", "value").agg(*[F.count(F.when(F.col("neighbor") == i, 1)).alias(fan) for i, fan in enumerate(fans)])
    used = found.own.where(F.col("shared") & F.col("attr").isin(list(centres))).groupBy(SPLIT, "attr", "value").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"), *[F.sum(F.col("counts")[i]).alias(fan) for i, fan in enumerate(fans)])
    return used.unionByName(several, allowMissingColumns=True).groupBy(SPLIT, "attr", "value").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_users").alias("n_users"), *[F.coalesce(F.sum(fan), F.lit(0)).alias(fan) for fan in fans])


def user_value_rollup(linked: DataFrame, n_neighbors: int, present: DataFrame | None = None) -> DataFrame:
    """Per split, user and column, sums, maxima and means of the statistics of the user's distinct values.

    Columns: ``events_sum``, ``users_sum``, ``users_max``, ``users_mean`` and,
    for each neighbour i, ``fan_sum_i``, ``fan_max_i`` and ``fan_mean_i``. A
    row of ``present`` (split, uid, attr) without values gets nulls.
    """
    fans = [f"fan_{i}" for i in range(n_neighbors)]
    linked = linked.select(SPLIT, UID, "attr", "n_events", "n_users", *fans)
    if present is not None:
        linked = linked.unionByName(present, allowMissingColumns=True)
    return linked.groupBy(SPLIT, UID, "attr").agg(
        F.sum("n_events").alias("events_sum"), F.sum("n_users").alias("users_sum"), F.max("n_users").alias("users_max"), F.avg("n_users").alias("users_mean"),
        *[f(fan).alias(fan.replace("fan", f"fan_{name}")) for fan in fans for name, f in (("sum", F.sum), ("max", F.max), ("mean", F.avg))])


def linked_values(found: LinkCounts, centres: Sequence[str], pairs: Sequence[tuple[str, str]], neighbors: Sequence[str]) -> DataFrame:
    """Each user's distinct values with their statistics. Only values with several users are looked up."""
    statistics = written(value_statistics(found, centres, pairs, neighbors), "value-statistics")
    several = found.own.where(F.col("shared") & F.col("attr").isin(list(centres))).select(SPLIT, UID, "attr", "value").join(statistics, [SPLIT, "attr", "value"])
    return _alone(found, centres, len(neighbors)).where(F.col(SPLIT).isNotNull()).unionByName(several)


def user_fanout_rollup(events: DataFrame, pairs: Sequence[tuple[str, str]], found: LinkCounts | None = None) -> DataFrame:
    """Per split, user and ordered pair, over the user's distinct non-null centre
    values: sum, max and mean of their fan-outs; 0, -1, -1 when there are none.

    The fan-outs of a value to all neighbour columns travel in one row.
    """
    centres, neighbors = sorted({a for a, _ in pairs}), sorted({b for _, b in pairs})
    found = found or counted_links(events, pairs, neighbors)
    rolled = user_value_rollup(linked_values(found, centres, pairs, neighbors), len(neighbors), _user_presence(events, centres, "attr"))
    return rolled.select(SPLIT, UID, F.col("attr").alias("center"), _listed(pairs, lambda i: {
        "fan_sum": F.coalesce(f"fan_sum_{i}", F.lit(0)), "fan_max": F.coalesce(f"fan_max_{i}", F.lit(-1)).cast("long"),
        "fan_mean": F.coalesce(f"fan_mean_{i}", F.lit(-1.0))})).where("listed").drop("listed")


def pair_user_sums(found: LinkCounts) -> DataFrame:
    """Per split, user and ``pair``: users of the user's distinct value combinations, summed up (``n``).

    Most combinations have a single user. These count without a join; only
    those with more users are looked up.
    """
    keys = [SPLIT, "pair", "x", "y"]
    others = found.links.join(found.shared.where("n_users > 1"), keys).select(SPLIT, UID, "pair", (F.col("n_users") - 1).alias("n"))
    alone = found.alone.select(SPLIT, UID, F.posexplode("counts").alias("pair", "n")).where("n > 0").select(SPLIT, UID, "pair", F.col("n").cast("long").alias("n"))
    return found.links.select(SPLIT, UID, "pair", F.lit(1).cast("long").alias("n")).unionByName(others).unionByName(alone).groupBy(
        SPLIT, UID, "pair").agg(F.sum("n").alias("n"))


def user_pair_rollup(events: DataFrame, pairs: Sequence[tuple[str, str]], found: LinkCounts | None = None) -> DataFrame:
    """Per split, user and ordered pair: sum of pair users over the user's
    distinct non-null value combinations (the user included); 0 when none.

    The sum is the same for (a, b) and (b, a), so it is computed once per
    unordered pair and emitted for each listed orientation.
    """
    canon, listed = canonical_pairs(pairs), set(pairs)
    sums = pair_user_sums(found or counted_links(events, pairs, ())).groupBy(SPLIT, UID).agg(
        F.map_from_entries(F.collect_list(F.struct("pair", "n"))).alias("sums"))
    every = F.array(*[
        F.struct(F.lit(a).alias("center"), F.lit(b).alias("neighbor"), F.lit(i).alias("pair"))
        for i, pair in enumerate(canon) for a, b in (pair, pair[::-1]) if (a, b) in listed])
    return events.select(SPLIT, UID).distinct().join(sums, [SPLIT, UID], "left").select(SPLIT, UID, "sums", F.inline(every)).select(
        SPLIT, UID, "center", "neighbor", F.coalesce(F.try_element_at("sums", F.col("pair")), F.lit(0)).alias("pair_users_sum"))


def user_pair_profile(events: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``user_fanout_rollup`` and ``user_pair_rollup`` side by side, from one table of links."""
    found = counted_links(events, pairs, sorted({b for _, b in pairs}))
    keys = [SPLIT, UID, "center", "neighbor"]
    return user_fanout_rollup(events, pairs, found).join(user_pair_rollup(events, pairs, found), keys).select(
        *keys, "fan_sum", "fan_max", "fan_mean", "pair_users_sum")


def rings(events: DataFrame, column: str) -> DataFrame:
    """Users connected by chains of shared values: ``uid``, ``ring_id`` (its smallest uid) and ``ring_users``.

    One row per user with a value in ``column``; a user who shares none is
    a ring of one. Each user is linked to the smallest user of each value,
    not to all others.
    """
    edges = written(events.where(F.col(column).isNotNull()).select(UID, F.col(column).alias("value")).distinct(), "rings")
    first = written(edges.groupBy("value").agg(F.min(UID).alias("b")), "value-statistics")
    links = edges.join(first, "value").select(F.col(UID).alias("a"), "b").where("a <> b").distinct()
    found = components(links)
    sizes = written(
        found.groupBy("component").agg(F.min("node").alias("ring_id"), F.count(F.lit(1)).alias("ring_users")), "value-statistics")
    member = found.join(sizes, "component").select(F.col("node").alias(UID), "ring_id", "ring_users")
    return edges.select(UID).distinct().join(member, UID, "left").select(
        UID, F.coalesce("ring_id", UID).alias("ring_id"), F.coalesce("ring_users", F.lit(1)).cast("long").alias("ring_users"))


def attach_degree(events: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Every event with the event and user counts of its ``column`` value in its split.

    Events with a null value get null counts without entering the join, so
    the null key cannot pile up in one partition.
    """
    deg = (
        events.where(F.col(column).isNotNull())
        .groupBy(SPLIT, column)
        .agg(F.count(F.lit(1)).alias("dev_events"), F.countDistinct(UID).alias("dev_users"))
    )
    deg = written(deg, "value-statistics")
    known = events.where(F.col(column).isNotNull()).select(*keep).join(deg, [SPLIT, column], "left")
    unknown = events.where(F.col(column).isNull()).select(
        *keep, F.lit(None).cast("long").alias("dev_events"), F.lit(None).cast("long").alias("dev_users")
    )
    return known.select(*keep, "dev_events", "dev_users").unionByName(unknown)


def attach_pair_users(events: DataFrame, a: str, b: str, keep: Sequence[str],
                      out: str = "pair_users") -> DataFrame:
    """Every event with the distinct users of its split sharing both its a and b values."""
    cond = F.col(a).isNotNull() & F.col(b).isNotNull()
    stats = events.where(cond).groupBy(SPLIT, a, b).agg(F.countDistinct(UID).alias(out))
    known = events.where(cond).select(*keep).join(written(stats, "value-statistics"), [SPLIT, a, b], "left")
    unknown = events.where(~cond).select(*keep, F.lit(None).cast("long").alias(out))
    return known.select(*keep, out).unionByName(unknown)


def popularity_long(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per split, user, column and non-null value: the user's events with it (``w``)
    and the value's popularity (distinct users in the split, ``pop``).

    Events are combined per (split, uid, attr, value) before values are
    compared across users, so an automated account's millions of events on a few values
    travel as a few weighted rows.
    """
    weighted = written(user_values(events, columns).withColumnRenamed("n", "w"), "value-statistics")
    pop = written(weighted.groupBy(SPLIT, "attr", "value").agg(F.count(F.lit(1)).alias("pop")), "value-statistics")
    return weighted.join(pop, [SPLIT, "attr", "value"])


def attach_popularity(events: DataFrame, columns: Sequence[str], keep: Sequence[str] = (UID, SPLIT),
                      prefix: str = "pop_") -> DataFrame:
    """Every event with ``pop_c``: distinct users of its split sharing its value of c.

    Each event gets a row id; its identifiers go long, meet the per-value
    popularity in one join and come back together in one aggregation by
    row id (one conditional aggregate per column, no pivot discovery).
    """
    rid = "__row"
    with_id = events.select(*keep, *[c for c in columns if c not in keep]).withColumn(
        rid, F.monotonically_increasing_id()
    )
    if SPLIT not in keep:
        raise ValueError("keep must hold the split column")
    long = long_identifiers(with_id, columns, keys=[rid, *keep], keep_nulls=True)
    pop = (
        long.where(F.col("value").isNotNull())
        .groupBy(SPLIT, "attr", "value")
        .agg(F.countDistinct(UID).alias("pop"))
    )
    known = long.where(F.col("value").isNotNull()).join(written(pop, "value-statistics"), [SPLIT, "attr", "value"], "left")
    unknown = long.where(F.col("value").isNull()).withColumn("pop", F.lit(None).cast("long"))
    both = known.select(rid, *keep, "attr", "pop").unionByName(unknown.select(rid, *keep, "attr", "pop"))
    return both.groupBy(rid, *keep).agg(
        *[F.max(F.when(F.col("attr") == c, F.col("pop"))).alias(f"{prefix}{c}") for c in columns]
    ).drop(rid)
