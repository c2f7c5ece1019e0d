"""Per-row column derivations, all built-in Spark expressions.

Each function takes and returns a ``Column`` so it stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the raw logs (exact, case-sensitive).
MISSING_MARKERS = ["NA", "null", "nan"]

_HOUR_PATTERN = r"^([01][0-9]|2[0-3]):"
_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_markers(c: str | Column) -> Column:
    """The text value, with the missing-value markers turned into null."""
    col = _col(c)
    return F.when(col.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(col)


def event_hour(time: str | Column = "time") -> Column:
    """Hour of day from the leading ``HH:`` of a time text; null if malformed."""
    t = _col(time)
    return F.when(t.rlike(_HOUR_PATTERN), F.substring(t, 1, 2).cast("int")).otherwise(F.lit(None).cast("int"))


def well_formed_time(time: str | Column = "time") -> Column:
    """True for a ``HH:MM:SS`` time with hour 00-23 and minutes, seconds 00-59."""
    return _col(time).rlike(_TIME_PATTERN)


def day_part(hour: str | Column = "hour") -> Column:
    """Part of the day: 23 and 0-6 -> 0, 7-11 -> 1, 12-13 -> 3, 14-17 -> 4, 18-22 -> 5.

    There is no part 2; a null hour stays null.
    """
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None))
        .when((h == 23) | (h <= 6), F.lit(0))
        .when(h <= 11, F.lit(1))
        .when(h <= 13, F.lit(3))
        .when(h <= 17, F.lit(4))
        .otherwise(F.lit(5))
        .cast("int")
    )


def geo_region(geo_code: str | Column = "geo_code") -> Column:
    """First two characters of a geohash as stored; null stays null."""
    return F.substring(_col(geo_code), 1, 2)


def device_brand(device2: str | Column = "device2") -> Column:
    """Device brand: the text before the first space (the whole text if none)."""
    return F.substring_index(_col(device2), " ", 1)


def major_version(version: str | Column = "version") -> Column:
    """Text before the first dot of the version; ``'-1'`` when missing."""
    return F.coalesce(F.substring_index(_col(version), ".", 1), F.lit("-1"))


def category_text(c: str | Column) -> Column:
    """A code as a category label: its decimal text, ``'nan'`` for null."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def equals_flag(c: str | Column, value) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (null gives 0)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(_col(c) == v, F.lit(False)).cast("int")


def bucket_value(c: str | Column, vocabulary: list, other: str = "THE_OTHER") -> Column:
    """The value as text when it is in ``vocabulary``, else ``other`` (nulls too)."""
    col = _col(c).cast("string")
    vocab = [str(v) for v in vocabulary]
    if not vocab:
        return F.lit(other)
    return F.when(col.isin(*vocab), col).otherwise(F.lit(other))
