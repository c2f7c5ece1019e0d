"""Geohash cell centres as built-in Spark expressions.

A geohash character is five bits, its position in the base-32 alphabet,
most significant first. Bits alternate longitude, latitude, starting with
longitude, and each halves the coordinate interval. The centre of the
final interval is the position. The decoding is a higher-order
``aggregate`` over the bits, so it runs in the JVM for every row without a
shuffle or a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

VALID_GEOHASH = r"^[0-9b-hjkmnp-z]+\z"


def valid_geohash(c: str | Column = "geo_code") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(VALID_GEOHASH)


def _bits_expr(code_sql: str) -> str:
    # One array element per bit, most significant bit of each character first.
    return (
        f"flatten(transform(split({code_sql}, ''), ch -> "
        f"transform(array(16, 8, 4, 2, 1), m -> "
        f"if(((instr('{GEOHASH_ALPHABET}', ch) - 1) & m) != 0, 1, 0))))"
    )


def _interval_expr(code_sql: str) -> str:
    init = (
        "named_struct('k', 0, 'lon_lo', CAST(-180 AS DOUBLE), 'lon_hi', CAST(180 AS DOUBLE), "
        "'lat_lo', CAST(-90 AS DOUBLE), 'lat_hi', CAST(90 AS DOUBLE))"
    )
    step = (
        "(acc, b) -> named_struct("
        "'k', acc.k + 1, "
        "'lon_lo', if(acc.k % 2 = 0 AND b = 1, (acc.lon_lo + acc.lon_hi) / 2, acc.lon_lo), "
        "'lon_hi', if(acc.k % 2 = 0 AND b = 0, (acc.lon_lo + acc.lon_hi) / 2, acc.lon_hi), "
        "'lat_lo', if(acc.k % 2 = 1 AND b = 1, (acc.lat_lo + acc.lat_hi) / 2, acc.lat_lo), "
        "'lat_hi', if(acc.k % 2 = 1 AND b = 0, (acc.lat_lo + acc.lat_hi) / 2, acc.lat_hi))"
    )
    return f"aggregate({_bits_expr(code_sql)}, {init}, {step})"


# Masks of the shift-and-mask de-interleaving that packs the even-index bits
# (0, 2, 4, ...) of a 64-bit integer together, with the shift before each.
_COMPACT_STEPS = [
    (0, 0x5555555555555555),
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
]

# Longest code decoded by bit arithmetic: 12 characters are 60 bits.
_ARITHMETIC_WIDTH = 12


def _packed(c: str, width: int = _ARITHMETIC_WIDTH) -> Column:
    """The 5n-bit integer of a geohash of n <= width characters.

    Characters past the end read as the empty string, whose position in
    the alphabet is 1 (value 0), so the code is packed left-aligned into
    5 * width bits and shifted down.
    """
    code = f"`{c}`"
    terms = " + ".join(
        f"shiftleft(CAST(instr('{GEOHASH_ALPHABET}', substring({code}, {k + 1}, 1)) - 1 AS BIGINT), "
        f"{5 * (width - 1 - k)})"
        for k in range(width)
    )
    return F.expr(f"shiftright({terms}, 5 * ({width} - length({code})))")


def _halving_centre(c: str) -> Column:
    """Cell centre by halving the intervals bit by bit (any code length)."""
    iv = _interval_expr(f"`{c}`")
    # The one-element transform binds the final interval once for both centres.
    return F.expr(
        f"transform(array({iv}), iv -> named_struct("
        f"'latitude', (iv.lat_lo + iv.lat_hi) / 2, 'longitude', (iv.lon_lo + iv.lon_hi) / 2))[0]"
    )


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & F.col(c).rlike(VALID_GEOHASH)


def geohash_centre(c: str = "geo_code") -> Column:
    """Struct ``(latitude, longitude)`` of the cell centre; null for invalid codes.

    A single expression for use inside any projection; ``with_coordinates``
    gives the same values faster on whole tables.
    """
    return F.when(_valid(c), _halving_centre(c))


def with_coordinates(df: DataFrame, c: str = "geo_code", lat: str = "latitude",
                     lon: str = "longitude") -> DataFrame:
    """Add latitude and longitude of the cell centre of a geohash column.

    Codes of up to 12 characters are decoded by integer arithmetic: with
    T = 5n bits, longitude holds the bits at even positions from the top
    (the even-index bits of the integer when T is odd, else the odd-index
    bits), and the centre of index i among 2^b cells of a span is
    lo + (i + 0.5) * span / 2^b, exact in doubles at these widths. Each
    de-interleaving step is its own column, so it is computed once per row.
    Longer valid codes are decoded by interval halving; invalid codes give
    nulls.
    """
    valid = _valid(c)
    short = valid & (F.length(c) <= _ARITHMETIC_WIDTH)
    odd = (F.length(c) * 5) % 2 == 1
    out = df.withColumn("__gh_v", F.when(short, _packed(c)))
    out = out.withColumn("__gh_a", F.col("__gh_v")).withColumn("__gh_b", F.shiftright("__gh_v", 1))
    for shift, mask in _COMPACT_STEPS:
        for name in ("__gh_a", "__gh_b"):
            x = F.col(name)
            step = x if shift == 0 else x.bitwiseOR(F.shiftright(x, shift))
            out = out.withColumn(name, step.bitwiseAND(F.lit(mask)))
    lon_i = F.when(odd, F.col("__gh_a")).otherwise(F.col("__gh_b")).cast("double")
    lat_i = F.when(odd, F.col("__gh_b")).otherwise(F.col("__gh_a")).cast("double")
    lon_bits = F.floor((F.length(c) * 5 + 1) / 2)
    lat_bits = F.floor(F.length(c) * 5 / 2)
    halving = F.when(valid & ~short, _halving_centre(c))
    return (
        out.withColumn(lat, F.when(short, F.lit(-90.0) + (lat_i + 0.5) * 180.0 / F.pow(F.lit(2.0), lat_bits))
                       .otherwise(halving.getField("latitude")))
        .withColumn(lon, F.when(short, F.lit(-180.0) + (lon_i + 0.5) * 360.0 / F.pow(F.lit(2.0), lon_bits))
                    .otherwise(halving.getField("longitude")))
        .drop("__gh_v", "__gh_a", "__gh_b")
    )
