"""Positions and their spread on small hand-made logs."""

import statistics

from riskweave.functions.geohash import with_coordinates
from riskweave.operators import enrich, profile

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def centre(code):
    """Centre of a geohash cell by halving intervals, longitude first."""
    spans = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = [ALPHABET.index(c) >> shift & 1 for c in code for shift in (4, 3, 2, 1, 0)]
    for i, bit in enumerate(bits):
        low, high = spans[i % 2]
        spans[i % 2] = [(low + high) / 2, high] if bit else [low, (low + high) / 2]
    return sum(spans[1]) / 2, sum(spans[0]) / 2


def log(spark):
    rows = [(1, 1, "ezs42"), (1, 1, "u4pruydqqvj"), (1, 2, "9q8y"), (1, 2, None), (1, None, "ezs4"), (2, 1, "ezs42"), (2, 3, "EZS42"), (3, 1, ""), (3, 2, "a")]
    more = dict(time="'07:15:00'", device2="'KELVO X21'", version="'7.0.5'", os="102", mac1="if(uid = 1, 'm', null)", mac2="'n'")
    return rows, spark.createDataFrame(rows, "uid long, day int, geo_code string").selectExpr("*", *[f"{v} as {k}" for k, v in more.items()])


def test_cells_become_their_centres(spark):
    assert centre("ezs42") == (42.60498046875, -5.60302734375)
    _, events = log(spark)
    for r in with_coordinates(events).collect():
        valid = r.geo_code in ("ezs42", "u4pruydqqvj", "9q8y", "ezs4")
        assert (r.latitude, r.longitude) == (centre(r.geo_code) if valid else (None, None))


def test_spread_of_positions(spark):
    _, events = log(spark)
    found = {r.uid: r for r in profile.geo_spread(events).collect()}
    places = [centre(c) for c in ("ezs42", "u4pruydqqvj", "9q8y", "ezs4")]
    for i, name in enumerate(("lat", "lon")):
        values = [p[i] for p in places]
        expected = max(values), min(values), statistics.stdev(values), max(values) - min(values)
        assert all(abs(found[1][f"{name}_{s}"] - e) < 1e-9 for s, e in zip(("max", "min", "std", "range"), expected, strict=True))
        assert found[2][f"{name}_range"] == 0 and found[2][f"{name}_std"] is None and found[3][f"{name}_max"] is None


def test_movement_within_days(spark):
    _, events = log(spark)
    found = {r.uid: r for r in profile.geo_daily_movement(events).collect()}
    a, b = centre("ezs42"), centre("u4pruydqqvj")
    for i, name in enumerate(("lat", "lon")):
        days = [abs(a[i] - b[i]), 0.0]  # the row without a day counts for none
        expected = max(days), statistics.stdev(days), statistics.mean(days)
        assert all(abs(found[1][f"{name}_day_range_{s}"] - e) < 1e-9 for s, e in zip(("max", "std", "mean"), expected, strict=True))
        assert found[2][f"{name}_day_range_mean"] == 0 and found[3][f"{name}_day_range_mean"] is None


def test_enriched_events(spark):
    _, events = log(spark)
    rows = enrich.enrich_events(events, "m").collect()
    assert len(rows) == 9
    for r in rows:
        assert (r.hour, r.day_part, r.brand, r.major_version, r.os_text) == (7, 1, "KELVO", "7", "102")
        assert r.geo_region == (None if r.geo_code is None else r.geo_code[:2]) and (r.mac1_flag, r.mac2_flag) == (int(r.uid == 1), 0)
