"""Row-set comparison of a Spark result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["op_log", "tx_log", "user_tags", "score_requests", "model_scores", "messages"]


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as multisets, same column names."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(rel.fetchall(), digits)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (f"rows {sum(got.values())} vs {sum(want.values())}; "
                   f"only in Spark {extra}; only in SQL {missing}")
