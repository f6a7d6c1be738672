"""Run an expected-result SQL statement in DuckDB over a data folder and compare it with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def same_rows(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    con = duck(data_dir)
    expected = rows_of(con.execute(sql).fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    if expected == got:
        return True, ""
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    return False, f"missing {missing} extra {extra}"
