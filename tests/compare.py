"""Multiset comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = [
    "sale_feed",
    "rental_feed",
    "places",
    "isochrones",
    "flood_features",
    "store_search",
    "street_nodes",
    "street_ways",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, base_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (list(only_spark.items())[:5], list(only_duck.items())[:5])
    return len(s_rows)
