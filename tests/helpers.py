"""Comparing Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "flights", "flight_lines", "menu_lines", "contact_lines", "people", "baby_names",
    "text_lines", "posts", "svm_lines", "regression_lines",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (1, f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(norm(x) for x in v))
    return (5, str(v))


def spark_rows(df, ordered: bool = False):
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return rows if ordered else sorted(rows)


def duck_rows(con, sql: str, ordered: bool = False):
    rows = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    return rows if ordered else sorted(rows)


def rows(df):
    """Plain collected rows as tuples."""
    return [tuple(r) for r in df.collect()]
