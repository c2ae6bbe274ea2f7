"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movies", "ratings", "rating_lines", "catalog_lines", "title_queries", "id_queries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got, want, tol=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for x, y in zip(g, w):
        assert close(x, y, tol), f"{x} != {y}"
