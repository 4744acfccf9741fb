"""Comparing query results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["service_requests", "friend_lists", "kmeans_points", "centroid_seeds",
          "browse_sessions", "weather_readings"]


def oracle(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _plain(v):
    """Lists, Spark rows and DuckDB structs (dicts, in field order) become plain tuples."""
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Order-free comparison with a relative tolerance for floats."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((_plain(r) for r in actual), key=lambda r: _key(_norm(r)))
    e = sorted((_plain(r) for r in expected), key=lambda r: _key(_norm(r)))
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            _assert_close(u, v, rel)


def _assert_close(u, v, rel):
    if isinstance(u, float) or isinstance(v, float):
        if u is None or v is None:
            assert u is v, (u, v)
        elif math.isnan(u) or math.isnan(v):
            assert math.isnan(u) and math.isnan(v)
        else:
            assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (u, v)
    elif isinstance(u, tuple) and isinstance(v, tuple):
        assert len(u) == len(v), (u, v)
        for p, q in zip(u, v):
            _assert_close(p, q, rel)
    else:
        assert u == v, (u, v)
