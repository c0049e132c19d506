"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def normalise(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        if hasattr(value, "asDict"):
            return tuple(normalise(v) for v in value)
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(sort_key(v) for v in value))
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, (int, float)):
        return (3, value)
    return (4, str(value))


def as_multiset(rows) -> list:
    return sorted((normalise(tuple(r)) for r in rows), key=sort_key)


def duckdb_with_tables(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def first_difference(a: list, b: list) -> str:
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return f"only in job: {extra}\nonly in reference: {missing}"
