"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TRIP_TABLES = [f"tripdata_2023_0{i}" for i in range(1, 6)]
SOURCE_TABLES = TRIP_TABLES + ["landing_objects", "fetch_attempts", "taxi_zones"]


def duckdb_over(folder: str, tables=SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    """Rows as tuples of comparable values (floats to 6 decimals, lists to tuples)."""
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected) -> bool:
    return sorted(normalize(actual), key=_key) == sorted(normalize(expected), key=_key)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalize(actual), normalize(expected)
    if ordered:
        assert a == e
        return
    a_sorted, e_sorted = sorted(a, key=_key), sorted(e, key=_key)
    if a_sorted != e_sorted:
        missing = [r for r in e_sorted if r not in a_sorted][:5]
        extra = [r for r in a_sorted if r not in e_sorted][:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; missing {missing}; extra {extra}")
