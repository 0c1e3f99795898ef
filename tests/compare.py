"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from marketlens.sources.schemas import TABLE_NAMES


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
