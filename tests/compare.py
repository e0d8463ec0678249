"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

from tessera.operators.reference import reference_sql as tessera_reference_sql

TABLES = (
    "archive_layouts", "layout_columns", "set_snapshots", "set_series",
    "series_ranges", "raw_archives", "fetch_log", "fragment_files",
)


def reference_sql() -> dict[str, str]:
    return tessera_reference_sql()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and False:
            return tuple(sorted(v))
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(expected: collections.Counter, got: collections.Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing={sum((expected - got).values())} {missing} extra={sum((got - expected).values())} {extra}"
