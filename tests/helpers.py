"""Comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual_rows, expected_rows, context: str = "") -> None:
    a, e = normalized(actual_rows), normalized(expected_rows)
    if a == e:
        return
    missing = [r for r in e if r not in a][:5]
    extra = [r for r in a if r not in e][:5]
    raise AssertionError(
        f"{context}: {len(a)} rows vs {len(e)} expected; "
        f"missing {missing}; unexpected {extra}")


def assert_matches_sql(df, sql: str, tables_dir: str, context: str = "") -> None:
    """The DataFrame holds exactly the rows the SQL returns (any order)."""
    expected = duck(tables_dir).execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, context)


def today() -> datetime.date:
    return datetime.datetime.now(datetime.timezone.utc).date()
