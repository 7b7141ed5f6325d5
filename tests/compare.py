"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from homescope.tables import TABLES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if v != v else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
