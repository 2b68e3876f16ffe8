"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from marketlens.sources import TABLE_NAMES


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(directory)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    return cols, rows


def assert_same(df, directory: str, sql: str, allow_empty: bool = False) -> None:
    cols, expected = sql_rows(directory, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of(df)
    if not allow_empty:
        assert actual, "empty result"
    diff_missing = Counter(expected) - Counter(actual)
    diff_extra = Counter(actual) - Counter(expected)
    assert not diff_missing and not diff_extra, (
        f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
    )
