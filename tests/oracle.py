"""Compare a Spark job's rows with an SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow as pa

INPUT_TABLES = ("cost_matrix", "revenue", "calendar", "centers", "concepts", "accounts", "budget")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, sorted(rows_of(table), key=_key)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    table = duck(folder).execute(sql).to_arrow_table()
    return table.column_names, sorted(rows_of(table), key=_key)


def assert_same(df, folder: str, sql: str) -> int:
    """Assert the job's rows equal the SQL's rows as a multiset, with the same
    column names in the same order; returns the row count."""
    names, got = spark_rows(df)
    want_names, want = sql_rows(folder, sql)
    assert names == want_names, (names, want_names)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first: {bad}")
    return len(got)
