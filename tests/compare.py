"""Comparing a Spark result with DuckDB SQL over the same exports."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from arrearscope.sources.schemas import INPUT_TABLES


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in (*INPUT_TABLES, "allocation_register"):
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise(tuple(r) for r in df.collect())


def sql_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(base_dir)
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def assert_same(df, base_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    diffs = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diffs, diffs[:5]
