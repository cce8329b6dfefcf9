"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["usage_rows", "landed_files", "manifest_lines", "ingest_ledger", "scored_rows", "load_ledger"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in picked) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want, strict=True):
        assert g == w, f"{g} != {w}"
