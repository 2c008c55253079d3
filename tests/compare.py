"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math

import duckdb

INPUTS = ("countries", "states", "stations", "station_revisions", "inventory", "readings", "reading_revisions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUTS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str, float_tol: float = 1e-6) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        if g != w:
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol * max(1, abs(b)):
                    continue
                assert a == b, (g, w)
