"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("plant_units", "registered_users", "meter_readings", "upload_files", "upload_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def _key(row):
    def tag(x):
        if x is None:
            return (0, 0)
        if isinstance(x, (int, float)):
            return (1, x)
        if isinstance(x, str):
            return (2, x)
        return (3, repr(x))

    return tuple(tag(x) for x in row)


def rows_match(spark_rows, duck_rows, ordered: bool = False):
    """Multiset (or ordered) row comparison with float tolerance; returns a message or None."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key(tuple(round(x, 3) if isinstance(x, float) else x for x in r)))
        b = sorted(b, key=lambda r: _key(tuple(round(x, 3) if isinstance(x, float) else x for x in r)))
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"row {i}: {ra} != {rb}"
    return None


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    return rows_match(got, expected, ordered)
