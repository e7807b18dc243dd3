"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("daily_summaries", "crop_water_use", "archive_files", "ingest_runs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        rounded = round(value, digits)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    exact_a = Counter(tuple(_norm(v, 6) for v in row) for row in actual)
    exact_e = Counter(tuple(_norm(v, 6) for v in row) for row in expected)
    if exact_a == exact_e:
        return
    key = lambda row: tuple((v is None, str(_norm(v, 6))) for v in row)
    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert _close(tuple(a), tuple(e), rel), f"{a} != {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def _plain(value):
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    return value


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    expected = [tuple(_plain(v) for v in row) for row in expected]
    assert_same_rows(spark_rows(df), expected, rel)
