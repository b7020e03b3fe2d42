"""Helpers that compare a Spark DataFrame with rows from DuckDB as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["searches", "ingest_runs", "page_responses", "asset_responses", "stored_objects", "image_records"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalize(v) for v in value))
    if isinstance(value, dict):
        return ("dict", tuple(sorted((k, normalize(v)) for k, v in value.items())))
    return ("val", value)


def bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df, root: str, sql: str) -> int:
    expected_cols, expected = duckdb_rows(root, sql)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    actual = bag(df.collect())
    expected = bag(expected)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected;\n"
                             f"missing {missing}\nextra {extra}")
    return len(actual)
