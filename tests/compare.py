"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["change_log", "schema_history", "broker_topics", "offset_commits", "shipment_snapshot", "spec_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    def key(r):
        return tuple((x is None, str(type(x)), str(x)) for x in r)

    a, b = sorted(spark_rows, key=key), sorted(duck_rows, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark     {x}\n expected  {y}"
