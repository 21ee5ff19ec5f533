"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Row, SparkSession

from changeflow.sources.tables import CHANGE_LOG_SCHEMA

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)


def envelope(op: str | None, after: dict | None = None, before: dict | None = None, ts_ms: int = 1_788_000_000_000,
             wrap: bool = False) -> str:
    env = {"before": before, "after": after, "source": {"ts_ms": ts_ms, "file": "bin.1", "pos": 4, "row": 0}}
    if op is not None:
        env["op"] = op
    if wrap:
        env = {"schema": {}, "payload": env}
    return json.dumps(env)


def change_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (topic, partition, offset, value text or None)."""
    data = [(None, v.encode() if v is not None else None, t, p, o, T0 + dt.timedelta(seconds=o), 0)
            for t, p, o, v in rows]
    return spark.createDataFrame(data, CHANGE_LOG_SCHEMA)


def catalog_rows(columns: list[tuple[str, str, str | None, bool]]) -> list[Row]:
    """(name, base_type, type_args, not_null) → catalog rows in declared order."""
    return [Row(ordinal=i + 1, column_name=n, base_type=b, type_args=a, is_unsigned=False, not_null=nn)
            for i, (n, b, a, nn) in enumerate(columns)]
