"""Temporal, decimal and envelope decoding on known values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.decode import decode_value, rule_for_declared, split_object_schema
from changeflow.functions.envelope import changes
from changeflow.functions.temporal import (days_to_date, micros_to_datetime, millis_to_datetime, parse_date_text,
                                           parse_datetime_text)

from .builders import change_log, envelope


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_epoch_decoding_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            millis_to_datetime(F.lit(1510660380123)).alias("ms"),
            millis_to_datetime(F.lit(-1500)).alias("neg"),
            micros_to_datetime(F.lit(1510660380123456)).alias("us"),
            days_to_date(F.lit(17484)).alias("d"),
            days_to_date(F.lit(-1)).alias("d_neg"),
            days_to_date(F.lit(24856)).alias("d_2038"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.ms == dt.datetime(2017, 11, 14, 11, 53, 0, 123000)
    assert row.neg == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
    assert row.us == dt.datetime(2017, 11, 14, 11, 53, 0, 123456)
    assert row.d == dt.date(2017, 11, 14)
    assert row.d_neg == dt.date(1969, 12, 31)
    assert row.d_2038 == dt.date(2038, 1, 20)


def test_text_temporals(spark):
    texts = ["2017-11-14T17:23:00+05:30", " 11/14/2017 11:53:00 ", "0000-00-00 00:00:00", "2017-11-14", "0000-00-00",
             "garbage"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_datetime_text("t").alias("ts"), parse_date_text("t").alias("d")).collect()
    got = {r.t: (r.ts, r.d) for r in rows}
    assert got["2017-11-14T17:23:00+05:30"][0] == dt.datetime(2017, 11, 14, 11, 53)
    assert got[" 11/14/2017 11:53:00 "][0] == dt.datetime(2017, 11, 14, 11, 53)
    assert got["0000-00-00 00:00:00"] == (None, None)
    assert got["2017-11-14"] == (None, dt.date(2017, 11, 14))
    assert got["0000-00-00"][1] is None
    assert got["garbage"] == (None, None)


def test_decimals_keep_every_digit(spark):
    df = spark.createDataFrame([('{"a": 12345678901234567.891}',), ('{"a": "9763.47"}',), ('{"a": 1e40}',)], "s string")
    vals = [r.v for r in df.select(decode_value(F.try_variant_get(F.try_parse_json("s"), "$.a", "variant"),
                                                "decimal(20,3)").alias("v")).collect()]
    assert vals == [Decimal("12345678901234567.891"), Decimal("9763.470"), None]


def test_declared_type_rules():
    assert rule_for_declared("DATETIME", "6") == ("timestamp_ntz", "micros")
    assert rule_for_declared("datetime", None) == ("timestamp_ntz", "millis")
    assert rule_for_declared("datetime", "3") == ("timestamp_ntz", "millis")
    assert rule_for_declared("date", None) == ("date", "days")
    assert rule_for_declared("tinyint", "1") == ("boolean", "boolean")
    assert rule_for_declared("decimal", "10,2") == ("decimal(10,2)", "value")
    assert rule_for_declared("enum", "'a,b','c)'") == ("string", "value")


def test_split_object_schema():
    assert split_object_schema("OBJECT<a: BIGINT, b: DECIMAL(4,2), c: OBJECT<x: STRING, y: VOID>>") == [
        ("a", "BIGINT"), ("b", "DECIMAL(4,2)"), ("c", "OBJECT<x: STRING, y: VOID>")]


def test_envelope_cases(spark):
    t = "src.db.visits"
    rows = [
        (t, 0, 1, envelope("c", {"id": 1, "name": "a"})),
        (t, 0, 2, envelope("u", {"id": 1, "name": None})),
        (t, 0, 3, envelope("r", {"id": 2, "name": "b"})),
        (t, 0, 4, envelope(None, {"id": 3, "name": "c"})),
        (t, 0, 5, envelope("c", {"id": 4, "name": "d"}, wrap=True)),
        (t, 0, 6, envelope("d", None, {"id": 2})),
        (t, 0, 7, None),
        (t, 0, 8, '{"before": {"id": 9}, "after": {"id": 9'),  # truncated JSON, made up for the test
        (t, 0, 9, envelope("c", {"id": "x"})),
        (t, 0, 10, envelope("c", {"id": None, "name": "e"})),
        (t, 0, 11, envelope("c", {"name": "f"})),
        (t, 0, 12, "[1, 2]"),
    ]
    got = {r.offset: (r.kind, r.op, r.id, r.key_issue) for r in changes(change_log(spark, rows)).collect()}
    assert got[1] == ("change", "c", 1, None)
    assert got[3] == ("change", "r", 2, None)
    assert got[4] == ("change", None, 3, None)
    assert got[5] == ("change", "c", 4, None)
    assert got[6] == ("change", "d", 2, None)
    assert got[7][0] == "tombstone"
    assert got[8][0] == "unreadable"
    assert got[9][3] == "wrong_type"
    assert got[10][3] == "null_key"
    assert got[11][3] == "missing_key"
    assert got[12][0] == "unreadable"
