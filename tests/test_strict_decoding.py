"""Values that do not fit their column's type become null, and never stop a job."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.functions.decode import decode_value


@pytest.mark.parametrize("json, data_type, rule, expected", [
    ("12.34", "decimal(12,2)", "value", Decimal("12.34")), ("12.345", "decimal(12,2)", "value", None), ('"12.30"', "decimal(12,2)", "value", Decimal("12.30")),
    ("true", "decimal(12,2)", "value", None), ("12345678901234567.123", "decimal(20,3)", "value", Decimal("12345678901234567.123")),
    ("3.7", "bigint", "value", None), ("true", "bigint", "value", None), ("7", "bigint", "value", 7), ("null", "bigint", "value", None),
    ("9223372036854775807", "timestamp_ntz", "millis", None), ("-9223372036854775808", "timestamp_ntz", "micros", None),
    ("9223372036854775807", "timestamp", "instant", None), ("0", "timestamp_ntz", "millis", dt.datetime(1970, 1, 1)),
    ('"2026-09-03T10:11:12.5Z"', "timestamp_ntz", "millis", None), ("99999999999", "date", "days", None),
])
def test_one_value(spark, json, data_type, rule, expected):
    value = F.parse_json(F.col("j"))
    assert spark.createDataFrame([(json,)], "j string").select(decode_value(value, data_type, rule)).first()[0] == expected
