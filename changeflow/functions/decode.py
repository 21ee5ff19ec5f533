"""Typing of row-image values.

A column is decoded by a *rule* chosen from its declared MySQL type (or, failing that,
from the type observed in the data):

``value``    cast the JSON value to the Spark type (``try`` semantics: misfits are null)
``millis``   DATETIME(0-3): integers are epoch milliseconds, text is parsed
``micros``   DATETIME(4-6): integers are epoch microseconds, text is parsed
``days``     DATE: integers are epoch days, text ``yyyy-MM-dd`` is parsed
``instant``  TIMESTAMP: ISO text with an offset or ``Z``; integers are epoch milliseconds
``boolean``  TINYINT(1) / BIT(1) flags sent as 0/1
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .envelope import INTEGER_TYPES
from .temporal import (days_to_date, micros_to_datetime, millis_to_datetime, millis_to_instant, parse_date_text,
                       parse_datetime_text, parse_instant_text)

INTEGER_WORDS = ("tinyint", "smallint", "mediumint", "int", "integer", "bigint", "serial")
FLOAT_WORDS = ("float", "double", "real")
DECIMAL_WORDS = ("decimal", "numeric", "dec", "fixed")
TEMPORAL_WORDS = ("date", "datetime", "timestamp")


@dataclass(frozen=True)
class ColumnRule:
    """How one column of a row image is decoded."""

    name: str
    data_type: str
    rule: str = "value"


def datetime_precision(type_args: str | None) -> int:
    if type_args and type_args.strip().isdigit():
        return int(type_args.strip())
    return 0


def rule_for_declared(base_type: str, type_args: str | None, is_unsigned: bool = False) -> tuple[str, str]:
    """(Spark type, decode rule) for a declared MySQL column type.  Type words are case-insensitive."""
    base = (base_type or "").lower()
    args = (type_args or "").strip()
    if base == "datetime":
        return "timestamp_ntz", ("micros" if 4 <= datetime_precision(args) <= 6 else "millis")
    if base == "timestamp":
        return "timestamp", "instant"
    if base == "date":
        return "date", "days"
    if (base == "tinyint" and args == "1") or (base == "bit" and args in ("", "1")) or base in ("bool", "boolean"):
        return "boolean", "boolean"
    if base in INTEGER_WORDS or base == "year":
        # Unsigned BIGINT ids stay bigint: row keys and foreign keys never reach 2**63.
        return "bigint", "value"
    if base in DECIMAL_WORDS:
        parts = [p.strip() for p in args.split(",") if p.strip()]
        precision = int(parts[0]) if parts and parts[0].isdigit() else 10
        scale = int(parts[1]) if len(parts) > 1 and parts[1].isdigit() else 0
        if precision > 38:
            return "string", "value"
        return f"decimal({precision},{scale})", "value"
    if base in FLOAT_WORDS:
        return "double", "value"
    return "string", "value"


def rule_for_spark_type(data_type: str) -> str:
    """The decode rule to use when only a Spark type is known (no declaration)."""
    t = data_type.lower()
    if t == "timestamp_ntz":
        return "millis"
    if t == "timestamp":
        return "instant"
    if t == "date":
        return "days"
    if t == "boolean":
        return "boolean"
    return "value"


def observed_to_spark_type(variant_type: str) -> str:
    """Spark type for a member whose merged VARIANT type across a batch is ``variant_type``.

    Integers give bigint, numbers with fractions double, booleans boolean; text, all-null
    members, nested values and mixtures of numbers and text give string.
    """
    t = variant_type.strip().upper()
    if t in INTEGER_TYPES:
        return "bigint"
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", t)
    if m:
        return "bigint" if m.group(2) == "0" and int(m.group(1)) <= 18 else "double"
    if t in ("DOUBLE", "FLOAT"):
        return "double"
    if t == "BOOLEAN":
        return "boolean"
    return "string"


def split_object_schema(schema: str) -> list[tuple[str, str]]:
    """Split ``OBJECT<a: BIGINT, b: DECIMAL(4,2)>`` into [(name, type)] in the given order."""
    s = schema.strip()
    if not s.startswith("OBJECT<") or not s.endswith(">"):
        return []
    inner = s[len("OBJECT<"):-1]
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(inner):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(inner[start:i])
            start = i + 1
    if inner[start:].strip():
        fields.append(inner[start:])
    out = []
    for f in fields:
        name, _, typ = f.strip().partition(": ")
        if name.startswith("`") and name.endswith("`"):
            name = name[1:-1].replace("``", "`")
        out.append((name, typ))
    return out


def decode_value(value: Column, data_type: str, rule: str = "value") -> Column:
    """Decode one VARIANT value by ``rule`` into ``data_type``."""
    vtype = F.schema_of_variant(value)
    is_int = vtype.isin(*INTEGER_TYPES)
    is_text = vtype == F.lit("STRING")
    as_long = F.try_variant_get(value, "$", "bigint")
    as_text = F.try_variant_get(value, "$", "string")
    if rule == "millis":
        out = F.when(is_int, millis_to_datetime(as_long)).when(is_text, parse_datetime_text(as_text))
    elif rule == "micros":
        out = F.when(is_int, micros_to_datetime(as_long)).when(is_text, parse_datetime_text(as_text))
    elif rule == "days":
        out = F.when(is_int, days_to_date(as_long)).when(is_text, parse_date_text(as_text))
    elif rule == "instant":
        out = F.when(is_text, parse_instant_text(as_text)).when(is_int, millis_to_instant(as_long))
    elif rule == "boolean":
        out = F.when(is_int, as_long != 0).otherwise(F.try_variant_get(value, "$", "boolean"))
    else:
        return _exact_value(value, data_type.lower(), vtype)
    return out.try_cast(data_type)


def _exact_value(value: Column, data_type: str, vtype: Column) -> Column:
    """A value that fits ``data_type`` without rounding or conversion between kinds; else null."""
    got = F.try_variant_get(value, "$", data_type)
    number = re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type)
    if data_type not in ("bigint", "int", "smallint", "tinyint") and not number:
        return got
    # The widest decimal with as many digits before the point keeps whatever rounding would drop.
    whole = int(number[1]) - int(number[2]) if number else 19
    exact = F.try_variant_get(value, "$", f"decimal(38,{38 - whole})")
    return F.when((vtype != "BOOLEAN") & (exact == got), got)
