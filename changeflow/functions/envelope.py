"""Parsing of change envelopes.

A change record's ``value`` is a JSON envelope ``{"before":…, "after":…, "source":…,
"op":…}``.  Some converters wrap it as ``{"schema":…, "payload":{…}}``; the payload
then replaces the envelope.  Each value is parsed exactly once into a VARIANT, which
keeps every digit of every number and lets us read members lazily.

The parse sits inside a one-row ``inline`` generator.  That is deliberate: Catalyst
pushes filters below projections by inlining their expressions, which would parse
the JSON once for the filter and once more for the projection.  Filters cannot be
pushed below a generator's output, so every record is parsed once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A struct cast succeeds only for JSON objects, so a try-cast to a one-field
# struct is a cheap "is this an object?" test that does not walk the value.
_OBJECT_PROBE = "struct<object_probe:int>"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_object(expr: str) -> str:
    """SQL text: true when the VARIANT expression holds a JSON object."""
    return f"(try_variant_get({expr}, '$', '{_OBJECT_PROBE}') IS NOT NULL)"


def parse_envelopes(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``kind`` (tombstone / unreadable / change) and ``env`` (the unwrapped envelope).

    All input columns are kept (unused ones are pruned by the optimizer).  ``env`` is null unless kind is ``change``.
    """
    keep = list(log.columns)
    parsed = log.select(*keep, F.col(value_col).isNull().alias("_is_tombstone"),
                        F.expr(f"try_parse_json(cast(`{value_col}` as string))").alias("_v"))
    payload = "variant_get(_v, '$.payload')"
    env = f"CASE WHEN {is_object('_v')} THEN CASE WHEN {is_object(payload)} THEN {payload} ELSE _v END END"
    gen = parsed.selectExpr(*[f"`{c}`" for c in keep],
                            f"inline(array(named_struct('env', {env}, 'tomb', _is_tombstone)))")
    kind = "CASE WHEN tomb THEN 'tombstone' WHEN env IS NULL THEN 'unreadable' ELSE 'change' END AS kind"
    return gen.selectExpr(*[f"`{c}`" for c in keep], "env", kind)


def with_change_fields(env_df: DataFrame) -> DataFrame:
    """Derive op, before/after images, the row key and the commit time from ``env``.

    Key rule: the integer ``after.id``; for deletes (op ``d``) the integer ``before.id``.
    ``key_issue`` names why a readable change has no usable key
    (``missing_key``, ``null_key`` or ``wrong_type``), else it is null.
    """
    after = "variant_get(env, '$.after')"
    before = "variant_get(env, '$.before')"
    df = env_df.withColumns({
        "op": F.expr("try_variant_get(env, '$.op', 'string')"),
        "after": F.expr(f"CASE WHEN {is_object(after)} THEN {after} END"),
        "before": F.expr(f"CASE WHEN {is_object(before)} THEN {before} END"),
        "source_ms": F.expr("try_variant_get(env, '$.source.ts_ms', 'bigint')"),
    })
    df = df.withColumn("_key_v", F.expr("variant_get(CASE WHEN op = 'd' THEN before ELSE after END, '$.id')"))
    df = df.withColumn("_key_t", F.expr("schema_of_variant(_key_v)"))
    integer = F.col("_key_t").isin(*INTEGER_TYPES)
    df = df.withColumns({
        "id": F.when(integer, F.expr("try_variant_get(_key_v, '$', 'bigint')")),
        "key_issue": F.when(F.col("kind") != "change", F.lit(None).cast("string"))
        .when(F.col("_key_v").isNull(), "missing_key")
        .when(F.col("_key_t") == "VOID", "null_key")
        .when(~integer | F.expr("try_variant_get(_key_v, '$', 'bigint') IS NULL"), "wrong_type"),
    })
    return df.drop("_key_v", "_key_t")


def changes(log: DataFrame, value_col: str = "value") -> DataFrame:
    """``parse_envelopes`` followed by ``with_change_fields``."""
    return with_change_fields(parse_envelopes(log, value_col))


def json_path(name: str) -> str:
    """A VARIANT path for one member name (quoted when it is not a plain identifier)."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return "$." + name
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def member(image: str | Column, name: str, data_type: str = "variant") -> Column:
    """A member of a VARIANT object cast to ``data_type``; null when absent or not castable."""
    img = F.col(image) if isinstance(image, str) else image
    return F.try_variant_get(img, json_path(name), data_type)
