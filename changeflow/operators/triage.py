"""Triage of bad change records: which still matter, and which can be mended from the message key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.envelope import INTEGER_TYPES

POSITION = ["topic", "partition", "offset"]
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def message_key_id(key: str = "key") -> Column:
    """The integer ``id`` in a record's own key, which may be wrapped in a ``payload``; else null."""
    parsed = F.try_parse_json(F.col(key).cast("string"))

    def row_id(v: Column) -> Column:
        found = F.try_variant_get(v, "$.id", "variant")
        return F.when(F.schema_of_variant(found).isin(*INTEGER_TYPES), F.try_variant_get(found, "$", "bigint"))

    def unwrapped(v: Column) -> Column:
        payload = F.try_variant_get(v, "$.payload", "variant")
        return F.when(F.try_variant_get(payload, "$", "struct<object_probe:int>").isNotNull(), payload).otherwise(v)

    return F.transform(F.array(parsed), lambda v: row_id(unwrapped(v)))[0]


def triage(records: DataFrame) -> DataFrame:
    """One row for each bad log position, with ``id`` from the message key and ``outcome``.

    ``records`` are parsed change records with their ``reason``.  Outcomes, first that holds: ``unknown`` (no id in the
    key), ``superseded`` (a good record of that row came later), ``repairable`` (the value holds a row image), ``lost``.
    """
    bad = records.where(F.col("reason").isNotNull()).dropDuplicates(POSITION).withColumn("id", message_key_id())
    good = records.where((F.col("kind") == "change") & F.col("reason").isNull())
    latest = good.groupBy("topic", "id").agg(F.max("offset").alias("_good"))
    no_after = F.expr("variant_get(env, '$.after') IS NULL OR is_variant_null(variant_get(env, '$.after'))")
    has_image = (F.col("kind") == "change") & (F.col("after").isNotNull() | (no_after & F.col("before").isNotNull()))
    outcome = (F.when(F.col("id").isNull(), "unknown").when(F.col("_good") > F.col("offset"), "superseded")
               .when(has_image, "repairable").otherwise("lost"))
    return bad.join(latest, ["topic", "id"], "left").withColumn("outcome", outcome).drop("_good")


def repaired(triaged: DataFrame) -> DataFrame:
    """The repairable records as log records that can be applied: their row image holds the id from the message key.

    A record without an ``after`` image becomes a delete of the row in ``before``.
    """
    deletes = F.coalesce(F.col("op") == "d", F.lit(False)) | F.col("after").isNull()

    def members(v: Column) -> Column:
        return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>"), F.expr("cast(map() as map<string,variant>)"))

    row_id = F.create_map(F.lit("id"), F.parse_json(F.col("id").cast("string")))
    image = F.map_concat(F.map_filter(members(F.when(deletes, F.col("before")).otherwise(F.col("after"))), lambda k, _: k != "id"), row_id)
    image = F.to_variant_object(image)
    mended = F.when(deletes, F.create_map(F.lit("before"), image, F.lit("op"), F.parse_json(F.lit('"d"')))) \
        .otherwise(F.create_map(F.lit("after"), image))
    others = F.map_filter(members(F.col("env")), lambda k, _: F.when(deletes, ~k.isin("before", "op")).otherwise(k != "after"))
    return triaged.where(F.col("outcome") == "repairable") \
        .withColumn("value", F.to_json(F.map_concat(others, mended)).cast("binary")).select(*LOG_COLUMNS)
