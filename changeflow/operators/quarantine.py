"""Quarantine: change records that cannot be applied, each with one reason.

Reasons, first that holds: ``unreadable`` (value is not a JSON object), ``missing_key``
(the key image — ``after``, or ``before`` for deletes — is absent or has no ``id``),
``null_key``, ``wrong_type`` (the id is not an integer), ``not_null`` (a column declared
NOT NULL is null or absent in a non-delete ``after``).  Tombstones are not bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import decode_payload
from .topics import table_of


def not_null_table(catalog: DataFrame) -> DataFrame:
    """(table_name, not_null_cols) from a column catalog: the NOT NULL columns of each table."""
    return catalog.where(F.col("not_null")).groupBy("table_name").agg(
        F.collect_list("column_name").alias("not_null_cols"))


def with_reason(ch: DataFrame, not_null: DataFrame | None = None) -> DataFrame:
    """Add ``reason`` (null for good records and tombstones) to parsed change records.

    ``not_null`` (table_name, not_null_cols) enables the NOT NULL check.  It has one row per
    table, so it is broadcast after a size check; each image is viewed as a
    ``map<string, variant>`` so that the listed columns can be looked up by name.
    """
    reason = (F.when(F.col("kind") == "tombstone", F.lit(None).cast("string"))
              .when(F.col("kind") == "unreadable", "unreadable")
              .when(F.col("key_issue").isNotNull(), F.col("key_issue")))
    if not_null is None:
        return ch.withColumn("reason", reason)
    from .offsets import bounded_broadcast
    nn = bounded_broadcast(not_null.select(F.col("table_name").alias("_nn_table"), "not_null_cols"))
    joined = ch.join(nn, table_of("topic") == F.col("_nn_table"), "left")
    members = F.try_variant_get("after", "$", "map<string,variant>")
    missing = F.exists(F.coalesce("not_null_cols", F.array().cast("array<string>")),
                       lambda c: F.element_at(members, c).isNull() | F.is_variant_null(F.element_at(members, c)))
    violation = ~F.coalesce(F.col("op") == "d", F.lit(False)) & missing
    return joined.withColumn("reason", reason.when(violation, "not_null")).drop("_nn_table", "not_null_cols")


def quarantined(ch_with_reason: DataFrame) -> DataFrame:
    """One row per distinct bad (topic, partition, offset): reason and the value as UTF-8 text."""
    bad = ch_with_reason.where(F.col("reason").isNotNull())
    return bad.select("topic", "partition", "offset", "reason", decode_payload("value").alias("value_text")) \
        .dropDuplicates(["topic", "partition", "offset"])


def quarantine_summary(bad: DataFrame) -> DataFrame:
    """Per (table_name, reason): n, first and last offset, earliest broker timestamp."""
    return bad.groupBy(table_of("topic").alias("table_name"), "reason").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_ts"))
