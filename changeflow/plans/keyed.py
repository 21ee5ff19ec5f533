"""Replication by a declared primary key of any columns, with an order of changes that the caller names.

Log positions order the changes of one topic partition only.  Changes that come from elsewhere (an export, an audit table, several
topics) are ordered by columns of their own, and their tables may have keys of several columns and any type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import ddl
from ..operators.merge import apply_changes
from ..sinks.tables import VersionedTable
from .replicate import TableResult, materialize


def declared_key(ddl_events: DataFrame, database: str, table: str) -> list[str]:
    """The primary key's columns, in declared order, from a table's latest CREATE TABLE."""
    constraints = ddl.constraint_catalog(ddl.create_table_events(ddl_events))
    found = constraints.where((F.col("db") == database) & (F.col("table_name") == table) & (F.col("kind") == "primary")).select("columns").first()
    if found is None:
        raise ValueError(f"{database}.{table} declares no primary key")
    return list(found["columns"])


def latest_rows(changes: DataFrame, keys: list[str], order: list[str | Column], is_delete: Column) -> DataFrame:
    """One row per key: the image of its last change, ``_delete``, and ``_fresh`` if it was deleted before and then written again.

    Nulls come first in ``order``, and deletes last among equal changes.  It is an aggregation that tasks begin before the
    shuffle, so a key with very many changes costs no more than others.
    """
    image = [c for c in changes.columns if c not in keys]
    place = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], is_delete.alias("_delete"))
    # Among changes that are equal in order, the image settles which one wins, so that reruns agree.
    last = F.max(F.struct(place.alias("place"), F.struct(*image).alias("image")))
    found = changes.groupBy(*keys).agg(last.alias("last"), F.max(is_delete.cast("int")).alias("deletes"))
    deleted = F.col("last.place._delete")
    return found.select(*keys, deleted.alias("_delete"), (~deleted & (F.col("deletes") == 1)).alias("_fresh"), *[F.col(f"last.image.{c}").alias(c) for c in image])


def replicate_keyed(changes: DataFrame, op: str, keys: list[str], order: list[str | Column], target: DataFrame, store: VersionedTable,
                    quarantine: str) -> TableResult:
    """Apply changes (an image's columns, and ``op``, which is ``d`` for deletes) to ``target`` and commit the result to ``store``.

    Changes with a null in their key are written to the folder ``quarantine`` with a reason; target rows with one stay as they are.
    A change of a key updates all its target rows.  A key without any, or deleted earlier among the changes, becomes one new row.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    changes.where(~complete).withColumn("reason", F.lit("null_key")).write.mode("overwrite").parquet(quarantine)
    is_delete = F.coalesce(F.col(op) == "d", F.lit(False))
    good = changes.where(complete).withColumn("_is_delete", is_delete)
    image = [c for c in changes.columns if c != op]
    rows = materialize(latest_rows(good.select(*image, "_is_delete"), keys, order, F.col("_is_delete")).drop("_is_delete"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))).alias("bytes")).first()
    path = store.commit(apply_changes(target, rows, keys, broadcast_rows=size["n"], broadcast_bytes=size["bytes"] or 0))
    return TableResult(table="", status="ok", path=path, n_changes=size["n"], columns=target.columns)
