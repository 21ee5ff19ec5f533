"""Merging keyed changes into a target table.

The change frame holds one row per key (see ``latest_changes``) with the flags
``_delete`` (the key's last change is a delete) and ``_fresh`` (the key was deleted and
written again in this input, so it must be inserted anew rather than updated), plus the
typed image columns.  Target columns the changes do not carry (warehouse-only columns
such as a load tag) are kept on update and null on insert.  Null target keys never match.

Two physical strategies give the same result:

* a change set whose counted rows and measured bytes are within fixed bounds is broadcast,
  so the target is only scanned, never shuffled;
* otherwise one full outer join shuffles both sides by key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A change set is broadcast to the target scan only when both its counted rows and its
# measured size (JSON bytes of its images) are within these bounds.
BROADCAST_CHANGES = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024


def _out_columns(target: DataFrame, changes: DataFrame, keys: list[str], add_new: bool) -> list[str]:
    flags = {"_delete", "_fresh"}
    image = [c for c in changes.columns if c not in flags]
    cols = list(target.columns)
    if add_new:
        cols += [c for c in image if c not in cols]
    return cols


def update_matched(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key matches a row take that row's columns (nulls included); nothing is added."""
    image = [c for c in rows.columns if c not in keys and c in target.columns]
    r = rows.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in image], F.lit(True).alias("_m"))
    j = target.join(r, keys, "left")
    return j.select(*[F.when(F.col("_m"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in image else F.col(c)
                      for c in target.columns])


def insert_unmatched(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """All target rows, plus rows whose key matches no target key (missing target columns null)."""
    new = rows.join(target.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), keys, "left_anti")
    return target.unionByName(new.select(*[c for c in rows.columns if c in target.columns]), allowMissingColumns=True) \
        .select(*target.columns)


def _without_key(keys: list[str]) -> Column:
    """Rows that no change can match; they stay out of full outer joins, where they would all meet in one task."""
    return reduce(or_, [F.col(k).isNull() for k in keys])


def upsert(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Update matched keys and insert new ones as one unit (both judged against the original target)."""
    image = [c for c in rows.columns if c not in keys and c in target.columns]
    t = target.where(~_without_key(keys)).withColumn("_t", F.lit(True))
    r = rows.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in image], F.lit(True).alias("_c"))
    j = t.join(r, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in image:
            cols.append(F.when(F.col("_c"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_t"), F.col(c)).alias(c))
    return j.select(*cols).unionByName(target.where(_without_key(keys)))


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str], add_new_columns: bool = True,
                  broadcast_rows: int | None = None, broadcast_bytes: int | None = None) -> DataFrame:
    """Apply upserts, deletes and re-creates to ``target`` by key.

    ``changes`` must hold one row per key.  ``broadcast_rows`` and ``broadcast_bytes`` are its
    measured row count and size when the caller has them (e.g. after a checkpoint); if both are given and
    within ``BROADCAST_CHANGES`` rows and ``BROADCAST_BYTES``, the broadcast strategy is used.
    """
    out = _out_columns(target, changes, keys, add_new_columns)
    image = [c for c in changes.columns if c not in ("_delete", "_fresh") and c not in keys]
    renamed = changes.select(*keys, "_delete", "_fresh", *[F.col(c).alias(f"_new_{c}") for c in image])

    def merged_row() -> list:
        cols = []
        for c in out:
            if c in keys:
                cols.append(F.col(c))
            elif c in image:
                cols.append(F.when(F.col("_c").isNotNull(), F.col(f"_new_{c}")).otherwise(
                    F.col(c) if c in target.columns else F.lit(None)).alias(c))
            else:
                cols.append(F.col(c) if c in target.columns else F.lit(None).alias(c))
        return cols

    def insert_row(df: DataFrame) -> DataFrame:
        cols = []
        for c in out:
            if c in keys:
                cols.append(F.col(c))
            elif c in image:
                cols.append(F.col(f"_new_{c}").alias(c))
            else:
                cols.append(F.lit(None).alias(c))
        return df.select(*cols)

    fresh_inserts = insert_row(renamed.where(F.col("_fresh") & ~F.col("_delete")))
    c_side = renamed.withColumn("_c", F.lit(True))
    small_enough = (broadcast_rows is not None and broadcast_rows <= BROADCAST_CHANGES
                    and broadcast_bytes is not None and broadcast_bytes <= BROADCAST_BYTES)
    if small_enough:
        small = F.broadcast(c_side)
        # Target rows: untouched ones pass, updated ones take the image, deleted or re-created ones go.
        kept = target.join(small, keys, "left").where(F.col("_c").isNull() | (~F.col("_delete") & ~F.col("_fresh")))
        kept = kept.select(*merged_row())
        # Keys already in the target, found by probing the broadcast keys with a target scan.
        present = target.select(*keys).join(F.broadcast(c_side.select(*keys)), keys, "inner").distinct()
        new = c_side.where(~F.col("_delete") & ~F.col("_fresh")).join(F.broadcast(present), keys, "left_anti")
        inserts = insert_row(new)
    else:
        t = target.where(~_without_key(keys)).withColumn("_t", F.lit(True))
        j = t.join(c_side, keys, "full_outer")
        kept = j.where(F.col("_t") & (F.col("_c").isNull() | (~F.col("_delete") & ~F.col("_fresh")))) \
            .select(*merged_row())
        keyless = target.where(_without_key(keys)).join(c_side.where(F.lit(False)), keys, "left")
        kept = kept.unionByName(keyless.select(*merged_row()))
        inserts = insert_row(j.where(F.col("_t").isNull() & ~F.col("_delete") & ~F.col("_fresh")))
    return kept.select(*out).unionByName(inserts.select(*out)).unionByName(fresh_inserts.select(*out))


def merge_impact(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """What applying ``changes`` (one row per key, with ``_delete`` and ``_fresh``) would do to ``target``.

    One row: target rows updated, deleted (including re-created keys' old rows) and untouched
    (null keys included), and rows inserted.  The target is reduced to key counts before the join.
    """
    t = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    c = changes.select(*keys, "_delete", "_fresh", F.lit(True).alias("_c"))
    j = t.join(c, keys, "full_outer")
    matched = F.col("_n").isNotNull() & F.col("_c").isNotNull()
    for_t = F.coalesce(F.col("_n"), F.lit(0))
    return j.agg(
        F.sum(F.when(matched & ~F.col("_delete") & ~F.col("_fresh"), for_t).otherwise(0)).cast("bigint")
        .alias("rows_updated"),
        F.sum(F.when(matched & (F.col("_delete") | F.col("_fresh")), for_t).otherwise(0)).cast("bigint")
        .alias("rows_deleted"),
        F.count(F.when(F.col("_c").isNotNull() & ~F.col("_delete") & (F.col("_fresh") | F.col("_n").isNull()), 1))
        .alias("rows_inserted"),
        F.sum(F.when(F.col("_c").isNull(), for_t).otherwise(0)).cast("bigint").alias("rows_untouched"),
    )
