"""Histories: every version of a row with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

SOURCE_POSITION = {"source_file": ("$.source.file", "string"), "source_pos": ("$.source.pos", "bigint"),
                   "source_row": ("$.source.row", "bigint")}


def sent_once(keyed: DataFrame) -> DataFrame:
    """Each change of one table once: id, source_ms, offset, op, after.

    A connector that restarts sends changes again under new offsets.  Those share their place in the source's own
    log and count at their lowest offset.  Changes that don't name their place are kept apart by offset.
    """
    place = [F.try_variant_get("env", path, kind).alias(name) for name, (path, kind) in SOURCE_POSITION.items()]
    placed = keyed.select("id", "source_ms", "offset", "op", "after", *place)
    unplaced = F.when(F.coalesce("source_file", F.col("source_pos").cast("string")).isNull(), F.col("offset"))
    return placed.groupBy("id", "source_ms", *SOURCE_POSITION, unplaced.alias("_unplaced")).agg(
        F.min("offset").alias("offset"), F.min_by("op", "offset").alias("op"), F.min_by("after", "offset").alias("after")) \
        .drop("_unplaced", *SOURCE_POSITION)


def row_versions(changes: DataFrame) -> DataFrame:
    """Number the versions of each id and give their time spans.

    ``changes`` holds id, source_ms, offset, is_delete and any further columns.  Each change that isn't a delete opens
    a version; the id's next change, deletes included, ends it.

    Rows are dealt to ranges of (id, time), so an id with a large share of all changes spreads over many tasks.  Spans and
    numbers are worked out within each range; ids that go on in another range then take up what lies before and after.
    """
    checkpoint_root(changes.sparkSession)
    ranged = changes.repartitionByRange("id", "source_ms", "offset").withColumn("_range", F.spark_partition_id()).checkpoint()
    opens = (~F.col("is_delete")).cast("long")
    parts = ranged.groupBy("id", "_range").agg(F.sum(opens).alias("n"), F.min(F.struct("source_ms", "offset")).alias("first"))
    of_id = Window.partitionBy("id").orderBy("_range")
    linked = parts.select("id", "_range", F.sum("n").over(of_id.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                          F.lead("first").over(of_id).alias("_following"))
    linked = linked.where(F.col("_before").isNotNull() | F.col("_following").isNotNull())

    here = Window.partitionBy("id", "_range").orderBy("source_ms", "offset")
    spans = ranged.withColumns({
        "_nth": F.sum(opens).over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next": F.lead(F.struct("source_ms", "offset")).over(here)})
    following = F.coalesce("_next", "_following")
    return spans.join(linked, ["id", "_range"], "left").where(~F.col("is_delete")).withColumns({
        "version": F.col("_nth") + F.coalesce("_before", F.lit(0)),
        "valid_from": F.timestamp_millis("source_ms"),
        "valid_to": F.timestamp_millis(following["source_ms"]),
        "is_current": following.isNull(),
    }).drop("_range", "_nth", "_next", "_before", "_following", "is_delete", "source_ms")
