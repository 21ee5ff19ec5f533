"""Read positions: high-water marks, start offsets, ledgers, lag and gaps.

A ledger row ``(topic, partition, next_offset)`` names the first offset not yet processed.
``-2`` as a start means "from the earliest record" (Kafka's convention).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .topics import in_database

EARLIEST = -2
# Offsets are grouped into buckets of this width when looking for gaps, so no task
# ever holds more than one bucket of one partition, however skewed the partitions are.
GAP_BUCKET = 1 << 20
# A ledger or start list has one row per topic partition; above this many rows it is
# joined with a shuffle instead of being broadcast.
BROADCAST_ROWS = 200_000


def offset_bucket() -> Column:
    """The range of offsets that one bitmap of ``offsets_seen`` covers; group by it and by topic and partition."""
    return F.bitmap_bucket_number("offset").alias("bucket")


def offsets_seen(where: Column | None = None) -> Column:
    """The offsets of a bucket as a bitmap, of the rows that ``where`` picks.

    Repeats set the same bit, and tasks combine their bitmaps before the shuffle, so counting distinct
    records moves a few bytes per thousand of them.
    """
    bit = F.bitmap_bit_position("offset")
    return F.bitmap_construct_agg(bit if where is None else F.when(where, bit)).alias("seen")


def n_seen() -> Column:
    """How many distinct offsets the bitmaps ``seen`` of several buckets hold."""
    return F.sum(F.bitmap_count("seen"))


def high_water_marks(log: DataFrame) -> DataFrame:
    """Per (topic, partition): max_offset, next_offset, n_records (distinct offsets), max_timestamp."""
    buckets = log.groupBy("topic", "partition", offset_bucket()).agg(
        offsets_seen(), F.max("offset").alias("last"), F.max("timestamp").alias("ts"))
    return buckets.groupBy("topic", "partition").agg(
        F.max("last").alias("max_offset"),
        (F.max("last") + 1).alias("next_offset"),
        n_seen().alias("n_records"),
        F.max("ts").alias("max_timestamp"),
    )


def ledger_positions(commits: DataFrame) -> DataFrame:
    """Saved position per (topic, partition): the largest non-null next_offset, null if all are null."""
    return commits.groupBy("topic", "partition").agg(F.max("next_offset").alias("saved_offset"))


def start_offsets(commits: DataFrame) -> DataFrame:
    """Start per ledger pair: the saved position, or 0 when the pair only has null commits."""
    return ledger_positions(commits).select(
        "topic", "partition", F.coalesce("saved_offset", F.lit(0)).cast("bigint").alias("start_offset"))


def discovered_partitions(topics: DataFrame, server: str, database: str) -> DataFrame:
    """(topic, partition) for every partition of the topics of one source database."""
    return topics.where(in_database(server, database)).select(
        "topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"))


def resolve_start_offsets(topics: DataFrame, commits: DataFrame, server: str, database: str) -> DataFrame:
    """Where each topic partition's next read starts.

    Discovered pairs without a ledger row start at -2 (earliest); ledger pairs start at their
    saved position (0 when only null positions were saved).  Ledger-only pairs are kept with
    ``discovered`` false so the caller can drop them before building reader options.
    """
    found = discovered_partitions(topics, server, database).withColumn("discovered", F.lit(True))
    saved = start_offsets(commits).withColumn("in_ledger", F.lit(True))
    both = found.join(saved, ["topic", "partition"], "full_outer")
    return both.select(
        "topic", "partition",
        F.when(F.col("in_ledger"), F.col("start_offset")).otherwise(F.lit(EARLIEST)).cast("bigint").alias("start_offset"),
        F.coalesce("discovered", F.lit(False)).alias("discovered"),
    )


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` only after checking that it has at most ``max_rows`` rows."""
    return F.broadcast(small) if small.count() <= max_rows else small


def resume_scan(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their (topic, partition)'s start offset; pairs without a start keep all.

    ``starts`` has (topic, partition, start_offset); -2 means earliest.
    """
    s = bounded_broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    kept = log.join(s, ["topic", "partition"], "left")
    keep = F.col("_start").isNull() | (F.col("_start") == EARLIEST) | (F.col("offset") >= F.col("_start"))
    return kept.where(keep).select(*log.columns)


def scan_offset_range(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in their partition's half-open range [from_offset, until_offset).

    ``ranges`` has (topic, partition, from_offset, until_offset); partitions without a range give nothing.
    """
    r = bounded_broadcast(ranges.select("topic", "partition", "from_offset", "until_offset"))
    joined = log.join(r, ["topic", "partition"], "inner")
    return joined.where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))) \
        .select(*log.columns)


def commit_offsets(commits: DataFrame, marks: DataFrame) -> DataFrame:
    """New ledger: each pair keeps the larger of its saved position and its new mark.

    ``marks`` has (topic, partition, next_offset) for the partitions processed in this run.
    Committing the same marks twice gives the same ledger.
    """
    old = ledger_positions(commits).withColumn("in_ledger", F.lit(True))
    new = marks.select("topic", "partition", F.col("next_offset").alias("mark"))
    both = old.join(new, ["topic", "partition"], "full_outer")
    return both.select(
        "topic", "partition",
        F.greatest("saved_offset", "mark").alias("next_offset"),
        (F.col("mark").isNotNull() & (F.col("saved_offset").isNull() | (F.col("mark") > F.col("saved_offset"))))
        .alias("advanced"),
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far behind the consumer is on each topic partition with records.

    start_offset is the saved position (0 if only nulls were saved, null if never committed);
    pending counts distinct offsets at or above it; oldest_pending_ts is the earliest broker
    timestamp among them.
    """
    saved = bounded_broadcast(start_offsets(commits).withColumnRenamed("start_offset", "_start"))
    j = log.select("topic", "partition", "offset", "timestamp").join(saved, ["topic", "partition"], "left")
    pending = F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))
    buckets = j.groupBy("topic", "partition", offset_bucket()).agg(
        offsets_seen(pending), F.max("_start").alias("_start"), F.max("offset").alias("last"),
        F.min(F.when(pending, F.col("timestamp"))).alias("ts"))
    return buckets.groupBy("topic", "partition").agg(
        F.max("_start").alias("start_offset"),
        (F.max("last") + 1).alias("end_offset"),
        n_seen().alias("pending"),
        F.min("ts").alias("oldest_pending_ts"),
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Holes in each (topic, partition)'s offset sequence: gap_start, gap_end, missing.

    Offsets are grouped into fixed-width buckets; gaps inside a bucket come from a window
    over that bucket only, gaps between buckets from a window over one row per bucket.
    """
    pos = log.select("topic", "partition", "offset").distinct() \
        .withColumn("bucket", F.floor(F.col("offset") / GAP_BUCKET))
    inner_w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    inner = pos.select("topic", "partition", F.lag("offset").over(inner_w).alias("a"), F.col("offset").alias("b"))
    edges = pos.groupBy("topic", "partition", "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    edge_w = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = edges.select("topic", "partition", F.lag("hi").over(edge_w).alias("a"), F.col("lo").alias("b"))
    pairs = inner.unionByName(across).where(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select("topic", "partition", (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"),
                        (F.col("b") - F.col("a") - 1).alias("missing"))


def offset_range_bounds(log: DataFrame, topic: str, skip: int, width: int) -> DataFrame:
    """Per partition of ``topic``: [min_offset + skip, min_offset + skip + width)."""
    return (log.where(F.col("topic") == topic).groupBy("topic", "partition")
            .agg(F.min("offset").alias("m"))
            .select("topic", "partition", (F.col("m") + skip).alias("from_offset"),
                    (F.col("m") + skip + width).alias("until_offset")))
