"""Operators over parsed change records.

Every operator here is an aggregation or a projection.  Per-key work uses aggregates
(``max`` of a struct ordered by offset, counts) rather than windows partitioned by key, so
a hot key is combined map-side before the shuffle and never lands whole in one task.
Byte-identical repeats of a log position collapse because counts are taken over
distinct (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.envelope import changes, member
from .offsets import n_seen, offset_bucket, offsets_seen
from .topics import table_of

POSITION = ["topic", "partition", "offset"]


def unwrap_envelope(log: DataFrame) -> DataFrame:
    """One flat envelope per distinct log position: kind, op, id, source_ms, has_before, has_after."""
    ch = changes(log)
    flat = ch.select(*POSITION, "kind", "op", "id", "source_ms",
                     F.col("before").isNotNull().alias("has_before"),
                     F.col("after").isNotNull().alias("has_after"))
    return flat.dropDuplicates(POSITION)


def extract_after(log: DataFrame) -> DataFrame:
    """Each distinct position's op and after-image as JSON text (null for deletes and unreadable records)."""
    ch = changes(log)
    after_json = F.when((F.col("kind") == "change") & (F.coalesce(F.col("op"), F.lit("")) != "d"),
                        F.to_json("after"))
    return ch.select(*POSITION, "op", after_json.alias("after_json")).dropDuplicates(POSITION)


def filter_by_op(log: DataFrame, ops: list[str]) -> DataFrame:
    """Distinct positions whose envelope op is in ``ops`` (exact, case-sensitive), with the integer after.id."""
    ch = changes(log).where((F.col("kind") == "change") & F.col("op").isin(*ops))
    after_id = member("after", "id")
    is_int = F.schema_of_variant(after_id).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return ch.select(*POSITION, F.when(is_int, F.try_variant_get(after_id, "$", "bigint")).alias("id")) \
        .dropDuplicates(POSITION)


def keyed_changes(log: DataFrame) -> DataFrame:
    """Readable records with an integer key (after.id, or before.id for deletes)."""
    return changes(log).where((F.col("kind") == "change") & F.col("id").isNotNull())


def latest_per_key(keyed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The change with the highest offset for each (topic, key): partition, offset, op, is_delete.

    A key stays in one partition, so the offset orders its changes; repeats of a position are
    the same record and tie harmlessly.
    """
    keys = keys or ["topic", "id"]
    best = keyed.groupBy(*keys).agg(F.max(F.struct("offset", "partition", "op")).alias("w"))
    return best.select(*keys, F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"),
                       F.col("w.op").alias("op"), F.coalesce(F.col("w.op") == "d", F.lit(False)).alias("is_delete"))


def current_state_by_topic(keyed: DataFrame) -> DataFrame:
    """Rows that exist after all changes: per (table, id) the winning change, unless it is a delete."""
    per_pos = keyed.groupBy("topic", "id", "partition", "offset").agg(
        F.first("op", ignorenulls=False).alias("op"), F.max("source_ms").alias("source_ms"))
    best = per_pos.groupBy("topic", "id").agg(
        F.max(F.struct("offset", "partition", "op", "source_ms")).alias("w"),
        F.count(F.lit(1)).alias("n_changes"))
    live = best.where(F.coalesce(F.col("w.op"), F.lit("")) != "d")
    return live.select(table_of("topic").alias("table_name"), "id", F.col("w.partition").alias("partition"),
                       F.col("w.offset").alias("offset"), F.coalesce(F.col("w.op"), F.lit("c")).alias("op"),
                       F.col("w.source_ms").alias("source_ms"), "n_changes")


def _salted_key_join(records: DataFrame, stats: DataFrame, keys: list[str], salts: int = 16) -> DataFrame:
    """Join per-key statistics back onto a key's records, spreading each key over ``salts`` tasks.

    The statistics side has one row per key; it is replicated ``salts`` times and the records
    pick a salt from their offset, so a key holding a large share of the records is processed
    by many tasks instead of one.
    """
    salted_stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_recs = records.withColumn("_salt", F.pmod(F.xxhash64("offset"), F.lit(salts)).cast("int"))
    return salted_recs.join(salted_stats, keys + ["_salt"], "inner").drop("_salt")


def delete_recreate_keys(keyed: DataFrame) -> DataFrame:
    """Keys that were deleted and later written again (insert semantics needed on replay).

    last_delete_offset: the highest delete below the key's last non-delete change;
    recreate_offset: the lowest non-delete change above that delete.
    """
    rec = keyed.select("topic", "id", "offset", (F.coalesce(F.col("op"), F.lit("")) == "d").alias("is_d"))
    stats = rec.groupBy("topic", "id").agg(
        F.max(F.when(~F.col("is_d"), F.col("offset"))).alias("last_write"),
        F.min(F.when(F.col("is_d"), F.col("offset"))).alias("first_delete"),
        F.max(F.struct("offset", "is_d")).alias("final"))
    candidates = stats.where(F.col("first_delete") < F.col("last_write")).select("topic", "id", "last_write", "final")
    deletes = _salted_key_join(rec.where("is_d"), candidates, ["topic", "id"]) \
        .where(F.col("offset") < F.col("last_write")) \
        .groupBy("topic", "id").agg(F.max("offset").alias("last_delete_offset"), F.first("final").alias("final"))
    writes = _salted_key_join(rec.where(~F.col("is_d")), deletes, ["topic", "id"]) \
        .where(F.col("offset") > F.col("last_delete_offset")) \
        .groupBy("topic", "id").agg(F.min("offset").alias("recreate_offset"),
                                    F.first("last_delete_offset").alias("last_delete_offset"),
                                    F.first("final").alias("final"))
    return writes.select(table_of("topic").alias("table_name"), "id", "last_delete_offset", "recreate_offset",
                         F.col("final.is_d").alias("final_is_delete"))


def redelivered_records(keyed: DataFrame) -> DataFrame:
    """Change events sent more than once under different offsets (same source identity)."""
    ident = keyed.select(
        "topic", "id", "op", "partition", "offset",
        F.try_variant_get("env", "$.source.file", "string").alias("source_file"),
        F.try_variant_get("env", "$.source.pos", "bigint").alias("source_pos"),
        F.try_variant_get("env", "$.source.row", "bigint").alias("source_row"),
        F.col("source_ms"),
    )
    identity = ["topic", "id", "op", "source_file", "source_pos", "source_row", "source_ms"]
    per_pos = ident.groupBy(*identity, "offset").agg(F.max("partition").alias("partition"))
    grouped = per_pos.groupBy(*identity).agg(
        F.max("partition").alias("partition"), F.count(F.lit(1)).alias("n_copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return grouped.where(F.col("n_copies") > 1).select(
        "topic", "id", "op", "source_file", "source_pos", "source_ms", "partition", "n_copies",
        "first_offset", "last_offset")


def landing_duplicates(log: DataFrame) -> DataFrame:
    """Log positions landed more than once, and whether all copies agree in every column.

    Keys and values are compared by their SHA-256, so that they aren't shuffled.
    """
    others = [c for c in log.columns if c not in POSITION]
    digests = {c: F.unhex(F.sha2(F.col(c).cast("binary"), 256)) for c in others
               if log.schema[c].dataType.typeName() in ("binary", "string")}
    log = log.withColumns(digests)
    same = [((F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & F.min(c).eqNullSafe(F.max(c))))
            for c in others]
    identical = same[0]
    for s in same[1:]:
        identical = identical & s
    return log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n_rows"), identical.alias("identical")) \
        .where(F.col("n_rows") > 1)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def change_counts_by_topic_op(log: DataFrame) -> DataFrame:
    """Daily record counts per (table, kind): c, u, d, r, none, tombstone or unreadable."""
    ch = changes(log)
    kind = (F.when(F.col("kind") != "change", F.col("kind"))
            .otherwise(F.coalesce(F.col("op"), F.lit("none"))))
    per_pos = ch.select(*POSITION, kind.alias("kind"), utc_date(F.col("timestamp")).alias("day")) \
        .groupBy(*POSITION).agg(F.first("kind").alias("kind"), F.first("day").alias("day"))
    return per_pos.groupBy(table_of("topic").alias("table_name"), "day", "kind").agg(F.count(F.lit(1)).alias("n"))


def lag_records(log: DataFrame, above_ms: int | None = None) -> DataFrame:
    """Readable records with a commit time, one per distinct position: table_name, lag_ms, source_ms, op.

    With ``above_ms``, only those that took longer; the others are dropped before repeats are.
    """
    ch = changes(log).where((F.col("kind") == "change") & F.col("source_ms").isNotNull())
    lag = F.unix_millis(F.col("timestamp")) - F.col("source_ms")
    if above_ms is not None:
        ch = ch.where(lag > above_ms)
    per_pos = ch.select(*POSITION, lag.alias("lag_ms"), "source_ms", "op", "timestamp") \
        .groupBy(*POSITION).agg(F.first("lag_ms").alias("lag_ms"), F.first("source_ms").alias("source_ms"),
                                F.first("op").alias("op"), F.first("timestamp").alias("timestamp"))
    return per_pos.withColumn("table_name", table_of("topic"))


# Quantile buckets: values are first counted per bucket of this width, then only the
# buckets holding the wanted ranks are opened.  Each window therefore spans at most
# one bucket's distinct values or one group's buckets, never a whole group's rows.
QUANTILE_BUCKET = 1 << 16


def exact_quantiles(values: DataFrame, group: str, value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Nearest-rank quantiles: for q = num/den, the smallest value with at least q·n values at or below it.

    Returns one row per group with one column per entry of ``quantiles``.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    buckets = counts.groupBy(group, F.floor(F.col(value) / QUANTILE_BUCKET).alias("b")).agg(F.sum("c").alias("bc"))
    wb = Window.partitionBy(group).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(group, "b", "bc", F.sum("bc").over(wb).alias("cum"),
                         F.sum("bc").over(Window.partitionBy(group)).alias("n"))
    targets = []
    for name, (num, den) in quantiles.items():
        rank = F.greatest(F.lit(1), F.floor((F.col("n") * num + (den - 1)) / den))
        targets.append(cum.select(group, "b", F.lit(name).alias("q"),
                                  (rank - (F.col("cum") - F.col("bc"))).alias("r"))
                       .where((F.col("r") >= 1) & (F.col("r") <= F.col("bc"))))
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    inside = counts.withColumn("b", F.floor(F.col(value) / QUANTILE_BUCKET)).join(target, [group, "b"])
    wv = Window.partitionBy(group, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(group, "q", value, "r", F.sum("c").over(wv).alias("cv"))
    picked = ranked.where(F.col("cv") >= F.col("r")).groupBy(group, "q").agg(F.min(value).alias("v"))
    return picked.groupBy(group).pivot("q", list(quantiles)).agg(F.first("v"))


def replication_lag_stats(log: DataFrame) -> DataFrame:
    """Exact commit-to-log delay per table: n, min, max, mean, p50 and p99 (nearest rank)."""
    lags = lag_records(log)
    basic = lags.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"))
    q = exact_quantiles(lags, "table_name", "lag_ms", {"p50_lag_ms": (50, 100), "p99_lag_ms": (99, 100)})
    return basic.join(q, "table_name", "left").select(
        "table_name", "n", "min_lag_ms", "max_lag_ms", "mean_lag_ms",
        F.col("p50_lag_ms").cast("bigint").alias("p50_lag_ms"), F.col("p99_lag_ms").cast("bigint").alias("p99_lag_ms"))


def approx_lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per table in one pass (mergeable sketch); n is exact."""
    lags = lag_records(log)
    return lags.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy).alias("qs"),
    ).select("table_name", "n", F.col("qs")[0].cast("bigint").alias("q50"),
             F.col("qs")[1].cast("bigint").alias("q90"), F.col("qs")[2].cast("bigint").alias("q99"))


def late_arrivals(log: DataFrame, threshold_ms: int = 600_000) -> DataFrame:
    """Per (table, commit day): changes that reached the log more than ``threshold_ms`` after commit."""
    lags = lag_records(log, above_ms=threshold_ms)
    return lags.groupBy("table_name", utc_date_of_millis(F.col("source_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max("lag_ms").alias("max_lag_ms"))


def approx_distinct_keys(log: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per table: exact record count (distinct positions) and a HyperLogLog estimate of distinct keys.

    A sketch has 2 ** ``log2_size`` counters; 14 give a standard error below 1%.
    """
    ch = changes(log).where(F.col("kind") == "change")
    buckets = ch.groupBy("topic", "partition", offset_bucket()).agg(
        offsets_seen(), F.hll_sketch_agg("id", F.lit(log2_size)).alias("keys"))
    return buckets.groupBy(table_of("topic").alias("table_name")).agg(
        n_seen().alias("n_records"), F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("approx_keys"))


def hot_keys_top_k(keyed: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequently changed keys of each table (ties broken by smaller id).

    ``row_number() <= k`` lets Spark trim each map task to its local top k before the
    shuffle, so the per-table window never sees more than k rows per task.
    """
    per_pos = keyed.groupBy("topic", "id", "partition", "offset").agg(F.count(F.lit(1)).alias("_c"))
    counts = per_pos.groupBy(table_of("topic").alias("table_name"), "id").agg(F.count(F.lit(1)).alias("n_changes"))
    w = Window.partitionBy("table_name").orderBy(F.col("n_changes").desc(), F.col("id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("table_name", F.col("rank").cast("int").alias("rank"), "id", "n_changes")


def split_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the tokens of free text split at every U+0020 space; empty tokens dropped."""
    words = texts.select(F.explode(F.split(F.col(text_col), " ")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def image_member_values(log: DataFrame, topic: str, name: str) -> DataFrame:
    """Per distinct position of ``topic``'s readable records: the after-image member ``name`` (VARIANT)."""
    ch = changes(log.where(F.col("topic") == topic)).where((F.col("kind") == "change") & F.col("after").isNotNull())
    return ch.select("partition", "offset", member("after", name).alias("v"), "op", "id") \
        .dropDuplicates(["partition", "offset"])



def current_state_summary(keyed: DataFrame) -> DataFrame:
    """Per table: keys seen, keys live after all changes, keys whose last change is a delete,
    keys deleted and written again, and the latest commit time seen."""
    is_d = F.coalesce(F.col("op") == "d", F.lit(False))
    per_pos = keyed.groupBy("topic", "id", "partition", "offset").agg(
        F.max(is_d.cast("int")).alias("d"), F.max("source_ms").alias("source_ms"))
    per_key = per_pos.groupBy("topic", "id").agg(
        F.max(F.struct("offset", "partition", "d")).alias("w"), F.max("d").alias("any_d"),
        F.max("source_ms").alias("source_ms"))
    return per_key.groupBy(table_of("topic").alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("w.d") == 0, 1)).alias("n_live"),
        F.count(F.when(F.col("w.d") == 1, 1)).alias("n_deleted"),
        F.count(F.when((F.col("w.d") == 0) & (F.col("any_d") == 1), 1)).alias("n_recreated"),
        F.max("source_ms").alias("last_source_ms"))
