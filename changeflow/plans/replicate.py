"""Replication of change logs into current-state tables.

One table's run, as a single lazy plan up to two materialisation points:

1. parse each record once, classify it (tombstone, unreadable, bad key) and keep good ones;
2. keep the latest change per key with an aggregation (map-side combined, so hot keys are
   cheap), flagging deletes and keys deleted then written again — **checkpointed** to the
   shared checkpoint folder, which cuts lineage and lets the merge read it back cheaply;
3. type the winning images by the target's types, the declared DDL and the observed data;
4. merge into the target (broadcast when the change set is small, shuffle join otherwise);
5. write a new version of the target and switch to it only after the write succeeded.

Offsets are saved by the caller only after step 5 succeeded.
"""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import ColumnRule
from ..functions.envelope import changes
from ..operators import quarantine as qr
from ..operators.merge import apply_changes
from ..operators.typing import declared_rules, decode_image, observed_schema, observed_schema_count_bytes, table_rules
from ..session import checkpoint_root
from ..sinks.tables import VersionedTable

KEY_REASONS = ("unreadable", "missing_key", "null_key", "wrong_type")


def classified(log: DataFrame) -> DataFrame:
    """Parsed records with ``reason`` for unreadable values and unusable keys (tombstones: null)."""
    return qr.with_reason(changes(log))


def latest_changes(good: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key: the winning ``after`` image, its position, ``_delete`` and ``_fresh``.

    ``_fresh`` marks keys whose winner is a write but which also saw a delete in this input:
    they are inserted anew (warehouse-only columns reset) rather than updated.
    """
    keys = keys or ["topic", "id"]
    is_d = F.coalesce(F.col("op") == "d", F.lit(False))
    agg = good.groupBy(*keys).agg(
        F.max_by("after", F.struct("offset", "partition")).alias("after"),
        F.max(F.struct("offset", "partition", is_d.alias("is_d"))).alias("w"),
        F.max(is_d.cast("int")).alias("_any_delete"),
    )
    return agg.select(*keys, "after", F.col("w.offset").alias("offset"), F.col("w.partition").alias("partition"),
                      F.col("w.is_d").alias("_delete"),
                      (~F.col("w.is_d") & (F.col("_any_delete") == 1)).alias("_fresh"))


def winners_and_quarantine(recs: DataFrame, keys: list[str]) -> DataFrame:
    """One aggregation that yields both the latest change per key and the distinct bad records.

    Good records group by their key, bad records by their log position, so a single parse and a
    single shuffle produce the change set (``_bad`` false) and the quarantine (``_bad`` true,
    one row per position with its reason and text).  Tombstones are dropped.
    """
    bad = F.col("reason").isNotNull()
    usable = recs.where(bad | (F.col("kind") == "change"))
    key_cols = [F.when(~bad, F.col(k)).alias(k) for k in keys]
    group = F.struct(bad.alias("_bad"), *key_cols,
                     F.when(bad, F.col("topic")).alias("_topic"), F.when(bad, F.col("partition")).alias("_partition"),
                     F.when(bad, F.col("offset")).alias("_offset"))
    is_d = F.coalesce(F.col("op") == "d", F.lit(False))
    agg = usable.groupBy(group.alias("g")).agg(
        F.max_by(F.when(~bad, F.col("after")), F.struct("offset", "partition")).alias("after"),
        F.max(F.struct("offset", "partition", is_d.alias("is_d"))).alias("w"),
        F.max(is_d.cast("int")).alias("_any_delete"),
        F.first(F.when(bad, F.col("reason"))).alias("reason"),
        F.first(F.when(bad, F.col("value").cast("string"))).alias("value_text"),
    )
    return agg.select(F.col("g._bad").alias("_bad"), *[F.col(f"g.{k}").alias(k) for k in keys],
                      F.col("g._topic").alias("topic"), F.col("g._partition").alias("partition"),
                      F.col("g._offset").alias("offset"), "reason", "value_text", "after",
                      F.col("w.offset").alias("win_offset"), F.col("w.is_d").alias("_delete"),
                      (~F.col("w.is_d") & (F.col("_any_delete") == 1)).alias("_fresh"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class TableResult:
    table: str
    status: str
    path: str | None = None
    error: str | None = None
    n_changes: int = 0
    columns: list[str] = field(default_factory=list)
    carried: list[str] = field(default_factory=list)  # the columns that the changes set


def image_rules(winners: DataFrame, declared: list[ColumnRule], target_columns: list[tuple[str, str]] | None,
                keys: list[str], add_new_columns: bool, observed: list[tuple[str, str]] | None = None) -> list[ColumnRule]:
    """Decode rules for the image columns of a change set.

    Image columns are the members found in the winning images (a column absent from the whole
    batch is not touched).  Types come from the target, else the declaration, else the data.
    """
    if observed is None:
        observed = observed_schema(winners.where(~F.col("_delete")))
    rules = table_rules(declared, observed, target_columns)
    seen = {name for name, _ in observed}
    target_names = {n for n, _ in (target_columns or [])}
    out = []
    for r in rules:
        if r.name in keys or r.name not in seen:
            continue
        if target_columns is not None and not add_new_columns and r.name not in target_names:
            continue
        out.append(r)
    return out


def typed_changes(winners: DataFrame, rules: list[ColumnRule], keys: list[str]) -> DataFrame:
    """Decoded change rows: keys, ``_delete``, ``_fresh`` and the typed image columns."""
    return decode_image(winners, rules, keep=[*keys, "_delete", "_fresh"])


def empty_target(spark: SparkSession, rules: list[ColumnRule], keys: list[str]) -> DataFrame:
    cols = ", ".join([f"`{k}` bigint" for k in keys] + [f"`{r.name}` {r.data_type}" for r in rules if r.name not in keys])
    return spark.createDataFrame([], cols)


def with_declared_columns(target: DataFrame, declared: list[ColumnRule]) -> DataFrame:
    """``target`` with the declared columns that it lacks, so that they exist whether or not a batch carries them."""
    known = {c.lower() for c in target.columns}
    return target.withColumns({r.name: F.lit(None).cast(r.data_type) for r in declared if r.name.lower() not in known})


def apply_winners(spark: SparkSession, winners: DataFrame, n_changes: int | None, declared_catalog_rows: list,
                  target: DataFrame | None, store: VersionedTable, keys: list[str],
                  add_new_columns: bool = True) -> TableResult:
    """Type materialised winners, merge them into ``target`` (None: start empty) and commit a version.

    ``n_changes`` (the change set's row count) is taken from the schema aggregation when not given.
    """
    declared = declared_rules(declared_catalog_rows)
    if target is not None and add_new_columns:
        target = with_declared_columns(target, declared)
    tcols = [(f.name, f.dataType.simpleString()) for f in target.schema.fields] if target is not None else None
    observed, n_rows, n_bytes = observed_schema_count_bytes(
        winners.select(F.when(~F.col("_delete"), F.col("after")).alias("after")))
    n_changes = n_rows if n_changes is None else n_changes
    rules = image_rules(winners, declared, tcols, keys, add_new_columns, observed)
    if target is None:
        observed_names = {r.name for r in rules}
        base_rules = [r for r in declared if r.name not in keys]
        names = {r.name for r in base_rules}
        base_rules += [r for r in rules if r.name not in names]
        target = empty_target(spark, base_rules, keys)
        rules = [r for r in base_rules if r.name in observed_names]
    changes_df = typed_changes(winners, rules, keys)
    merged = apply_changes(target, changes_df, keys, add_new_columns=add_new_columns, broadcast_rows=n_changes,
                           broadcast_bytes=n_bytes)
    path = store.commit(merged)
    return TableResult(table="", status="ok", path=path, n_changes=n_changes, columns=merged.columns,
                       carried=[r.name for r in rules])


def store_quarantine(records: DataFrame, path: str) -> None:
    """Write the classified records that have a reason, one row for each log position; a retry replaces them."""
    bad = records.where(F.col("reason").isNotNull())
    bad.select("topic", "partition", "offset", "reason", F.col("value").cast("string").alias("value_text")) \
        .dropDuplicates(["topic", "partition", "offset"]).write.mode("overwrite").parquet(path)


def replicate_table(spark: SparkSession, table_log: DataFrame, declared_catalog_rows: list | Future,
                    target: DataFrame | None, store: VersionedTable, keys: list[str] | None = None,
                    add_new_columns: bool = True, quarantine_store: str | None = None,
                    quarantine_mode: str = "append", applied: VersionedTable | None = None) -> TableResult:
    """Apply one table's records to its current-state table and commit a new version.

    ``table_log`` holds the table's log rows; ``declared_catalog_rows`` its latest CREATE TABLE
    columns (collected catalog rows, possibly empty); ``target`` the current state (None: start
    empty).  Bad records are written to ``quarantine_store`` when given (``quarantine_mode``
    ``overwrite`` makes a retried run rewrite the same folder instead of appending again).
    ``applied`` receives each row's last applied change, for changes that come late (``late_changes``).
    ``declared_catalog_rows`` may be a Future, so the catalog can be built concurrently with
    the change-set aggregation.
    """
    keys = keys or ["id"]
    both = materialize(winners_and_quarantine(classified(table_log), keys))
    if quarantine_store:
        both.where(F.col("_bad")).select("topic", "partition", "offset", "reason", "value_text") \
            .write.mode(quarantine_mode).parquet(quarantine_store)
    winners = both.where(~F.col("_bad")).select(*keys, "after", "_delete", "_fresh")
    declared = declared_catalog_rows.result() if isinstance(declared_catalog_rows, Future) else declared_catalog_rows
    result = apply_winners(spark, winners, None, declared, target, store, keys, add_new_columns)
    if applied is not None:
        from .late_changes import last_applied
        applied.commit(last_applied(both.where(~F.col("_bad")), keys, "win_offset"))
    return result
