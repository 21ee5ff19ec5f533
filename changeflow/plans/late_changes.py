"""Changes that arrive after newer ones were applied, such as mended records from the quarantine.

Each row's last applied change is kept in a table of its own beside the target.  A late change counts at its own log
offset: it sets the row only if it is newer than what the row holds, and an older delete still makes the row one that was
inserted anew, without the columns that only the warehouse fills.  So it doesn't matter in which order, how late or how often changes are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import apply_changes
from ..operators.offsets import bounded_broadcast
from ..operators.typing import declared_rules, observed_schema_count_bytes
from ..sinks.tables import VersionedTable
from .replicate import classified, image_rules, latest_changes, materialize, typed_changes


def last_applied(changes: DataFrame, keys: list[str], offset: str = "offset") -> DataFrame:
    """(keys, offset, deleted): each row's newest change, and whether any change so far was a delete."""
    return changes.select(*keys, F.col(offset).alias("offset"), (F.col("_delete") | F.col("_fresh")).alias("deleted"))


def _inserted_anew(target: DataFrame, rows: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """``target`` with these rows as an insert would have left them: one of each, and null in columns that changes don't carry."""
    if rows.isEmpty():
        return target
    rows = bounded_broadcast(rows.select(*keys))
    known = {c.lower() for c in [*keys, *carried]}
    anew = target.join(rows, keys, "left_semi").dropDuplicates(keys)
    anew = anew.select(*[F.col(c) if c.lower() in known else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    return target.join(rows, keys, "left_anti").select(*target.columns).unionByName(anew)


def apply_late_changes(spark: SparkSession, log: DataFrame, declared_catalog_rows: list, store: VersionedTable, applied: VersionedTable,
                       carried: list[str], keys: list[str] | None = None) -> DataFrame:
    """Apply one table's log records to ``store`` however late they come; returns the table afterwards.

    ``applied`` holds the rows' last applied changes (``last_applied``) and ``carried`` names the columns that the table's changes carry; both come from
    the runs before.  Records that can't be applied are left out.  The target is committed before ``applied``: a run that
    stops in between can simply be repeated.
    """
    keys = keys or ["id"]
    records = classified(log)
    late = materialize(latest_changes(records.where((F.col("kind") == "change") & F.col("reason").isNull()), keys))
    before = applied.read()
    seen = before.join(bounded_broadcast(late.select(*keys)), keys, "left_semi")
    placed = late.join(seen.select(*keys, F.col("offset").alias("_seen"), F.col("deleted").alias("_deleted")), keys, "left")
    newer = F.col("_seen").isNull() | (F.col("offset") > F.col("_seen"))
    deleted_before = placed.where(~newer & (F.col("_delete") | F.col("_fresh")) & ~F.col("_deleted"))
    winners = placed.where(newer).drop("_seen", "_deleted")

    target = _inserted_anew(store.read(), deleted_before, keys, carried)
    types = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    observed, n_rows, n_bytes = observed_schema_count_bytes(winners.select(F.when(~F.col("_delete"), F.col("after")).alias("after")))
    found = {name for name, _ in observed}
    # A column that an image lacks is null there if other changes of the table carry it.
    observed += [(name, data_type) for name, data_type in types if name in carried and name not in found]
    rules = image_rules(winners, declared_rules(declared_catalog_rows), types, keys, True, observed)
    merged = apply_changes(target, typed_changes(winners, rules, keys), keys, broadcast_rows=n_rows, broadcast_bytes=n_bytes)
    path = store.commit(merged)
    both = before.unionByName(last_applied(late, keys))
    applied.commit(both.groupBy(*keys).agg(F.max("offset").alias("offset"), F.bool_or("deleted").alias("deleted")))
    return spark.read.parquet(path)
