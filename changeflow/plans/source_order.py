"""Replication in the order of the source's own log, for topics whose changes belong together.

Each change names its place in the source's log: file, position, and row within the transaction.  Unlike offsets, places can be compared between
topics, and a record sent again keeps its place.  So all tables can be brought to one common point, and each image can be
read by the columns that its table had at that moment, however late it arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import ColumnRule, decode_value, rule_for_declared
from ..functions.envelope import member
from ..operators.columns import TableColumn, Version, catalog_rows, table_versions
from ..operators.typing import declared_rules
from ..sinks.tables import VersionedTable
from .replicate import classified, materialize

PLACE = ["file", "pos", "row"]


def placed_changes(log: DataFrame) -> DataFrame:
    """Parsed change records with their place in the source's log; those without a place get the reason ``no_place``."""
    records = classified(log).withColumns({"file": F.expr("try_variant_get(env, '$.source.file', 'string')"),
                                           "pos": F.expr("try_variant_get(env, '$.source.pos', 'bigint')"),
                                           "row": F.coalesce(F.expr("try_variant_get(env, '$.source.row', 'bigint')"), F.lit(0))})
    unplaced = (F.col("kind") == "change") & (F.col("file").isNull() | F.col("pos").isNull())
    return records.withColumn("reason", F.when(F.col("reason").isNull() & unplaced, "no_place").otherwise(F.col("reason")))


def is_good() -> Column:
    return (F.col("kind") == "change") & F.col("reason").isNull()


def _records(log: DataFrame, quarantine: str) -> DataFrame:
    """Parsed records, each read once; those that can't be applied are also written to ``quarantine``, one for each log position."""
    text = F.when(F.col("reason").isNotNull(), F.col("value").cast("string")).alias("value_text")
    records = materialize(placed_changes(log).select("topic", "partition", "offset", "id", "op", "kind", "reason", *PLACE, "after", text))
    records.where("reason is not null").select("topic", "partition", "offset", "reason", "value_text").dropDuplicates(["topic", "partition", "offset"]) \
        .write.mode("overwrite").parquet(quarantine)
    return records


def latest_by_place(changes: DataFrame) -> DataFrame:
    """The last change of each row of each topic by its place: (topic, id, file, pos, row, deleted, after)."""
    deleted = F.coalesce(F.col("op") == "d", F.lit(False))
    place = F.struct(*PLACE)
    found = changes.groupBy("topic", "id").agg(F.max(F.struct(*PLACE, deleted.alias("deleted"))).alias("w"), F.max_by("after", place).alias("after"))
    return found.select("topic", "id", "w.*", F.when(~F.col("w.deleted"), F.col("after")).alias("after"))


def common_cut(changes: DataFrame) -> tuple[str, int] | None:
    """The highest (file, pos) that every topic partition has reached.  Its own changes may still be incomplete."""
    reached = changes.groupBy("topic", "partition").agg(F.max(F.struct("file", "pos")).alias("upto"))
    lowest = reached.agg(F.min("upto").alias("cut")).first()["cut"]
    return (lowest["file"], lowest["pos"]) if lowest else None


def replicate_to_cut(spark: SparkSession, log: DataFrame, history: DataFrame, topics: list[str], work: str) -> dict[str, DataFrame]:
    """Bring the topics (server.database.table) of ``log`` to one common point of the source's log; returns each topic's table.

    Changes at or beyond the cut wait for a later run, so no transaction is applied in part.  ``work`` keeps, between runs:

    - ``rows/<topic>``: each row's last change, deletes included, so that an older one which arrives later changes nothing;
    - ``tables/<topic>``: the rows that exist, with all columns that the DDL log ``history`` gives them;
    - ``positions``: where the next run must start to meet every waiting change;
    - ``quarantine``: records that can't be applied, with a reason.
    """
    positions = VersionedTable(spark, f"{work}/positions")
    if positions.exists():
        starts = F.broadcast(positions.read().select("topic", "partition", "next_offset"))  # one row per topic partition
        log = log.join(starts, ["topic", "partition"], "left").where("next_offset is null or offset >= next_offset").select(log.columns)
    run = f"run={(positions.current_version() or 'first').rsplit('-', 1)[0]}"
    records = _records(log, f"{work}/quarantine/{run}")
    good = records.where(is_good())
    # A partition that sent nothing new is where it was.
    known = good.select("topic", "partition", "file", "pos")
    if positions.exists():
        known = known.unionByName(positions.read().select("topic", "partition", "file", "pos"))
    cut = common_cut(known.where("file is not null"))
    ready = F.struct("file", "pos") < F.struct(F.lit(cut[0]).alias("file"), F.lit(cut[1]).cast("bigint").alias("pos")) if cut else F.lit(False)
    latest = materialize(latest_by_place(good.where(ready)))
    tables = {}
    for topic in topics:
        rows, table = VersionedTable(spark, f"{work}/rows/{topic}"), VersionedTable(spark, f"{work}/tables/{topic}")
        merged = latest.where(F.col("topic") == topic).withColumn("after", F.to_json("after"))
        if rows.exists():
            both = rows.read().unionByName(merged)
            merged = both.groupBy("topic", "id").agg(F.max(F.struct(*PLACE, "deleted", "after")).alias("w")).select("topic", "id", "w.*")
        rows.commit(merged)
        table.commit(read_by_version(rows.read().withColumn("after", F.try_parse_json("after")), history, *topic.split(".")[1:]))
        tables[topic] = table.read()
    # Saved last: after a failure, the next run applies the same changes again, which changes nothing.
    marks = records.groupBy("topic", "partition").agg(F.min(F.when(is_good() & ~ready, F.col("offset"))).alias("waiting"), (F.max("offset") + 1).alias("end"),
                                                      F.max(F.when(is_good(), F.struct("file", "pos"))).alias("upto"))
    marks = marks.select("topic", "partition", F.coalesce("waiting", "end").alias("next_offset"), "upto.*")
    if positions.exists():
        marks = positions.read().unionByName(marks).groupBy("topic", "partition").agg(
            F.max("next_offset").alias("next_offset"), F.max(F.struct("file", "pos")).alias("upto")).select("topic", "partition", "next_offset", "upto.*")
    positions.commit(materialize(marks))
    return tables


@dataclass(frozen=True)
class Reading:
    """How a final column is read from images that begin at a version of the table: under which name and as which type."""

    since: int
    column: TableColumn | None


def readings(versions: list[Version], column: TableColumn) -> list[Reading]:
    """The ways in which a column was sent over time, each only where it changes."""
    found: list[Reading] = []
    for i, version in enumerate(versions):
        then = next((c for c in version.columns if c.born == column.born), None)
        if not found or found[-1].column != then:
            found.append(Reading(i, then))
    return found


def version_at(places: list[tuple[str, int]]) -> Column:
    """The number of the last version whose place is at or before the change's; -1 if it is older than all.

    The places are halved again and again, so a record meets only as many comparisons as the number of versions has bits.
    """
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low - 1)
        middle = (low + high) // 2
        file, pos = places[middle]
        before = (F.col("file") < file) | ((F.col("file") == file) & (F.col("pos") < pos))
        return F.when(before, search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(places))


def _read_as(column: TableColumn, final: ColumnRule) -> Column:
    """A column's value by the type that it had then, as the type that it has now."""
    own = catalog_rows([column])[0]
    data_type, rule = rule_for_declared(own["base_type"], own["type_args"], own["is_unsigned"])
    return decode_value(member("after", column.name), data_type, rule).try_cast(final.data_type)


def read_by_version(latest: DataFrame, history: DataFrame, database: str, table: str) -> DataFrame:
    """The rows that exist (id, place, columns) from their last changes, each image read by the columns in force at its place.

    ``history`` is the DDL log, whose statements have places, too.  Rows have the table's columns at the end: renamed columns keep their
    values, and columns added after a row's last change hold their declared default.
    """
    versions = table_versions(history, database, [table])[table]
    text = F.col("value").cast("string")
    named = history.where(F.col("offset").isin([v.offset for v in versions])).select(
        "offset", F.get_json_object(text, "$.position.file").alias("file"), F.get_json_object(text, "$.position.pos").cast("bigint").alias("pos"))
    places = {r["offset"]: (r["file"], r["pos"]) for r in named.collect()}  # one row per change of the table's definition
    versions = sorted(versions, key=lambda v: places[v.offset])
    # Images from before the first statement have that statement's columns.
    rows = latest.where("not deleted").withColumn("version", F.greatest(version_at([places[v.offset] for v in versions]), F.lit(0)))
    columns = []
    for column, rule in zip(versions[-1].columns, declared_rules(catalog_rows(versions[-1].columns))):
        if column.name != "id":
            absent = value = F.lit(column.default_text).try_cast(rule.data_type)
            for reading in readings(versions, column):
                value = F.when(F.col("version") >= reading.since, _read_as(reading.column, rule) if reading.column else absent).otherwise(value)
            columns.append(value.alias(column.name))
    return rows.select("id", *[F.col(c).alias(f"source_{c}") for c in PLACE], *columns)


def replicate_across_migrations(log: DataFrame, history: DataFrame, database: str, table: str, store: VersionedTable, quarantine: str) -> DataFrame:
    """Build one table from its change records and the DDL log; bad records go to the folder ``quarantine`` with a reason."""
    records = _records(log, quarantine)
    store.commit(read_by_version(latest_by_place(records.where(is_good())), history, database, table))
    return store.read()
