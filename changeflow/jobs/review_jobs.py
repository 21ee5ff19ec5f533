"""Jobs that look back over the change log: row histories, triage of bad records, audit of the warehouse copy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import ColumnRule
from ..functions.envelope import changes, member
from ..operators import audit, ddl, history, topics
from ..operators import quarantine as qr
from ..operators import triage as tr
from ..operators.changes import keyed_changes
from ..operators.columns import ColumnLists, catalog_rows
from ..operators.references import comparable, orphaned_rows
from ..operators.typing import declared_rules, decode_image, table_rules
from ..plans.late_changes import apply_late_changes
from ..plans.replicate import latest_changes, materialize, replicate_table
from ..session import new_work_dir
from ..sinks.tables import VersionedTable
from .common import change_log, current_columns, snapshot, table_log
from .common import history as ddl_history
from .config import DATABASE, KEY_COLUMNS, SERVER, SHIPMENTS, topic_of
from .replication_jobs import replicate_shipments_job


def _shipment_rules(spark: SparkSession, folder: str) -> list[ColumnRule]:
    return [r for r in declared_rules(current_columns(spark, folder, SHIPMENTS)) if r.name not in KEY_COLUMNS]


def shipments_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each shipment with the time span in which it held."""
    rules = _shipment_rules(spark, folder)
    sent = history.sent_once(keyed_changes(table_log(spark, folder, SHIPMENTS)))
    sent = sent.withColumn("is_delete", F.coalesce(F.col("op") == "d", F.lit(False)))
    versions = history.row_versions(decode_image(sent, rules, keep=["id", "source_ms", "offset", "is_delete"]))
    return versions.select("id", "version", "offset", "valid_from", "valid_to", "is_current", *[r.name for r in rules])


def triage_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which bad records still matter; those that can be mended are written as log records, ready to be applied."""
    log = topics.scan_changelog(change_log(spark, folder), SERVER, DATABASE)
    triaged = materialize(tr.triage(qr.with_reason(changes(log))))
    tr.repaired(triaged).write.parquet(f"{new_work_dir(spark, 'triage_quarantine')}/repaired")
    return triaged.select("topic", "partition", "offset", "reason", "id", "outcome")


def apply_repaired_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse copy of shipments after a normal run and then the mended records; other tables with such records are brought up to date likewise."""
    work = new_work_dir(spark, "apply_repaired")
    log = topics.scan_changelog(change_log(spark, folder), SERVER, DATABASE)
    tr.repaired(tr.triage(qr.with_reason(changes(log)))).write.parquet(f"{work}/repaired")
    repaired = spark.read.parquet(f"{work}/repaired")
    tables = sorted({r["topic"].split(".")[2] for r in repaired.select("topic").distinct().collect()} | {SHIPMENTS})
    columns = ColumnLists(VersionedTable(spark, f"{work}/columns"), DATABASE).current(ddl_history(spark, folder), tables)

    def bring_up(table: str) -> DataFrame:
        store, applied = VersionedTable(spark, f"{work}/{table}"), VersionedTable(spark, f"{work}/applied/{table}")
        declared = current_columns(spark, folder, table) if table == SHIPMENTS else catalog_rows(columns.get(table, ()))
        run = replicate_table(spark, table_log(spark, folder, table), declared, snapshot(spark, folder) if table == SHIPMENTS else None,
                              store, KEY_COLUMNS, applied=applied)
        return apply_late_changes(spark, repaired.where(F.col("topic") == topic_of(table)), declared, store, applied, run.carried, KEY_COLUMNS)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(tables, pool.map(bring_up, tables)))[SHIPMENTS]


def audit_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the warehouse copy of shipments disagrees with what the source held before the log began."""
    target = snapshot(spark, folder)
    declared = _shipment_rules(spark, folder)
    shared = {r.name for r in declared} & set(target.columns)
    rules = table_rules(declared, [], [(f.name, f.dataType.simpleString()) for f in target.schema.fields if f.name in shared])
    expected = audit.rows_before_log(keyed_changes(table_log(spark, folder, SHIPMENTS)))
    return audit.audit_target(target, expected, rules)


def orphaned_references_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that after replication refer to a row that does not exist, since each table is replicated on its own."""
    log = topics.scan_changelog(change_log(spark, folder), SERVER, DATABASE).withColumn("table_name", topics.table_of("topic"))
    active = [r["table_name"] for r in log.select("table_name").distinct().collect()]
    declared = ddl.foreign_keys(ddl.create_table_events(ddl.extract_ddl(ddl_history(spark, folder))))
    # One row for each foreign key between tables that have records: schema metadata.
    references = declared.where((F.col("db") == DATABASE) & (F.col("parent_db") == DATABASE) & F.col("table_name").isin(active)
                                & F.col("parent_table").isin(active)).collect()
    empty = "child_table string, ordinal int, child_id bigint, parent_table string, child_columns array<string>, missing_key array<string>"
    if not references:
        return spark.createDataFrame([], empty)
    used = {t for r in references for t in (r["table_name"], r["parent_table"])}
    others = keyed_changes(log.where(F.col("table_name").isin(*(used - {SHIPMENTS}))))
    images = materialize(latest_changes(others, ["table_name", "id"]).where(~F.col("_delete")).select("table_name", "id", "after"))
    shipments = replicate_shipments_job(spark, folder) if SHIPMENTS in used else None

    def rows(table: str, columns: list[str], of: str, ordinal: int) -> DataFrame:
        name = [F.lit(of).alias("child_table"), F.lit(ordinal).alias("ordinal"), F.col("id").alias("child_id")]
        if table == SHIPMENTS:
            return shipments.select(*name, F.array(*[comparable(F.col(c).cast("string"), F.typeof(c) != "string") for c in columns]).alias("key"))
        return images.where(F.col("table_name") == table).select(
            *name, F.array(*[comparable(member("after", c, "string"), F.schema_of_variant(member("after", c)) != "STRING") for c in columns]).alias("key"))

    found = None
    for r in references:
        of = (r["table_name"], r["ordinal"])
        orphans = orphaned_rows(rows(r["table_name"], r["columns"], *of), rows(r["parent_table"], r["parent_columns"], *of),
                                ["child_table", "ordinal"])
        part = orphans.select("child_table", "ordinal", "child_id", F.lit(r["parent_table"]).alias("parent_table"),
                              F.array(*[F.lit(c) for c in r["columns"]]).alias("child_columns"), F.col("key").alias("missing_key"))
        found = part if found is None else found.unionByName(part)
    return found
