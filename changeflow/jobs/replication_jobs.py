"""Replication jobs: bring current-state tables up to date from the change log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.decode import ColumnRule, rule_for_spark_type
from ..functions.envelope import changes
from ..operators import merge, offsets
from ..operators.typing import declared_rules, decode_image, observed_schema_count_bytes
from ..plans import replicate as rp
from ..plans.runs import replicate_all, replicate_in_batches
from ..session import new_work_dir
from ..sinks import fs
from ..sinks.json_staging import read_staged_json, stage_json
from ..sinks.tables import VersionedTable
from .common import change_log, current_columns, declared_columns, snapshot, table_log
from .config import SHIPMENTS, topic_of

KEYS = ["id"]


def _shipments_run(spark: SparkSession, folder: str, log: DataFrame, target: DataFrame | None, purpose: str,
                   add_new_columns: bool = True) -> DataFrame:
    work = new_work_dir(spark, purpose)
    store = VersionedTable(spark, f"{work}/{SHIPMENTS}")
    # The DDL catalog and the change set are independent jobs: build the catalog alongside.
    with ThreadPoolExecutor(max_workers=1) as pool:
        declared = pool.submit(current_columns, spark, folder, SHIPMENTS)
        result = rp.replicate_table(spark, log, declared, target, store, KEYS,
                                    add_new_columns=add_new_columns, quarantine_store=f"{work}/quarantine")
    return spark.read.parquet(result.path)


def replicate_shipments_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse copy of shipments brought up to date with every shipments change."""
    return _shipments_run(spark, folder, table_log(spark, folder, SHIPMENTS), snapshot(spark, folder),
                          "replicate_shipments")


def bootstrap_shipments_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shipments current state built from the log alone (no prior copy)."""
    return _shipments_run(spark, folder, table_log(spark, folder, SHIPMENTS), None, "bootstrap_shipments")


def apply_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes applied to the snapshot, keeping the snapshot's own columns."""
    return _shipments_run(spark, folder, table_log(spark, folder, SHIPMENTS), snapshot(spark, folder),
                          "apply_changes", add_new_columns=False)


def replay_offset_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: re-apply [min + 1000, min + 6000) of each shipments partition to the snapshot."""
    log = change_log(spark, folder)
    ranges = offsets.offset_range_bounds(log, topic_of(SHIPMENTS), 1000, 5000)
    return _shipments_run(spark, folder, offsets.scan_offset_range(log, ranges), snapshot(spark, folder),
                          "replay_offset_range")


def replicate_in_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up the shipments backlog in five offset-bounded runs, saving positions after each."""
    return replicate_in_batches(spark, folder, SHIPMENTS, runs=5)


def replicate_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """One replication run over every source table; returns the per-partition report."""
    return replicate_all(spark, folder)


#: The source tables other than shipments, together: every column that one of them has.
ALL_TABLES = """table_name string, id bigint, shipment_id bigint, carrier_id bigint, amount decimal(20,3), placed_at timestamp_ntz, status string,
    remarks string, plate_no string, capacity_kg bigint, home_depot string, last_seen_on timestamp, active bigint, bid_id bigint, currency string,
    paid_on date, memo string, key string, pending bigint, last_tick_on timestamp_ntz, owner string, truck_id bigint, lat double, lon double,
    pinged_on bigint, accuracy_m string"""


def replicate_all_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """What one replication run leaves in every table but shipments, in one frame; columns that a table lacks are null."""
    work = new_work_dir(spark, "replicate_all_tables")
    replicate_all(spark, folder, work=work)
    columns = StructType.fromDDL(ALL_TABLES).fields
    together = spark.createDataFrame([], ALL_TABLES)
    for table in sorted(fs.list_names(spark, f"{work}/tables")):
        if table != SHIPMENTS:
            rows = VersionedTable(spark, f"{work}/tables/{table}").read().withColumn("table_name", F.lit(table))
            together = together.unionByName(rows.select(*[F.col(c.name).cast(c.dataType) if c.name in rows.columns else F.lit(None).cast(c.dataType).alias(c.name)
                                                          for c in columns]))
    return together


def _typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipments id whose last readable change is not a delete: the image typed to the snapshot's columns."""
    good = rp.classified(table_log(spark, folder, SHIPMENTS)).where((F.col("kind") == "change") & F.col("reason").isNull())
    winners = rp.latest_changes(good, KEYS).where(~F.col("_delete"))
    snap = snapshot(spark, folder)
    rules = [ColumnRule(f.name, f.dataType.simpleString(), rule_for_spark_type(f.dataType.simpleString()))
             for f in snap.schema.fields if f.name not in KEYS and f.name != "dw_batch"]
    return decode_image(winners, rules, keep=KEYS)


def update_matched_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.update_matched(snapshot(spark, folder), _typed_rows(spark, folder), KEYS)


def insert_unmatched_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.insert_unmatched(snapshot(spark, folder), _typed_rows(spark, folder), KEYS)


def upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.upsert(snapshot(spark, folder), _typed_rows(spark, folder), KEYS)


def stage_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the payouts table's latest rows as JSON lines (twice, replacing), then read them back."""
    work = new_work_dir(spark, "stage_json")
    rules = [r for r in declared_rules(declared_columns(spark, folder, "payouts"))]
    good = rp.classified(table_log(spark, folder, "payouts")).where((F.col("kind") == "change") & F.col("reason").isNull())
    winners = rp.latest_changes(good, KEYS).where(~F.col("_delete"))
    rows = decode_image(winners, [r for r in rules if r.name not in KEYS], keep=KEYS)
    path = f"{work}/staging/payouts"
    stage_json(rows, path)
    stage_json(rows, path)
    return read_staged_json(spark, path, rows.schema)


def load_staged_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage shipments after-images as JSON lines and load them under the snapshot's types."""
    work = new_work_dir(spark, "load_staged_json")
    path = f"{work}/staging/shipments"
    ch = changes(table_log(spark, folder, SHIPMENTS)).where((F.col("kind") == "change") & F.col("after").isNotNull())
    ch.select(F.to_json("after").alias("value")).write.mode("overwrite").text(path)
    staged = spark.read.text(path).select(F.try_parse_json("value").alias("after"))
    snap = snapshot(spark, folder)
    rules = [ColumnRule(f.name, f.dataType.simpleString(), rule_for_spark_type(f.dataType.simpleString()))
             for f in snap.schema.fields if f.name != "dw_batch"]
    return decode_image(staged, rules).select(*[F.col(c) for c in snap.columns if c != "dw_batch"],
                                             F.lit(None).cast("string").alias("dw_batch"))


def warehouse_json_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage decoded latest images as JSON lines, load them by name under target types, upsert by id."""
    work = new_work_dir(spark, "warehouse_json_load")
    target = snapshot(spark, folder)
    classified = rp.classified(table_log(spark, folder, SHIPMENTS))
    rp.store_quarantine(classified, f"{work}/quarantine")
    winners = rp.materialize(rp.latest_changes(classified.where((F.col("kind") == "change") & F.col("reason").isNull()), KEYS))
    observed, n, n_bytes = observed_schema_count_bytes(
        winners.select(F.when(~F.col("_delete"), F.col("after")).alias("after")))
    declared = declared_rules(current_columns(spark, folder, SHIPMENTS))
    target = rp.with_declared_columns(target, declared)
    tcols = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    rules = rp.image_rules(winners, declared, tcols, KEYS, True, observed)
    typed = rp.typed_changes(winners, rules, KEYS)
    staging = f"{work}/staging/{SHIPMENTS}"
    stage_json(typed, staging)
    loaded = read_staged_json(spark, staging, typed.schema)
    store = VersionedTable(spark, f"{work}/{SHIPMENTS}")
    path = store.commit(merge.apply_changes(target, loaded, KEYS, broadcast_rows=n, broadcast_bytes=n_bytes))
    fs.delete_own(spark, staging)
    return spark.read.parquet(path)



def merge_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Before merging: how many snapshot rows the shipments changes update, delete or leave, and how many they insert."""
    good = rp.classified(table_log(spark, folder, SHIPMENTS)).where((F.col("kind") == "change") & F.col("reason").isNull())
    winners = rp.latest_changes(good, KEYS)
    return merge.merge_impact(snapshot(spark, folder), winners, KEYS)
