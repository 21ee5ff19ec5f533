"""Streaming jobs over the input folder's change log and schema history.

Each job streams the table from its first record, stops when everything available is
processed, restarts from its checkpoint (which must re-apply nothing), and returns the
maintained output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import catalog_rows, table_versions
from ..operators.topics import scan_changelog
from ..operators.typing import declared_rules
from ..session import new_work_dir
from ..sinks import fs
from ..sinks.state import KeyedStateTable
from ..sinks.tables import VersionedTable
from ..sources.tables import CHANGE_LOG_SCHEMA
from ..streaming import jobs as sj
from .common import change_log, declared_columns, history, snapshot
from .config import DATABASE, DDL_TOPIC, SERVER, SHIPMENTS, topic_of
from .typing_jobs import not_null_columns

RESTARTS = 2


def _table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table: its folder of part files, or its single file within ``folder``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return sj.file_stream(spark, path, CHANGE_LOG_SCHEMA, None, max_files_per_trigger)
    return sj.file_stream(spark, folder, CHANGE_LOG_SCHEMA, f"{name}.parquet", max_files_per_trigger)


def change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, folder, "change_log", max_files_per_trigger)


def history_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _table_stream(spark, folder, "schema_history").where(F.col("topic") == DDL_TOPIC)


def stream_to_json_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_to_json")
    for _ in range(RESTARTS):
        sj.stream_to_json(change_stream(spark, folder), SERVER, DATABASE, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema("topic string, partition int, offset bigint, op string, after_json string").json(f"{work}/out")


def stream_to_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_to_parquet")
    rules = declared_rules(declared_columns(spark, folder, "payouts"))
    for _ in range(RESTARTS):
        sj.stream_to_parquet(change_stream(spark, folder), topic_of("payouts"), rules, f"{work}/out",
                             f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_quarantine")
    nn = not_null_columns(spark, folder)
    for _ in range(RESTARTS):
        sj.stream_quarantine(change_stream(spark, folder), SERVER, DATABASE, nn, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_high_water_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_high_water_marks")
    store = KeyedStateTable(spark, f"{work}/positions", ["topic", "partition"])
    for _ in range(RESTARTS):
        sj.stream_high_water_marks(change_stream(spark, folder), store, f"{work}/checkpoint")
    return store.read()


def stream_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_current_state")
    store = KeyedStateTable(spark, f"{work}/state", ["table_name", "id"])
    for _ in range(RESTARTS):
        sj.stream_current_state(change_stream(spark, folder), SERVER, DATABASE, store, f"{work}/checkpoint")
    return sj.current_state_view(store.read())


def stream_change_counts_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_change_counts_hourly")
    store = KeyedStateTable(spark, f"{work}/counts", ["table_name", "window_start"])
    for _ in range(RESTARTS):
        sj.stream_change_counts_hourly(change_stream(spark, folder), SERVER, DATABASE, store, f"{work}/checkpoint")
    return store.read()


def stream_schema_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream_schema_catalog")
    store = VersionedTable(spark, f"{work}/catalog")
    for _ in range(RESTARTS):
        sj.stream_schema_catalog(history_stream(spark, folder), store, f"{work}/checkpoint")
    return store.read().select("offset", "db", "table_name", "ordinal", "column_name", "base_type", "type_args",
                               "is_unsigned", "not_null")


def replicate_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "replicate_stream")
    tables = [r["topic"].split(".")[2] for r in scan_changelog(change_log(spark, folder), SERVER, DATABASE).select("topic").distinct().collect()]
    versions = table_versions(history(spark, folder), DATABASE, tables)
    declared = {t: catalog_rows(v[-1].columns) for t, v in versions.items()}
    for _ in range(RESTARTS):
        sj.replicate_stream(change_stream(spark, folder), SERVER, DATABASE, declared, f"{work}/tables",
                            {SHIPMENTS: snapshot(spark, folder)}, f"{work}/checkpoint", f"{work}/quarantine")
    return VersionedTable(spark, f"{work}/tables/{SHIPMENTS}").read()
