"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ddl
from ..sources.tables import read_table
from .config import DATABASE, DDL_TOPIC, topic_of


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def table_log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return change_log(spark, folder).where(F.col("topic") == topic_of(table))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "schema_history").where(F.col("topic") == DDL_TOPIC)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current column list of every table of the source database."""
    return ddl.build_schema_catalog(history(spark, folder)).where(F.col("db") == DATABASE)


def declared_columns(spark: SparkSession, folder: str, table: str) -> list:
    """The latest CREATE TABLE columns of one table (schema metadata, a handful of rows)."""
    return catalog(spark, folder).where(F.col("table_name") == table).collect()


def current_columns(spark: SparkSession, folder: str, table: str) -> list:
    """One table's columns with those that ALTER added (a handful of rows)."""
    return ddl.current_columns(ddl.extract_ddl(history(spark, folder)), DATABASE, table).collect()


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipment_snapshot")
