"""Topic selection and routing.

Topics are named ``<server>.<database>.<table>``.  Matching is by whole dot-separated
segments, compared exactly, so look-alikes such as ``srv.db_old.t``, ``srv-db.t`` or
``srv.db.t.dlq`` never match.  The prefix test is a plain ``startswith`` so that Parquet
and Kafka scans can prune by it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_database(server: str, database: str, topic: str | Column = "topic") -> Column:
    """True for topics with exactly three segments whose first two are ``server`` and ``database``."""
    t = F.col(topic) if isinstance(topic, str) else topic
    prefix = f"{server}.{database}."
    return t.startswith(prefix) & t.rlike("^" + re.escape(prefix) + r"[^.]+$")


def table_of(topic: str | Column = "topic") -> Column:
    """The third dot-separated segment of a topic (null when there is none)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(t, r"\.")
    return F.when(F.size(parts) >= 3, F.element_at(parts, 3))


def scan_changelog(log: DataFrame, server: str, database: str) -> DataFrame:
    """Every change record of one source database, all seven log columns, repeats kept."""
    return log.where(in_database(server, database))


def select_topic(log: DataFrame, topic: str) -> DataFrame:
    """One table's records: offset, partition, topic and value, repeats and null values kept."""
    return log.where(F.col("topic") == topic).select("offset", "partition", "topic", "value")


def route_topics(log: DataFrame, target_db: str) -> DataFrame:
    """Attach source database, table, template table (``db.table``) and target table names."""
    parts = F.split("topic", r"\.")
    has_table = F.size(parts) >= 3
    db = F.when(has_table, F.element_at(parts, 2))
    table = F.when(has_table, F.element_at(parts, 3))
    return log.select(
        "topic", "partition", "offset",
        db.alias("db"), table.alias("table_name"),
        F.when(has_table, F.concat_ws(".", db, table)).alias("template"),
        F.when(has_table, F.concat(F.lit(target_db + "."), table)).alias("target"),
    )


def discover_topics(topics: DataFrame, server: str, database: str) -> DataFrame:
    """Broker topics of one source database: topic, table_name, partitions."""
    return topics.where(in_database(server, database)).select(
        "topic", table_of("topic").alias("table_name"), "partitions")


def active_topics(log: DataFrame) -> DataFrame:
    """Topics with at least one record, whatever the records hold."""
    return log.select("topic").distinct()
