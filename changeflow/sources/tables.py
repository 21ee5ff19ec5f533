"""Reading the input tables.

Change logs arrive either from Kafka (``spark.read.format("kafka")``) or, as here, from
Parquet files that hold the same seven columns a Kafka source yields:
``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

CHANGE_LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                     "timestamp timestamp, timestampType int")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kafka_batch_options(bootstrap_servers: str, pattern: str,
                        starting: dict[str, dict[str, int]] | None = None,
                        ending: dict[str, dict[str, int]] | None = None) -> dict[str, str]:
    """Options for a bounded Kafka read of the topics matching ``pattern``.

    ``starting`` / ``ending`` map topic → partition → offset (-2 earliest, -1 latest);
    they become the JSON that ``startingOffsets`` / ``endingOffsets`` expect, so the
    bounds are applied by the broker rather than after the scan.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribePattern": pattern}
    opts["startingOffsets"] = json.dumps({t: {str(p): int(o) for p, o in ps.items()} for t, ps in starting.items()}) \
        if starting else "earliest"
    opts["endingOffsets"] = json.dumps({t: {str(p): int(o) for p, o in ps.items()} for t, ps in ending.items()}) \
        if ending else "latest"
    return opts


def read_kafka_batch(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A bounded read of a Kafka change log (requires the Kafka connector on the classpath)."""
    reader = spark.read.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
