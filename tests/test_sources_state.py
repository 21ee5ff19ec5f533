"""Kafka reader options, and keyed state tables under retries and compaction."""

import json

from changeflow.sinks.state import KeyedStateTable
from changeflow.sources.tables import kafka_batch_options


def test_kafka_options_carry_bounds():
    opts = kafka_batch_options("broker:9092", r"^haul\.freight_core\.[^.]+$",
                               {"haul.freight_core.bids": {0: 11, 1: -2}}, {"haul.freight_core.bids": {0: 40, 1: 12}})
    assert opts["subscribePattern"] == r"^haul\.freight_core\.[^.]+$"
    assert json.loads(opts["startingOffsets"]) == {"haul.freight_core.bids": {"0": 11, "1": -2}}
    assert json.loads(opts["endingOffsets"]) == {"haul.freight_core.bids": {"0": 40, "1": 12}}
    assert kafka_batch_options("b", "p")["startingOffsets"] == "earliest"


def test_state_table_retries_and_compaction(spark, tmp_folder):
    table = KeyedStateTable(spark, f"{tmp_folder}/s", ["k"], compact_every=2)
    schema = "k string, v bigint"
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 5)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    table.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    table.write_batch(spark.createDataFrame([("c", 2)], schema), 2)
    table.write_batch(spark.createDataFrame([("b", 7)], schema), 3)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", 3), ("b", 7), ("c", 2)]
