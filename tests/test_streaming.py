"""Streaming jobs: stop and restart with new files in between, compared with the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators import changes as ch
from changeflow.operators.topics import scan_changelog
from changeflow.sinks.state import KeyedStateTable
from changeflow.sources.tables import CHANGE_LOG_SCHEMA
from changeflow.streaming import jobs as sj

from changeflow.sinks.tables import VersionedTable

from .builders import change_log, envelope
from .compare import assert_same, rows_of_spark


def _split_log(spark, src_folder, dst, parts):
    """Write the change log as ``parts`` files ordered by broker time (the order a connector lands them)."""
    log = spark.read.parquet(os.path.join(src_folder, "change_log.parquet"))
    bounds = log.selectExpr(f"percentile_approx(unix_micros(timestamp), array({','.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.unix_micros("timestamp") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("timestamp") <= edges[i + 1])
        p = os.path.join(dst, f"staging-{i}")
        part.write.parquet(p)
        paths.append(p)
    return paths


def _publish(paths, live):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(live, f"{os.path.basename(p)}-{f}"))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_restarted_streams_equal_batch(spark, sf001, tmp_folder, order):
    split = _split_log(spark, sf001, tmp_folder, 4)
    parts = [split[i] for i in order]
    live = os.path.join(tmp_folder, "live")
    os.makedirs(live)
    state = KeyedStateTable(spark, f"{tmp_folder}/state", ["table_name", "id"], compact_every=2)
    marks = KeyedStateTable(spark, f"{tmp_folder}/marks", ["topic", "partition"], compact_every=2)
    out_json = f"{tmp_folder}/json"

    def run():
        stream = sj.file_stream(spark, live, CHANGE_LOG_SCHEMA, max_files_per_trigger=1)
        sj.stream_current_state(stream, "haul", "freight_core", state, f"{tmp_folder}/ck-state")
        sj.stream_high_water_marks(sj.file_stream(spark, live, CHANGE_LOG_SCHEMA, max_files_per_trigger=1), marks,
                                   f"{tmp_folder}/ck-marks")
        sj.stream_to_json(sj.file_stream(spark, live, CHANGE_LOG_SCHEMA, max_files_per_trigger=1), "haul",
                          "freight_core", out_json, f"{tmp_folder}/ck-json")

    _publish(parts[:2], live)
    run()
    run()
    _publish(parts[2:], live)
    run()

    log = spark.read.parquet(os.path.join(sf001, "change_log.parquet"))
    expected = ch.current_state_by_topic(ch.keyed_changes(scan_changelog(log, "haul", "freight_core")))
    got = sj.current_state_view(state.read()).select(*expected.columns)
    assert_same(rows_of_spark(got), rows_of_spark(expected))

    hwm = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"),
                                                F.countDistinct("offset").alias("n_records"))
    assert_same(rows_of_spark(marks.read().select(*hwm.columns)), rows_of_spark(hwm))

    written = spark.read.schema("topic string, partition int, offset bigint, op string, after_json string").json(out_json)
    assert written.count() == written.select("topic", "partition", "offset").distinct().count()
    batch = ch.extract_after(scan_changelog(log, "haul", "freight_core")).where(F.col("after_json").isNotNull())
    assert written.count() == batch.count()


def test_older_changes_that_arrive_late_change_nothing(spark, tmp_folder):
    topic = "haul.freight_core.things"
    steps = [[(topic, 0, 10, envelope("u", {"id": 1, "v": "new"})), (topic, 0, 11, envelope("d", None, {"id": 2, "v": "x"}))],
             [(topic, 0, 3, envelope("c", {"id": 1, "v": "old"})), (topic, 0, 4, envelope("c", {"id": 2, "v": "old"})),
              (topic, 0, 5, envelope("c", {"id": 3, "v": "only"})), (topic, 0, 6, "cut off")]]
    live = f"{tmp_folder}/live"
    for rows in steps:
        change_log(spark, rows).coalesce(1).write.mode("append").parquet(live)
        sj.replicate_stream(sj.file_stream(spark, live), "haul", "freight_core", {}, f"{tmp_folder}/tables", {},
                            f"{tmp_folder}/checkpoint", f"{tmp_folder}/quarantine")
    got = VersionedTable(spark, f"{tmp_folder}/tables/things").read()
    assert sorted((r.id, r.v) for r in got.collect()) == [(1, "new"), (3, "only")]
    assert [r.offset for r in spark.read.parquet(f"{tmp_folder}/quarantine").collect()] == [6]
