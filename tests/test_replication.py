"""Replication jobs against expected-result SQL, and the alternative paths against each other."""

import pytest

from changeflow.jobs import replication_jobs, stream_jobs

from .compare import assert_same, rows_of_spark

WITH_SQL = {
    "replicate_shipments": replication_jobs.replicate_shipments_job,
    "bootstrap_shipments": replication_jobs.bootstrap_shipments_job,
    "apply_changes": replication_jobs.apply_changes_job,
    "update_matched": replication_jobs.update_matched_job,
    "insert_unmatched": replication_jobs.insert_unmatched_job,
    "upsert": replication_jobs.upsert_job,
    "replicate_all": replication_jobs.replicate_all_job,
    "replay_offset_range": replication_jobs.replay_offset_range_job,
    "stream_to_parquet": stream_jobs.stream_to_parquet_job,
    "merge_impact": replication_jobs.merge_impact_job,
}


@pytest.mark.parametrize("job", [replication_jobs.warehouse_json_load_job, stream_jobs.replicate_stream_job])
def test_other_paths_equal_batch_replication(spark, sf001, job):
    expected = replication_jobs.replicate_shipments_job(spark, sf001)
    got = job(spark, sf001)
    assert got.columns == expected.columns
    assert_same(rows_of_spark(got), rows_of_spark(expected))


def test_bootstrap_ids_are_unique(spark, odd):
    df = replication_jobs.bootstrap_shipments_job(spark, odd)
    assert df.count() == df.select("id").distinct().count()


def test_session_time_zone_does_not_matter(spark, odd):
    expected = rows_of_spark(replication_jobs.replicate_shipments_job(spark, odd))
    for zone in ("America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = rows_of_spark(replication_jobs.replicate_shipments_job(spark, odd))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert_same(got, expected)


def test_merge_impact_adds_up(spark, odd):
    impact = replication_jobs.merge_impact_job(spark, odd).first()
    after = replication_jobs.replicate_shipments_job(spark, odd).count()
    assert impact.rows_untouched + impact.rows_updated + impact.rows_inserted == after
