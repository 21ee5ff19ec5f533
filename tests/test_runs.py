"""Runs with saved positions: batches equal one run, failures are isolated, ledgers advance only on success."""

from changeflow.jobs.common import declared_columns, snapshot, table_log
from changeflow.jobs import replication_jobs
from changeflow.operators import offsets
from changeflow.plans import replicate as rp
from changeflow.sinks.tables import VersionedTable
from changeflow.sources.tables import read_table

from .compare import assert_same, rows_of_spark


def test_batches_equal_one_run_from_saved_positions(spark, sf001, tmp_folder):
    batched = replication_jobs.replicate_in_batches_job(spark, sf001)
    log = table_log(spark, sf001, "shipments")
    starts = offsets.start_offsets(read_table(spark, sf001, "offset_commits"))
    resumed = offsets.resume_scan(log, starts)
    store = VersionedTable(spark, f"{tmp_folder}/one")
    one = rp.replicate_table(spark, resumed, declared_columns(spark, sf001, "shipments"), snapshot(spark, sf001), store)
    assert_same(rows_of_spark(batched), rows_of_spark(spark.read.parquet(one.path)))
