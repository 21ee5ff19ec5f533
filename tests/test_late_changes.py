"""Late changes against one run over a log in which they had been right from the start."""

import pytest
from pyspark.sql import functions as F

from changeflow.functions.envelope import changes
from changeflow.jobs import common, review_jobs
from changeflow.operators import quarantine as qr
from changeflow.operators import triage
from changeflow.plans.late_changes import apply_late_changes
from changeflow.plans.replicate import replicate_table
from changeflow.sinks.tables import VersionedTable

from .builders import catalog_rows, change_log, envelope
from .compare import assert_same, rows_of_spark

TOPIC = "haul.freight_core.shipments"
DECLARED = catalog_rows([("id", "bigint", None, True), ("a", "varchar", "9", False), ("b", "int", None, False)])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repaired_records_leave_the_table_of_a_clean_log(spark, which, request, tmp_folder):
    folder = request.getfixturevalue(which)
    log = common.table_log(spark, folder, "shipments")
    triaged = triage.triage(qr.with_reason(changes(log))).where("outcome = 'repairable'")
    mended = triage.repaired(triaged)
    assert mended.count() > 0
    clean = log.join(mended.select("partition", "offset"), ["partition", "offset"], "left_anti").select(*log.columns).unionByName(mended.select(*log.columns))
    one = replicate_table(spark, clean, common.current_columns(spark, folder, "shipments"), common.snapshot(spark, folder), VersionedTable(spark, tmp_folder))
    found = review_jobs.apply_repaired_job(spark, folder)
    expected = spark.read.parquet(one.path)
    assert found.dtypes == expected.dtypes
    assert_same(rows_of_spark(found), rows_of_spark(expected))


def test_order_repeats_and_lateness_do_not_matter(spark, tmp_folder):
    """``dw`` is filled by the warehouse alone; row 1 is in the target twice, and a row without an id stays."""
    target = spark.createDataFrame([(1, "x", 1, "w"), (1, "x", 1, "v"), (2, "x", 2, "w"), (3, "x", 3, "w"), (4, "x", 4, "w"), (None, "x", 0, "w")], "id long, a string, b int, dw string")
    normal = [(TOPIC, 0, 1, envelope("u", {"id": 1, "a": "n", "b": 10})), (TOPIC, 0, 9, envelope("u", {"id": 2, "a": "n", "b": 20})), (TOPIC, 0, 2, envelope("d", None, {"id": 4}))]
    late = [(TOPIC, 0, 3, envelope("d", None, {"id": 1})), (TOPIC, 0, 5, envelope("u", {"id": 1, "a": "late"})), (TOPIC, 0, 4, envelope("u", {"id": 2, "a": "old", "b": 0})),
            (TOPIC, 0, 6, envelope("u", {"id": 3, "a": "late", "b": 30})), (TOPIC, 0, 7, envelope("c", {"id": 5, "a": "new", "b": 50})), (TOPIC, 0, 8, envelope("d", None, {"id": 3}))]
    clean = replicate_table(spark, change_log(spark, normal + late), DECLARED, target, VersionedTable(spark, f"{tmp_folder}/clean"))
    expected = rows_of_spark(spark.read.parquet(clean.path))
    for i, batches in enumerate([[late], [late, late], [late[3:], late[:3]], [[late[5]], [late[1]], [late[0]], late[2:5], late[:1]]]):
        store, applied = VersionedTable(spark, f"{tmp_folder}/{i}"), VersionedTable(spark, f"{tmp_folder}/{i}-applied")
        run = replicate_table(spark, change_log(spark, normal), DECLARED, target, store, applied=applied)
        for batch in batches:
            found = apply_late_changes(spark, change_log(spark, batch), DECLARED, store, applied, run.carried)
        assert_same(rows_of_spark(found), expected)
    assert_same(rows_of_spark(apply_late_changes(spark, change_log(spark, []), DECLARED, store, applied, run.carried)), expected)
