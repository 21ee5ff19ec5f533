"""Versioned tables, JSON staging and JDBC merges: success, replacement and rollback."""

import uuid

import pytest
from pyspark.sql import functions as F
from changeflow.sinks.tables import VersionedTable, create_table_like, load_with_hooks

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_failed_write_keeps_previous_version(spark, tmp_folder):
    table = VersionedTable(spark, f"{tmp_folder}/t")
    table.commit(spark.createDataFrame([(1, "a")], "id bigint, v string"))
    broken = spark.range(3).select(F.col("id"), F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        table.commit(broken)
    assert table.current_version().startswith("v-000001-")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.commit(spark.createDataFrame([(2, "b")], "id bigint, v string"))
    assert [tuple(r) for r in table.read().collect()] == [(2, "b")]


def test_create_table_like_leaves_existing_target(spark, tmp_folder):
    template = spark.createDataFrame([(1, "a")], "id bigint, v string")
    assert create_table_like(spark, f"{tmp_folder}/new", template)
    assert VersionedTable(spark, f"{tmp_folder}/new").read().count() == 0
    VersionedTable(spark, f"{tmp_folder}/old").commit(template)
    assert not create_table_like(spark, f"{tmp_folder}/old", template)
    assert VersionedTable(spark, f"{tmp_folder}/old").read().count() == 1


def test_hooks_run_in_order_and_failure_changes_nothing(spark, tmp_folder):
    root = f"{tmp_folder}/h"
    VersionedTable(spark, root).commit(spark.createDataFrame([(1, "CANCELLED", None), (2, "OPEN", "b1")],
                                                             "id bigint, status string, tag string"))
    rows = spark.createDataFrame([(3, "DELIVERED", None)], "id bigint, status string, tag string")
    out = load_with_hooks(spark, root, rows, "SELECT * FROM target WHERE status <> 'CANCELLED'",
                          "SELECT id, status, coalesce(tag, 'hooked') AS tag FROM target")
    assert sorted(tuple(r) for r in out.collect()) == [(2, "OPEN", "b1"), (3, "DELIVERED", "hooked")]
    before = VersionedTable(spark, root).current_version()
    with pytest.raises(Exception):
        load_with_hooks(spark, root, rows, None, "SELECT id, status, raise_error('boom') AS tag FROM target")
    assert VersionedTable(spark, root).current_version() == before
