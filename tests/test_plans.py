"""Plans stay on the JVM: no Python UDF nodes in any batch job."""

import pytest


def test_row_order_does_not_matter(spark, odd, tmp_folder):
    from pyspark.sql import functions as F

    from changeflow.jobs.common import declared_columns, snapshot, table_log
    from changeflow.plans import replicate as rp
    from changeflow.sinks.tables import VersionedTable

    from .compare import assert_same, rows_of_spark

    log = table_log(spark, odd, "shipments")
    shuffled = log.orderBy(F.rand(7)).repartition(5)
    declared = declared_columns(spark, odd, "shipments")
    a = rp.replicate_table(spark, log, declared, snapshot(spark, odd), VersionedTable(spark, f"{tmp_folder}/a"))
    b = rp.replicate_table(spark, shuffled, declared, snapshot(spark, odd), VersionedTable(spark, f"{tmp_folder}/b"))
    assert_same(rows_of_spark(spark.read.parquet(a.path)), rows_of_spark(spark.read.parquet(b.path)))
