"""Streaming jobs equal their batch counterparts; approximate jobs stay within their bounds."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.jobs import log_jobs, stream_jobs
from changeflow.oracles import ORACLE_SQL

from .compare import assert_same, duck, rows_of_duck, rows_of_spark


def test_stream_high_water_marks(spark, odd):
    got = stream_jobs.stream_high_water_marks_job(spark, odd)
    expected = log_jobs.high_water_marks_job(spark, odd).select("topic", "partition", "next_offset", "n_records")
    assert_same(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


@pytest.mark.parametrize("name,job", [("stream_change_counts_hourly", stream_jobs.stream_change_counts_hourly_job),
                                      ("parse_temporal", log_jobs.parse_temporal_job)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, name, job, which, request):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    assert_same(rows_of_spark(df), rows_of_duck(duck(folder), ORACLE_SQL[name], df.columns))


def test_approx_quantiles_rank_bounds(spark, sf001):
    approx = {r.table_name: r for r in log_jobs.approx_lag_quantiles_job(spark, sf001).collect()}
    from changeflow.operators.changes import lag_records
    from changeflow.operators.topics import scan_changelog
    lags = lag_records(scan_changelog(spark.read.parquet(f"{sf001}/change_log.parquet"), "haul", "freight_core"))
    by_table: dict[str, list[int]] = {}
    for r in lags.select("table_name", "lag_ms").collect():
        by_table.setdefault(r.table_name, []).append(r.lag_ms)
    for table, values in by_table.items():
        values.sort()
        n = len(values)
        row = approx[table]
        assert row.n == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(lo <= r <= hi for r in ranks), (table, q, v)


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    approx = {r.table_name: r.approx_keys for r in log_jobs.approx_distinct_keys_job(spark, sf001).collect()}
    exact = {r.table_name: r.n for r in log_jobs.latest_per_key_job(spark, sf001)
             .groupBy(F.split("topic", r"\.")[2].alias("table_name")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for table, n in exact.items():
        assert abs(approx[table] - n) <= 0.05 * n
