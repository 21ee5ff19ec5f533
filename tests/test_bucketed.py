"""Bucketed algorithms (offset gaps, exact quantiles) against plain Python."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.operators import changes as ch
from changeflow.operators import offsets

from .builders import change_log


def test_gaps_inside_and_across_buckets(spark):
    b = offsets.GAP_BUCKET
    offs = [0, 1, 2, 5, 6, b - 1, b + 3, b + 4, 3 * b + 10]
    rows = [("t.a.b", 0, o, None) for o in offs] + [("t.a.b", 0, 5, None), ("t.a.b", 1, 7, None)]
    got = sorted(tuple(r) for r in offsets.offset_gaps(change_log(spark, rows)).collect())
    want = []
    for a, c in zip(offs, offs[1:]):
        if c > a + 1:
            want.append(("t.a.b", 0, a + 1, c - 1, c - a - 1))
    assert got == sorted(want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=300))
def test_exact_quantiles_nearest_rank(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "grp string, v bigint")
    got = ch.exact_quantiles(df, "grp", "v", {"p50": (50, 100), "p99": (99, 100), "p1": (1, 100)}).first()
    s = sorted(values)
    n = len(s)
    for name, q in (("p50", 50), ("p99", 99), ("p1", 1)):
        rank = max(1, math.ceil(n * q / 100))
        assert got[name] == s[rank - 1]
