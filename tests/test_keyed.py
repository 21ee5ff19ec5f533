import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators import merge
from changeflow.plans.keyed import declared_key, replicate_keyed
from changeflow.sinks.tables import VersionedTable

ROW = "order_no long, line string, at int, qty int"


def test_key_comes_from_the_latest_definition(spark):
    events = spark.createDataFrame([
        (1, "shop", "CREATE TABLE order_lines (id int PRIMARY KEY)", None),
        (2, "shop", "CREATE TABLE order_lines (`order_no` bigint, line varchar(9), at int, PRIMARY KEY (`order_no`, line))", None),
        (3, "other", "CREATE TABLE order_lines (x int, PRIMARY KEY (x))", None)], "offset long, db string, ddl string, timestamp timestamp")
    assert declared_key(events, "shop", "order_lines") == ["order_no", "line"]
    with pytest.raises(ValueError):
        declared_key(events, "shop", "missing")


def expected(target, changes):
    """The target after applying the changes one by one in their order."""
    order = lambda c: (c[3] is not None, c[3] or 0, c[0] == "d")
    rows, touched = list(target), {}
    for op, order_no, line, at, qty in sorted(changes, key=order):
        if order_no is not None and line is not None:
            touched.setdefault((order_no, line), []).append((op, (order_no, line, at, qty)))
    for key, own in touched.items():
        held = [r for r in rows if r[:2] == key]
        rows = [r for r in rows if r[:2] != key]
        if own[-1][0] != "d":
            anew = not held or any(op == "d" for op, _ in own)
            rows += [own[-1][1]] * (1 if anew else len(held))
    return sorted(rows, key=str)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_merge_by_two_columns_equals_applying_changes_in_turn(spark, tmp_folder, monkeypatch, broadcast_rows):
    monkeypatch.setattr(merge, "BROADCAST_CHANGES", broadcast_rows)
    rng = random.Random(broadcast_rows)
    pick = lambda *values: rng.choice(values)
    target = [(pick(1, 2, 3, None), pick("a", "b", None), pick(1, None), rng.randint(1, 3)) for _ in range(40)]
    moments = rng.sample(range(500), 60)
    changes = [(pick("u", "c", "d", None), pick(1, 2, 3, 4, None), pick("a", "b", "c", None), at, rng.randint(1, 9)) for at in moments]
    changes += [changes[0], ("u", 9, "z", None, 1), ("u", 9, "z", 5, 2), ("d", 8, "z", 7, 3), ("u", 8, "z", 7, 3)]
    store = VersionedTable(spark, f"{tmp_folder}/t")
    table = spark.createDataFrame(changes, f"op string, {ROW}")
    replicate_keyed(table, "op", ["order_no", "line"], ["at"], spark.createDataFrame(target, ROW), store, f"{tmp_folder}/bad")
    assert sorted([tuple(r) for r in store.read().collect()], key=str) == expected(target, changes)
    bad = spark.read.parquet(f"{tmp_folder}/bad")
    assert bad.count() == sum(1 for c in changes if c[1] is None or c[2] is None) and bad.where(F.col("reason") != "null_key").isEmpty()


def test_no_changes_leave_the_target(spark, tmp_folder):
    store = VersionedTable(spark, f"{tmp_folder}/t")
    target = spark.createDataFrame([(1, "a", 1, 1), (None, None, None, None)], ROW)
    replicate_keyed(spark.createDataFrame([], f"op string, {ROW}"), "op", ["order_no", "line"], ["at"], target, store, f"{tmp_folder}/bad")
    assert store.read().count() == 2
