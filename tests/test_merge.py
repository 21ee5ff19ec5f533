"""Merging keyed changes: updates to null, deletes, re-creates, replays and batch splits."""

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.operators.merge import apply_changes, insert_unmatched, update_matched, upsert
from changeflow.plans import replicate as rp
from changeflow.sinks.tables import VersionedTable

from .builders import catalog_rows, change_log, envelope

TOPIC = "src.db.visits"
TARGET_SCHEMA = "id bigint, name string, note string"
DECLARED = catalog_rows([("id", "bigint", None, True), ("name", "varchar", "20", False)])


def _target(spark):
    return spark.createDataFrame([(1, "a", "keep1"), (2, "b", "keep2"), (3, "c", "keep3"), (6, "f", "keep6"),
                                  (None, "z", "orphan")], TARGET_SCHEMA)


def _run(spark, rows, target, tmp):
    store = VersionedTable(spark, f"{tmp}/t")
    res = rp.replicate_table(spark, change_log(spark, rows), DECLARED, target, store, ["id"], add_new_columns=False)
    return spark.read.parquet(res.path)


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _changes():
    return [(TOPIC, 0, 10, envelope("u", {"id": 1, "name": "a1"})), (TOPIC, 0, 11, envelope("u", {"id": 1, "name": "a2"})),
            (TOPIC, 0, 12, envelope("u", {"id": 2, "name": None})), (TOPIC, 0, 13, envelope("c", {"id": 4, "name": "d"})),
            (TOPIC, 0, 14, envelope("u", {"id": 4, "name": "d1"})), (TOPIC, 0, 15, envelope("d", None, {"id": 3})),
            (TOPIC, 0, 16, None), (TOPIC, 0, 17, envelope("c", {"id": 5, "name": "e"})),
            (TOPIC, 0, 18, envelope("d", None, {"id": 5}))]


EXPECTED = sorted([(1, "a2", "keep1"), (2, None, "keep2"), (4, "d1", None), (6, "f", "keep6"), (None, "z", "orphan")],
                  key=lambda r: (r[0] is None, r))


def test_golden_merge_and_replay(spark, tmp_folder):
    once = _run(spark, _changes(), _target(spark), tmp_folder)
    assert sorted(map(tuple, once.collect()), key=lambda r: (r[0] is None, r)) == EXPECTED
    twice = _run(spark, _changes(), once, tmp_folder + "/2")
    assert _as_set(twice) == _as_set(once)


def test_delete_then_recreate_is_an_insert(spark, tmp_folder):
    rows = [(TOPIC, 0, 1, envelope("d", None, {"id": 1})), (TOPIC, 0, 2, envelope("c", {"id": 1, "name": "z"}))]
    one = _run(spark, rows, _target(spark), tmp_folder)
    assert [tuple(r) for r in one.where("id = 1").collect()] == [(1, "z", None)]
    first = _run(spark, rows[:1], _target(spark), tmp_folder + "/a")
    second = _run(spark, rows[1:], first, tmp_folder + "/b")
    assert _as_set(second) == _as_set(one)


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=8))
def test_any_split_into_batches_gives_the_same_table(spark, cut):
    import tempfile
    tmp = tempfile.mkdtemp(prefix="changeflow-test-")
    rows = _changes()
    whole = _run(spark, rows, _target(spark), tmp + "/whole")
    first = _run(spark, rows[:cut], _target(spark), tmp + "/first")
    second = _run(spark, rows[cut:], first, tmp + "/second")
    assert _as_set(second) == _as_set(whole)


def test_plain_merges(spark):
    target = _target(spark)
    rows = spark.createDataFrame([(1, None), (9, "new")], "id bigint, name string")
    assert _as_set(update_matched(target, rows, ["id"])) == _as_set(spark.createDataFrame(
        [(1, None, "keep1"), (2, "b", "keep2"), (3, "c", "keep3"), (6, "f", "keep6"), (None, "z", "orphan")], TARGET_SCHEMA))
    assert _as_set(insert_unmatched(target, rows, ["id"])) == _as_set(target.unionByName(
        spark.createDataFrame([(9, "new", None)], TARGET_SCHEMA)))
    assert _as_set(upsert(target, rows, ["id"])) == _as_set(spark.createDataFrame(
        [(1, None, "keep1"), (2, "b", "keep2"), (3, "c", "keep3"), (6, "f", "keep6"), (None, "z", "orphan"),
         (9, "new", None)], TARGET_SCHEMA))


def test_shuffle_and_broadcast_merges_agree(spark):
    target = _target(spark)
    changes = spark.createDataFrame([(1, False, False, "x"), (3, True, False, None), (6, False, True, "g"),
                                     (7, False, False, "h")], "id bigint, _delete boolean, _fresh boolean, name string")
    small = apply_changes(target, changes, ["id"], broadcast_rows=4, broadcast_bytes=1000)
    big = apply_changes(target, changes, ["id"], broadcast_rows=None)
    assert _as_set(small) == _as_set(big)
    assert sorted((r.id, r.name, r.note) for r in small.where("id is not null").collect()) == [
        (1, "x", "keep1"), (2, "b", "keep2"), (6, "g", None), (7, "h", None)]
