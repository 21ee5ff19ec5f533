"""Replication against a plain-Python model of the merge rules, on generated change sequences."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.plans import replicate as rp
from changeflow.sinks.tables import VersionedTable

from .builders import catalog_rows, change_log, envelope

TOPIC = "src.db.items"
DECLARED = catalog_rows([("id", "bigint", None, True), ("name", "varchar", "8", False)])
TARGET_SCHEMA = "id bigint, name string, tag string"

events = st.lists(st.tuples(st.sampled_from(["c", "u", "d", "tomb", None]), st.integers(1, 6),
                            st.one_of(st.none(), st.text("abc", max_size=3)), st.booleans()), max_size=25)
targets = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.text("xyz", max_size=2)), max_size=8)


def model(target, evts):
    """The merge rules written plainly: highest offset per id wins; deletes remove every target row of
    the id; a write after a delete in the same input is a fresh insert; other writes update all target
    rows of the id (keeping the tag) or insert one row."""
    last, deleted = {}, set()
    for off, (op, i, name, _dup) in enumerate(evts):
        if op == "tomb":
            continue
        last[i] = (off, op, name)
        if op == "d":
            deleted.add(i)
    out = []
    for tid, name, tag in target:
        if tid is None or tid not in last:
            out.append((tid, name, tag))
            continue
        _off, op, new = last[tid]
        if op != "d" and tid not in deleted:
            out.append((tid, new, tag))
    present = {t[0] for t in target if t[0] is not None}
    for i, (_off, op, new) in last.items():
        if op != "d" and (i in deleted or i not in present):
            out.append((i, new, None))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=15, deadline=None)
@given(events, targets)
def test_replication_matches_model(spark, evts, target_rows):
    rows = []
    for off, (op, i, name, dup) in enumerate(evts):
        if op == "tomb":
            value = None
        elif op == "d":
            value = envelope("d", None, {"id": i})
        else:
            value = envelope(op, {"id": i, "name": name})
        rows.append((TOPIC, 0, off, value))
        if dup:
            rows.append((TOPIC, 0, off, value))
    target = [(t, n, f"tag{k}") for k, (t, n) in enumerate(target_rows)]
    tdf = spark.createDataFrame(target, TARGET_SCHEMA)
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="changeflow-test-") + "/t")
    if rows:
        res = rp.replicate_table(spark, change_log(spark, rows), DECLARED, tdf, store, ["id"], add_new_columns=False)
        got = [tuple(r) for r in spark.read.parquet(res.path).select("id", "name", "tag").collect()]
    else:
        got = [tuple(r) for r in tdf.collect()]
    assert sorted(got, key=lambda r: tuple((x is None, str(x)) for x in r)) == model(target, evts)
