"""Row histories, triage of bad records and the audit of a target, on real tables and on small built logs."""

import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions.decode import ColumnRule
from changeflow.functions.envelope import changes
from changeflow.jobs import common, replication_jobs, review_jobs
from changeflow.operators import audit, ddl, history, triage
from changeflow.operators import quarantine as qr
from changeflow.operators.changes import keyed_changes, latest_per_key
from changeflow.operators.references import comparable, orphaned_rows
from changeflow.oracles import ORACLE_SQL

from .builders import change_log, envelope
from .compare import assert_same, duck, norm, rows_of_duck, rows_of_spark

TOPIC = "haul.freight_core.shipments"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_expected_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    columns = con.sql(ORACLE_SQL["shipments_history"]).columns
    found = review_jobs.shipments_history_job(spark, folder).withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")}).select(columns)
    assert_same(rows_of_spark(found), rows_of_duck(con, ORACLE_SQL["shipments_history"], columns))


def test_a_hot_row_spreads_over_ranges(spark):
    """One id with nearly all changes, every seventh a delete: spans join up across the ranges it is dealt to."""
    rows = spark.range(3000).select(F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(7).alias("id"), F.col("id").alias("offset"),
                                    F.floor(F.col("id") / 3).alias("source_ms"), (F.col("id") % 7 == 0).alias("is_delete"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = {r["offset"]: r for r in history.row_versions(rows).collect()}
    finally:
        spark.conf.unset(merging)
    per_id: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r["source_ms"], r["offset"])):
        per_id.setdefault(r["id"], []).append(r)
    expected = {}
    for changed in per_id.values():
        version = 0
        for this, following in zip(changed, [*changed[1:], None]):
            if not this["is_delete"]:
                version += 1
                expected[this["offset"]] = (version, following is None)
    assert {o: (r["version"], r["is_current"]) for o, r in found.items()} == expected


def test_changes_sent_again_count_once(spark):
    one = envelope("u", {"id": 1})
    unplaced = json.dumps({"op": "u", "after": {"id": 1}})
    log = change_log(spark, [(TOPIC, 0, 5, one), (TOPIC, 0, 5, one), (TOPIC, 0, 9, one), (TOPIC, 0, 10, unplaced), (TOPIC, 0, 11, unplaced)])
    assert sorted(r["offset"] for r in history.sent_once(keyed_changes(log)).collect()) == [5, 10, 11]


def test_triage_outcomes_and_repair(spark):
    rows = [(1, {"id": 1}, envelope("u", {"id": None, "fare": 1})), (2, {"id": 1}, envelope("u", {"id": 1})),
            (3, {"id": 2}, envelope("u", {"id": "x2", "note": "é"})), (4, {"payload": {"id": 3}}, envelope(None, None, {"a": 1})),
            (5, {"id": 4}, '{"cut'), (6, None, envelope("u", {"a": 1})), (7, {"id": "5"}, envelope("u", {"a": 1})),
            (8, {"id": 6}, envelope("d", None, {"a": 1})), (9, {"id": 7}, envelope("u")), (10, {"id": 8}, None)]
    keys = {o: json.dumps(k) if k else None for o, k, _ in rows}
    log = change_log(spark, [(TOPIC, 0, o, v) for o, _, v in rows])
    key = F.element_at(F.create_map(*[F.lit(x) for o, k in keys.items() if k for x in (o, k)]), F.col("offset").cast("int"))
    triaged = triage.triage(qr.with_reason(changes(log.withColumn("key", key.cast("binary")))))
    assert {r["offset"]: (r["id"], r["outcome"]) for r in triaged.collect()} == {
        1: (1, "superseded"), 3: (2, "repairable"), 4: (3, "repairable"), 5: (4, "lost"), 6: (None, "unknown"),
        7: (None, "unknown"), 8: (6, "repairable"), 9: (7, "lost")}
    mended = qr.with_reason(changes(triage.repaired(triaged))).withColumn("note", F.expr("try_variant_get(after, '$.note', 'string')"))
    assert {r["offset"]: (r["reason"], r["id"], r["op"], r["note"]) for r in mended.select("offset", "reason", "id", "op", "note").collect()} == {
        3: (None, 2, "u", "é"), 4: (None, 3, "d", None), 8: (None, 6, "d", None)}


def test_audit_tells_missing_unexpected_and_different_rows(spark):
    def row(i, **more):
        return {"id": i, "name": "a", "at": 1_000_500, **more}

    log = change_log(spark, [(TOPIC, 0, o, v) for o, v in enumerate([
        envelope("u", row(1, name="b"), row(1)), envelope("c", row(2)), envelope("r", row(3)), envelope("u", row(4), row(4)),
        envelope("u", row(5)), envelope("c", row(6)), envelope("u", row(7), row(7, at="0000-00-00 00:00:00")), envelope("d", None, row(1, name="b"))])])
    target = spark.sql("""select * from values (1L, 'a', timestamp_ntz'1970-01-01 00:16:40'), (2L, 'a', null), (2L, 'b', null), (4L, null, null),
                          (4L, 'a', timestamp_ntz'1970-01-01 00:16:40.9'), (5L, 'z', null), (7L, 'a', null), (null, 'a', null) t(id, name, at)""")
    rules = [ColumnRule("name", "string"), ColumnRule("at", "timestamp_ntz", "millis")]
    found = audit.audit_target(target, audit.rows_before_log(keyed_changes(log)), rules)
    assert {tuple(norm(x) if not isinstance(x, list) else tuple(x) for x in r) for r in found.collect()} == {
        (2, "unexpected", 2, None), (3, "missing", 0, None), (4, "different", 2, ("name", "at"))}


def test_added_columns_are_there_when_no_record_carries_them(spark, sf0001):
    assert dict(replication_jobs.replay_offset_range_job(spark, sf0001).dtypes)["priority"] == "bigint"
    assert common.current_columns(spark, sf0001, "shipments")[-1]["column_name"] == "priority"


def test_orphans_equal_brute_force(spark, odd):
    found = {(r["child_table"], r["child_id"], *r["missing_key"]) for r in review_jobs.orphaned_references_job(spark, odd).collect()}
    bids = keyed_changes(common.table_log(spark, odd, "bids"))
    latest = latest_per_key(bids).where("not is_delete").select("id", "partition", "offset")
    bids = latest.join(bids.drop("id"), ["partition", "offset"]).selectExpr("id", "try_variant_get(after, '$.shipment_id', 'bigint') as s").collect()
    known = {r["id"] for r in replication_jobs.replicate_shipments_job(spark, odd).select("id").collect()}
    assert found == {("bids", b["id"], str(b["s"])) for b in bids if b["s"] is not None and b["s"] not in known}


def test_keys_with_nulls_are_no_orphans_and_numbers_compare_by_value(spark):
    kids = spark.createDataFrame([("t", 1, ["1", "a"]), ("t", 2, ["1", None]), ("t", 3, ["1", "b"]), ("u", 4, ["1", "a"])],
                                 "of string, id long, key array<string>")
    parents = spark.createDataFrame([("t", ["1", "a"]), ("t", ["1", "a"]), ("t", ["1", None])], "of string, key array<string>")
    assert sorted(r["id"] for r in orphaned_rows(kids, parents, ["of"]).collect()) == [3, 4]
    texts = spark.createDataFrame([("5.00", True), ("5.50", True), ("50", True), ("5.00", False)], "t string, n boolean")
    assert [r[0] for r in texts.select(comparable(F.col("t"), F.col("n"))).collect()] == ["5", "5.5", "50", "5.00"]


def test_foreign_keys_name_what_they_refer_to(spark):
    text = "CREATE TABLE c (a int, b int, CONSTRAINT `f` FOREIGN KEY (`a`, b) REFERENCES `other`.`p` (`x`, y) ON DELETE CASCADE)"
    events = spark.sql("select 1L as offset, 'd' as db, timestamp'2026-09-01' as timestamp").withColumn("ddl", F.lit(text))
    row = ddl.foreign_keys(ddl.create_table_events(events)).first()
    assert (row["columns"], row["parent_db"], row["parent_table"], row["parent_columns"]) == (["a", "b"], "other", "p", ["x", "y"])
