"""DDL statements, column catalogs, constraints and ALTER reports on built events."""

import json

from changeflow.operators import ddl
from changeflow.operators.specs import catalog_from_spec

DDL = [
    "CREATE TABLE `visits` (`id` int NOT NULL, `created_on` datetime)",
    "CREATE TABLE `visits` (`id` bigint NOT NULL, `created_on` datetime, `due` date, `fee` decimal(10,2), PRIMARY KEY (`id`))",
    "create table if not exists shop.tags (`key` varchar(20) NOT NULL, kind enum('a,b','c)') COMMENT 'NOT NULL; x', "
    "seen DATETIME(6), KEY ix (`key`(5), kind)) ENGINE=InnoDB",
    "CREATE TABLE a (id int); CREATE TABLE b (id int)",
    "ALTER TABLE visits ADD COLUMN closed_on datetime",
    "DROP TABLE a",
    "not sql",
    None,
    "CREATE TABLE c LIKE b",
]


def _events(spark):
    rows = [(i, json.dumps({"databaseName": "shop", "ddl": d}).encode()) for i, d in enumerate(DDL)]
    hist = spark.createDataFrame(rows, "offset bigint, value binary").selectExpr(
        "offset", "value", "timestamp'2026-09-01 00:00:00' as timestamp")
    return ddl.extract_ddl(hist)


def test_create_events_and_columns(spark):
    ev = _events(spark)
    creates = ddl.create_table_events(ev)
    assert sorted((r.offset, r.stmt_pos, r.db, r.table_name) for r in creates.collect()) == [
        (0, 0, "shop", "visits"), (1, 0, "shop", "visits"), (2, 0, "shop", "tags"), (3, 0, "shop", "a"),
        (3, 1, "shop", "b")]
    cols = ddl.column_catalog(creates).collect()
    assert len(cols) == 11
    tags = {r.column_name: r for r in cols if r.table_name == "tags"}
    assert list(tags) == ["key", "kind", "seen"]
    assert tags["key"].not_null and not tags["kind"].not_null
    assert tags["kind"].base_type == "enum" and tags["kind"].type_args == "'a,b','c)'"
    assert tags["seen"].base_type == "datetime" and tags["seen"].type_args == "6"


def test_latest_definition_replaces_whole(spark):
    latest = ddl.latest_definitions(ddl.create_table_events(_events(spark)))
    visits = sorted((r.ordinal, r.column_name, r.base_type) for r in latest.where("table_name = 'visits'").collect())
    assert visits == [(1, "id", "bigint"), (2, "created_on", "datetime"), (3, "due", "date"), (4, "fee", "decimal")]


def test_constraints(spark):
    cons = ddl.constraint_catalog(ddl.create_table_events(_events(spark)))
    visits = [(r.ordinal, r.kind, r.name, r.columns) for r in cons.where("table_name = 'visits'").orderBy("ordinal").collect()]
    assert visits == [(1, "not_null", "id", ["id"]), (2, "primary", None, ["id"])]
    tags = [(r.kind, r.name) for r in cons.where("table_name = 'tags'").orderBy("ordinal").collect()]
    assert tags == [("not_null", "key")]


def test_alter_and_history(spark):
    ev = _events(spark)
    alters = [(r.table_name, r.action, r.name, r.new_type) for r in ddl.alter_table_events(ev).collect()]
    assert alters == [("visits", "add_column", "closed_on", "datetime")]
    hist = sorted((r.table_name, r.offset, r.kind, r.version) for r in ddl.table_ddl_history(ev).collect())
    assert ("a", 5, "drop", 2) in hist and ("c", 8, "create_like", 1) in hist and ("visits", 4, "alter", 3) in hist


def test_evolve_catalog_folds_like_and_alter(spark):
    ev = _events(spark)
    evolved = {(r.table_name, r.column_name) for r in ddl.evolve_catalog(ev).collect()}
    assert ("visits", "closed_on") in evolved and ("c", "id") in evolved
    assert not any(t == "a" for t, _ in evolved)


def test_catalog_from_spec(spark):
    specs = spark.createDataFrame([
        ("s1", '{"visits": "id,bigint,not null | note, varchar, null | due, DATE, null |", "x": " |  |"}'),
        ("s2", '{"visits": "id,bigint'),
        ("s3", "{}"),
        ("s4", '{"m": "amount, decimal(20,3), NOT NULL|x,int"}'),
    ], "path string, body string")
    got = sorted((r.path, r.table_name, r.ordinal, r.column_name, r.data_type, r.not_null)
                 for r in catalog_from_spec(specs).collect())
    assert got == [("s1", "visits", 1, "id", "bigint", True), ("s1", "visits", 2, "note", "varchar", False),
                   ("s1", "visits", 3, "due", "date", False), ("s4", "m", 1, "amount", "decimal(20,3)", True),
                   ("s4", "m", 2, "x", "int", False)]


def test_statement_split_respects_quotes_and_comments(spark):
    text = "/* lead; */ CREATE TABLE q (`a;b` varchar(3) DEFAULT ';', c int) -- tail;\n; DROP TABLE z"
    rows = spark.createDataFrame([(0, text)], "offset bigint, ddl string").selectExpr(
        "offset", "cast(null as string) as db", "ddl", "timestamp'2026-09-01 00:00:00' as timestamp")
    st = [(r.stmt_pos, r.stmt[:12]) for r in ddl.ddl_statements(rows).collect()]
    assert [p for p, _ in st] == [0, 1] and st[0][1].startswith("CREATE TABLE") and st[1][1].startswith("DROP")
    cols = [r.column_name for r in ddl.column_catalog(ddl.create_table_events(rows)).collect()]
    assert cols == ["a;b", "c"]


def test_evolve_catalog_chained_copies(spark):
    ddls = ["CREATE TABLE t (a int, b varchar(3), c date)", "CREATE TABLE c LIKE t", "ALTER TABLE t ADD COLUMN z int",
            "RENAME TABLE c TO d", "ALTER TABLE d DROP COLUMN b"]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(ddls)], "offset bigint, ddl string").selectExpr(
        "offset", "'shop' AS db", "ddl", "timestamp'2026-09-01 00:00:00' AS timestamp")
    got = {}
    for r in ddl.evolve_catalog(rows).orderBy("table_name", "ordinal").collect():
        got.setdefault(r.table_name, []).append((r.column_name, r.column_type))
    assert got == {"t": [("a", "int"), ("b", "varchar(3)"), ("c", "date"), ("z", "int")],
                   "d": [("a", "int"), ("c", "date")]}


def test_evolve_catalog_after_and_first(spark):
    ddls = ["CREATE TABLE t (a int, b int, c int)", "ALTER TABLE t ADD COLUMN x int AFTER a",
            "ALTER TABLE t ADD COLUMN y int AFTER a", "ALTER TABLE t ADD COLUMN f int FIRST", "ALTER TABLE t ADD COLUMN z int"]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(ddls)], "offset bigint, ddl string").selectExpr(
        "offset", "'shop' AS db", "ddl", "timestamp'2026-09-01 00:00:00' AS timestamp")
    got = [r.column_name for r in ddl.evolve_catalog(rows).orderBy("ordinal").collect()]
    assert got == ["f", "a", "y", "x", "b", "c", "z"]
