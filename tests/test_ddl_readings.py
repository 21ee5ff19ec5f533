"""Single DDL statements that are easy to misread, and catalogs after long chains of them."""

from changeflow.operators import ddl
from changeflow.operators.specs import catalog_from_spec


def events(spark, *statements):
    rows = [(i, s[0] if isinstance(s, tuple) else "d", s[1] if isinstance(s, tuple) else s) for i, s in enumerate(statements)]
    return spark.createDataFrame(rows, "offset long, db string, ddl string").selectExpr("*", "timestamp'2026-09-01 00:00:00' AS timestamp")


def columns(df, table, db="d"):
    return [(r.column_name, r.column_type) for r in df.orderBy("ordinal").collect() if r.table_name == table and r.db == db]


def test_only_plain_create_table_with_columns(spark):
    deep = "(" * 15 + "1" + ")" * 15
    ev = events(spark, "CREATE TABLE x (LIKE y)", "CREATE TEMPORARY TABLE z (a int)", f"CREATE TABLE w (a int DEFAULT {deep}, b int)")
    assert [r.table_name for r in ddl.create_table_events(ev).collect()] == ["w"]
    assert ddl.column_catalog(ddl.create_table_events(ev)).count() == 2


def test_inline_constraints(spark):
    ev = events(spark, "CREATE TABLE t (id int PRIMARY KEY, b int CHECK (b IS NOT NULL), c int NOT NULL)")
    got = [(r.kind, r.name, r.columns) for r in ddl.constraint_catalog(ddl.create_table_events(ev)).orderBy("ordinal").collect()]
    assert got == [("primary", None, ["id"]), ("not_null", "c", ["c"])]
    assert [r.not_null for r in ddl.column_catalog(ddl.create_table_events(ev)).orderBy("ordinal").collect()] == [False, False, True]


def test_alter_lists_and_partitions(spark):
    ev = events(spark, "ALTER TABLE t ADD (x int, y varchar(5)), DROP PARTITION p0, DROP COLUMN z")
    got = [(r.action_pos, r.action, r.name, r.new_type) for r in ddl.alter_table_events(ev).orderBy("action_pos").collect()]
    assert got == [(0, "add_column", "x", "int"), (1, "add_column", "y", "varchar(5)"), (2, "other", None, None), (3, "drop_column", "z", None)]


def test_online_migrations_and_long_rename_chains(spark):
    steps = ["CREATE TABLE t (id int)", ("e", "CREATE TABLE t (other int)")]
    for i in range(5):
        steps += ["CREATE TABLE _t_new LIKE t", f"ALTER TABLE _t_new ADD COLUMN c{i} int", "RENAME TABLE t TO _t_old, _t_new TO t", "DROP TABLE _t_old"]
    steps += ["CREATE TABLE r0 (a int)"] + [f"RENAME TABLE r{i} TO r{i + 1}" for i in range(10)]
    got = ddl.evolve_catalog(events(spark, *steps)).cache()
    assert columns(got, "t") == [("id", "int")] + [(f"c{i}", "int") for i in range(5)]
    assert columns(got, "t", "e") == [("other", "int")]
    assert columns(got, "r10") == [("a", "int")] and {r.table_name for r in got.collect()} == {"t", "r10"}


def test_spec_with_trailing_text_gives_nothing(spark):
    specs = spark.createDataFrame([("a", '{"t":"x, int"} trash'), ("b", '{"t":"x, int"}')], "path string, body string")
    assert [r.path for r in catalog_from_spec(specs).collect()] == ["b"]
