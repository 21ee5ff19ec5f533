"""Generated CREATE TABLE statements: the column catalog recovers exactly the declared columns."""

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.operators import ddl

TYPES = [("int", None), ("bigint", "20"), ("varchar", "40"), ("decimal", "12,2"), ("datetime", "6"), ("date", None),
         ("enum", "'a,b','c)'"), ("text", None), ("timestamp", None)]
names = st.from_regex(r"[a-z][a-z0-9_]{0,8}", fullmatch=True).filter(
    lambda n: n.upper() not in {"KEY", "INDEX", "PRIMARY", "UNIQUE", "CONSTRAINT", "FOREIGN", "CHECK", "FULLTEXT",
                                "SPATIAL"})
column = st.tuples(names, st.sampled_from(TYPES), st.booleans(), st.booleans(), st.sampled_from(
    ["", " DEFAULT NULL", " DEFAULT 'x, (y); z'", " COMMENT 'NOT NULL, really'", " /* note, (a) */"]))


def _render(cols, quote_all):
    items = []
    for name, (typ, args), not_null, quoted, extra in cols:
        ident = f"`{name}`" if quoted or quote_all else name
        t = f"{typ}({args})" if args else typ
        items.append(f"{ident} {t}{' NOT NULL' if not_null else ''}{extra}")
    first = cols[0][0]
    items.append(f"PRIMARY KEY (`{first}`)")
    return "CREATE TABLE `gen` (\n  " + ",\n  ".join(items) + "\n) ENGINE=InnoDB; DROP TABLE other"


@settings(max_examples=25, deadline=None)
@given(st.lists(column, min_size=1, max_size=12, unique_by=lambda c: c[0]), st.booleans())
def test_catalog_recovers_generated_columns(spark, cols, quote_all):
    text = _render(cols, quote_all)
    events = spark.createDataFrame([(0, text)], "offset bigint, ddl string").selectExpr(
        "offset", "'db' AS db", "ddl", "timestamp'2026-09-01 00:00:00' AS timestamp")
    got = [(r.column_name, r.base_type, r.type_args, r.not_null)
           for r in ddl.column_catalog(ddl.create_table_events(events)).orderBy("ordinal").collect()]
    want = [(name, typ, args, not_null) for name, (typ, args), not_null, _, _ in cols]
    assert got == want
