"""Schema history: MySQL DDL events turned into statement, column and constraint tables.

Nothing here parses SQL into a syntax tree.  Each step is a Spark expression over the
DDL text: statements are split with a regular expression that skips quoted text,
comments and (nested) parentheses; ``CREATE TABLE`` bodies are split into items the same
way; each item is read with anchored patterns.  All work runs on executors; only the
column lists of the tables a job decodes ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import decode_payload, strip_backticks

# ---------------------------------------------------------------------------
# Regular-expression building blocks (Java syntax, possessive where possible).
# ---------------------------------------------------------------------------
SINGLE_QUOTED = r"'(?:[^'\\]|\\.)*+'"
DOUBLE_QUOTED = r'"(?:[^"\\]|\\.)*+"'
BACKTICKED = r"`[^`]*+`"
BLOCK_COMMENT = r"/\*(?s:.*?)\*/"
LINE_COMMENT = r"(?:--|#)[^\n]*+"
ATOM = f"(?:{SINGLE_QUOTED}|{DOUBLE_QUOTED}|{BACKTICKED}|{BLOCK_COMMENT}|{LINE_COMMENT})"
QUOTED_OR_COMMENT = f"(?:{SINGLE_QUOTED}|{DOUBLE_QUOTED}|{BLOCK_COMMENT}|{LINE_COMMENT})"
#: Parentheses may nest this deep; the expressions below grow by one level for each.
NESTING_DEPTH = 24


def _parenthesised(depth: int) -> str:
    """A balanced parenthesised group, nested up to ``depth`` levels, skipping quoted text."""
    group = rf"\((?:{ATOM}|[^()'\"`])*+\)"
    for _ in range(depth - 1):
        group = rf"\((?:{ATOM}|{group}|[^()'\"`])*+\)"
    return group


PAREN = _parenthesised(NESTING_DEPTH)
# One statement: everything up to a ';' that is outside quotes, comments and parentheses.
STATEMENT = rf"(?:{ATOM}|{PAREN}|[^;])*+(?:;|\z)"
# One list item: everything up to a ',' outside quotes, comments and parentheses.
LIST_ITEM = rf"(?:{ATOM}|{PAREN}|[^,])++"
# White space and comments between tokens.
GAP = r"(?:\s|/\*(?s:.*?)\*/|--[^\n]*+(?:\n|\z)|#[^\n]*+(?:\n|\z))"
LEADING_GAP = rf"^{GAP}*+"
IDENT = r"(?:`[^`]+`|[^\s`.,;()]+)"
QUALIFIED = rf"{IDENT}(?:\s*\.\s*{IDENT})?"

CREATE_WITH_BODY = (rf"(?i)^CREATE{GAP}++(?:TEMPORARY{GAP}++)?TABLE{GAP}++(?:IF{GAP}++NOT{GAP}++EXISTS{GAP}++)?"
                    rf"({QUALIFIED}){GAP}*+({PAREN})")
CREATE_LIKE = (rf"(?i)^CREATE{GAP}++(?:TEMPORARY{GAP}++)?TABLE{GAP}++(?:IF{GAP}++NOT{GAP}++EXISTS{GAP}++)?"
               rf"({QUALIFIED}){GAP}*+\(?{GAP}*+LIKE{GAP}++({QUALIFIED})")
CREATE_TEMPORARY = rf"(?i)^CREATE{GAP}++TEMPORARY\b"
ALTER_TABLE = rf"(?is)^ALTER{GAP}++(?:ONLINE{GAP}++|IGNORE{GAP}++)*TABLE{GAP}++({QUALIFIED}){GAP}++(.*)$"
RENAME_TABLE = rf"(?is)^RENAME{GAP}++TABLES?{GAP}++(.*)$"
DROP_TABLE = rf"(?is)^DROP{GAP}++(?:TEMPORARY{GAP}++)?TABLES?{GAP}++(?:IF{GAP}++EXISTS{GAP}++)?(.*)$"
CONSTRAINT_ITEM = r"(?i)^(?:PRIMARY\s+KEY|KEY|INDEX|UNIQUE|CONSTRAINT|FOREIGN\s+KEY|CHECK|FULLTEXT|SPATIAL)\b"
COLUMN_HEAD = rf"^({IDENT})\s++([A-Za-z][A-Za-z0-9_]*+)"
TYPE_ARGS = rf"^{IDENT}\s++[A-Za-z][A-Za-z0-9_]*+\s*+\(((?:{SINGLE_QUOTED}|{DOUBLE_QUOTED}|[^()'\"])*+)\)"
NOT_NULL = r"(?i)\bNOT\s+NULL\b"
INLINE_PRIMARY = r"(?i)\bPRIMARY\s+KEY\b"
INLINE_UNIQUE = r"(?i)\bUNIQUE\b"
UNSIGNED = r"(?i)\bUNSIGNED\b"


def _unquote(c: Column) -> Column:
    """Identifier without backticks and surrounding blanks."""
    return F.trim(strip_backticks(c))


def _last_part(qualified: Column) -> Column:
    return _unquote(F.regexp_extract(qualified, rf"({IDENT})\s*$", 1))


def _db_part(qualified: Column) -> Column:
    db = F.regexp_extract(qualified, rf"^({IDENT})\s*\.", 1)
    return F.when(db != "", _unquote(db))


def _strip_leading_gap(c: Column) -> Column:
    return F.regexp_replace(c, LEADING_GAP, "")


def _blank_quoted(c: Column) -> Column:
    """Replace quoted strings and comments by a blank, so keyword tests ignore them."""
    return F.regexp_replace(c, QUOTED_OR_COMMENT, " ")


def _outside_parentheses(c: Column) -> Column:
    """Only the words of a column definition that stand outside quotes, comments and parentheses."""
    return F.regexp_replace(_blank_quoted(c), PAREN, " ")


# ---------------------------------------------------------------------------
# Events and statements
# ---------------------------------------------------------------------------
def extract_ddl(history: DataFrame) -> DataFrame:
    """(offset, db, ddl, timestamp) of each schema-history event; db and ddl null when absent."""
    text = decode_payload("value")
    return history.select(
        "offset",
        F.get_json_object(text, "$.databaseName").alias("db"),
        F.get_json_object(text, "$.ddl").alias("ddl"),
        "timestamp",
    )


def ddl_statements(events: DataFrame) -> DataFrame:
    """Split each event's DDL into statements: (offset, stmt_pos, event_db, stmt, timestamp).

    Statements are separated by ';' outside quotes, comments and parentheses; ``stmt_pos``
    counts them from 0 within the event.  ``stmt`` has leading blanks and comments removed.
    """
    pieces = events.where(F.col("ddl").isNotNull()).select(
        "offset", F.col("db").alias("event_db"), "timestamp",
        F.posexplode(F.regexp_extract_all("ddl", F.lit(STATEMENT), 0)).alias("stmt_pos", "piece"),
    )
    stmt = _strip_leading_gap(F.regexp_replace("piece", r";\z", ""))
    return (pieces.select("offset", F.col("stmt_pos").cast("int").alias("stmt_pos"), "event_db",
                          stmt.alias("stmt"), "timestamp")
            .where(F.length("stmt") > 0))


def create_table_events(events: DataFrame) -> DataFrame:
    """CREATE TABLE statements with a column list: (offset, stmt_pos, db, table_name, body, timestamp)."""
    st = ddl_statements(events)
    name = F.regexp_extract("stmt", CREATE_WITH_BODY, 1)
    group = F.regexp_extract("stmt", CREATE_WITH_BODY, 2)
    defines = (F.col("stmt").rlike(CREATE_WITH_BODY) & ~F.col("stmt").rlike(CREATE_LIKE)
               & ~F.col("stmt").rlike(CREATE_TEMPORARY))
    out = st.where(defines).select(
        "offset", "stmt_pos",
        F.coalesce(_db_part(name), F.col("event_db")).alias("db"),
        _last_part(name).alias("table_name"),
        F.substring(group, F.lit(2), F.length(group) - 2).alias("body"),
        "timestamp",
    )
    return out


def _items(body: Column) -> Column:
    """Items of a comma-separated list, splitting outside quotes, comments and parentheses."""
    return F.transform(F.regexp_extract_all(body, F.lit(LIST_ITEM), 0), lambda x: _strip_leading_gap(x))


def column_catalog(create_events: DataFrame) -> DataFrame:
    """One row per column of each CREATE TABLE statement, in declared order."""
    items = create_events.select(
        "offset", "stmt_pos", "db", "table_name",
        F.filter(_items(F.col("body")), lambda x: (F.length(x) > 0) & ~x.rlike(CONSTRAINT_ITEM)).alias("items"),
    )
    cols = items.select("offset", "stmt_pos", "db", "table_name",
                        F.posexplode("items").alias("pos", "item"))
    head_name = F.regexp_extract("item", COLUMN_HEAD, 1)
    rest = F.regexp_replace("item", rf"^{IDENT}", "")
    blanked = _outside_parentheses(rest)
    args = F.regexp_extract("item", TYPE_ARGS, 1)
    has_args = F.col("item").rlike(TYPE_ARGS)
    return cols.where(F.col("item").rlike(COLUMN_HEAD)).select(
        "offset", "stmt_pos", "db", "table_name",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        _unquote(head_name).alias("column_name"),
        F.lower(F.regexp_extract("item", COLUMN_HEAD, 2)).alias("base_type"),
        F.when(has_args, args).alias("type_args"),
        blanked.rlike(UNSIGNED).alias("is_unsigned"),
        blanked.rlike(NOT_NULL).alias("not_null"),
    )


def latest_create_events(create_events: DataFrame) -> DataFrame:
    """The CREATE TABLE statement with the highest (offset, stmt_pos) for each (db, table_name)."""
    latest = (create_events.groupBy("db", "table_name")
              .agg(F.max(F.struct("offset", "stmt_pos")).alias("m"))
              .select("db", "table_name", F.col("m.offset").alias("offset"), F.col("m.stmt_pos").alias("stmt_pos")))
    return create_events.join(latest, ["db", "table_name", "offset", "stmt_pos"], "left_semi")


CATALOG_COLUMNS = ["offset", "db", "table_name", "ordinal", "column_name", "base_type", "type_args",
                   "is_unsigned", "not_null"]


def latest_definitions(create_events: DataFrame) -> DataFrame:
    """Current column list per table: only the last CREATE TABLE counts, and replaces earlier ones whole."""
    return column_catalog(latest_create_events(create_events)).select(*CATALOG_COLUMNS)


def build_schema_catalog(history: DataFrame) -> DataFrame:
    """Schema history → current column list of every table (name, declared type, not-null flag)."""
    return latest_definitions(create_table_events(extract_ddl(history)))


def catalog_as_of(history: DataFrame, cut_offset: Column) -> DataFrame:
    """The catalog built from statements with offset below ``cut_offset`` (a scalar column)."""
    events = extract_ddl(history).where(F.col("offset") < cut_offset)
    return latest_definitions(create_table_events(events))


# ---------------------------------------------------------------------------
# Constraints
# ---------------------------------------------------------------------------
_CONSTRAINT_NAME = rf"(?i)^CONSTRAINT\s++(?!(?:PRIMARY|UNIQUE|FOREIGN|CHECK)\b)({IDENT})"
_CONSTRAINT_PREFIX = rf"(?i)^CONSTRAINT(?:\s++(?!(?:PRIMARY|UNIQUE|FOREIGN|CHECK)\b){IDENT})?\s*+"
_UNIQUE_NAME = rf"(?i)^UNIQUE(?:\s++(?:KEY|INDEX))?\s++(?!(?:KEY|INDEX|USING)\b)({IDENT})\s*+\("
_FOREIGN_NAME = rf"(?i)^FOREIGN\s++KEY\s++({IDENT})\s*+\("
_REFERENCES = rf"(?i)\bREFERENCES\s++({IDENT}(?:\s*+\.\s*+{IDENT})?)\s*+({PAREN})"
_FIRST_GROUP = rf"^[^(]*+({PAREN})"


def _column_list(group: Column) -> Column:
    inner = F.substring(group, F.lit(2), F.length(group) - 2)
    return F.transform(
        F.regexp_extract_all(inner, F.lit(LIST_ITEM), 0),
        lambda x: _unquote(F.regexp_extract(_strip_leading_gap(x), rf"^({IDENT})", 1)),
    )


def constraint_catalog(create_events: DataFrame) -> DataFrame:
    """Constraints of each table's latest CREATE TABLE, in text order."""
    return _constraints(create_events).drop("item")


def foreign_keys(create_events: DataFrame) -> DataFrame:
    """FOREIGN KEY constraints with the table and columns that they refer to."""
    parent = F.regexp_extract("item", _REFERENCES, 1)
    return _constraints(create_events).where(F.col("kind") == "foreign").select(
        "db", "table_name", "ordinal", "columns", F.coalesce(_db_part(parent), F.col("db")).alias("parent_db"),
        _last_part(parent).alias("parent_table"), _column_list(F.regexp_extract("item", _REFERENCES, 2)).alias("parent_columns"))


def _constraints(create_events: DataFrame) -> DataFrame:
    latest = latest_create_events(create_events)
    items = latest.select("db", "table_name",
                          F.posexplode(F.filter(_items(F.col("body")), lambda x: F.length(x) > 0)).alias("pos", "item"))
    rest = F.regexp_replace("item", _CONSTRAINT_PREFIX, "")
    cname = F.regexp_extract("item", _CONSTRAINT_NAME, 1)
    words = _outside_parentheses(F.regexp_replace("item", rf"^{IDENT}", ""))
    inline = F.filter(F.array(F.when(words.rlike(NOT_NULL), "not_null"), F.when(words.rlike(INLINE_PRIMARY), "primary"),
                              F.when(words.rlike(INLINE_UNIQUE), "unique")), lambda k: k.isNotNull())
    is_column = ~F.col("item").rlike(CONSTRAINT_ITEM)
    items = items.withColumn("inline", F.explode_outer(F.when(is_column, inline)))
    kind = (F.when(is_column, F.col("inline"))
            .when(rest.rlike(r"(?i)^PRIMARY\s+KEY\b"), "primary")
            .when(rest.rlike(r"(?i)^UNIQUE\b"), "unique")
            .when(rest.rlike(r"(?i)^FOREIGN\s+KEY\b"), "foreign")
            .when(rest.rlike(r"(?i)^CHECK\b"), "check"))
    given = F.when(cname != "", _unquote(cname))
    column = _unquote(F.regexp_extract("item", COLUMN_HEAD, 1))
    name = (F.when(is_column, F.when(kind == "not_null", column))
            .when(kind == "unique", F.coalesce(given, F.when(F.regexp_extract(rest, _UNIQUE_NAME, 1) != "",
                                                             _unquote(F.regexp_extract(rest, _UNIQUE_NAME, 1)))))
            .when(kind == "foreign", F.coalesce(given, F.when(F.regexp_extract(rest, _FOREIGN_NAME, 1) != "",
                                                              _unquote(F.regexp_extract(rest, _FOREIGN_NAME, 1)))))
            .otherwise(given))
    columns = (F.when(is_column, F.array(column))
               .when(kind.isin("primary", "unique", "foreign"), _column_list(F.regexp_extract(rest, _FIRST_GROUP, 1))))
    found = items.select("db", "table_name", "pos", "item", kind.alias("kind"), name.alias("name"),
                         columns.alias("columns")).where(F.col("kind").isNotNull())
    # Ordinal among the table's constraints: rank the item positions within the table.
    # The number of items per CREATE TABLE is small and bounded by the statement text.
    w = Window.partitionBy("db", "table_name").orderBy("pos", "kind")
    return found.select("db", "table_name", F.row_number().over(w).cast("int").alias("ordinal"),
                        "kind", "name", "columns", "item")


# ---------------------------------------------------------------------------
# ALTER / RENAME / DROP
# ---------------------------------------------------------------------------
_ADD_CONSTRAINT = r"(?i)^ADD\s++(?:CONSTRAINT\b|PRIMARY\s++KEY\b|UNIQUE\b|FOREIGN\s++KEY\b|CHECK\b|KEY\b|INDEX\b|FULLTEXT\b|SPATIAL\b)"
_ADD_LIST = rf"(?i)^ADD\s*+(?:COLUMN\s*+)?({PAREN})\s*$"
_PARTITIONS = r"(?i)^(?:ADD|DROP|TRUNCATE|REORGANIZE|REMOVE)\s++PARTITION(?:S|ING)?\b(?!\s*+(?:$|[A-Za-z]++\s*+\())"
_ADD_COLUMN = rf"(?i)^ADD\s++(?:COLUMN\s++)?({IDENT})\s++([A-Za-z][A-Za-z0-9_]*+(?:\s*+\((?:{SINGLE_QUOTED}|[^()'])*+\))?(?:\s++UNSIGNED\b)?)"
_DROP_CONSTRAINT = rf"(?i)^DROP\s++(?:PRIMARY\s++KEY\b|FOREIGN\s++KEY\s++({IDENT})|(?:INDEX|KEY|CONSTRAINT|CHECK)\s++({IDENT}))"
_DROP_COLUMN = rf"(?i)^DROP\s++(?:COLUMN\s++)?({IDENT})"
_MODIFY_COLUMN = rf"(?i)^MODIFY\s++(?:COLUMN\s++)?({IDENT})\s++([A-Za-z][A-Za-z0-9_]*+(?:\s*+\((?:{SINGLE_QUOTED}|[^()'])*+\))?(?:\s++UNSIGNED\b)?)"
_CHANGE_COLUMN = rf"(?i)^CHANGE\s++(?:COLUMN\s++)?({IDENT})\s++({IDENT})\s++([A-Za-z][A-Za-z0-9_]*+(?:\s*+\((?:{SINGLE_QUOTED}|[^()'])*+\))?(?:\s++UNSIGNED\b)?)"
_RENAME_COLUMN = rf"(?i)^RENAME\s++COLUMN\s++({IDENT})\s++TO\s++({IDENT})"
_RENAME_TO = rf"(?i)^RENAME\s++(?:TO\s++|AS\s++)?({QUALIFIED})\s*$"
_ADD_CONSTRAINT_NAME = rf"(?i)^ADD\s++(?:CONSTRAINT\s++(?!(?:PRIMARY|UNIQUE|FOREIGN|CHECK)\b)({IDENT})|(?:UNIQUE(?:\s++(?:KEY|INDEX))?|KEY|INDEX|FOREIGN\s++KEY)\s++(?!(?:KEY|INDEX)\b)({IDENT})\s*+\()"
_RENAME_PAIR = rf"^({QUALIFIED})\s++(?i:TO)\s++({QUALIFIED})\s*$"
_PLACE_AFTER = rf"(?i)\bAFTER\s++({IDENT})\s*$"
_PLACE_FIRST = r"(?i)\bFIRST\s*$"
_DEFAULT = rf"(?i)^(?:{SINGLE_QUOTED}|[^'])*?\bDEFAULT\s++((?:{SINGLE_QUOTED})++|[^\s',]++)"


TYPE_PARTS = r"^(\w+)\s*(?:\((.*)\))?"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _type_text(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"\s+", " "))


def _default_text(definition: Column) -> Column:
    """The constant that a column definition names as its default; null for NULL, none or an expression."""
    given = F.regexp_extract(definition, _DEFAULT, 1)
    text = F.transform(F.array(given), lambda g: F.when(g.startswith("'"), F.regexp_replace(g.substr(F.lit(2), F.length(g) - 2), "''", "'"))
                       .when(g.rlike(r"^[-+]?[0-9]"), g).when(F.lower(g) == "true", "1").when(F.lower(g) == "false", "0"))
    return text[0]


def _added_columns(action: Column) -> Column:
    """``ADD (x int, y int)`` as one action for each column; any other action as it is."""
    group = F.regexp_extract(F.trim(action), _ADD_LIST, 1)
    inner = _items(F.substring(group, F.lit(2), F.length(group) - 2))
    return F.when(group != "", F.transform(inner, lambda x: F.concat(F.lit("ADD "), x))).otherwise(F.array(action))


def _alter_actions(events: DataFrame) -> DataFrame:
    """ALTER / RENAME actions, with the AFTER / FIRST placement of added columns."""
    st = ddl_statements(events)
    alters = st.where(F.col("stmt").rlike(ALTER_TABLE)).select(
        "offset", "stmt_pos",
        _last_part(F.regexp_extract("stmt", ALTER_TABLE, 1)).alias("table_name"),
        F.coalesce(_db_part(F.regexp_extract("stmt", ALTER_TABLE, 1)), F.col("event_db")).alias("db"),
        F.posexplode(F.flatten(F.transform(_items(F.regexp_extract("stmt", ALTER_TABLE, 2)), _added_columns))).alias("action_pos", "a"),
    )
    a = F.trim(F.col("a"))
    add_c = F.regexp_extract(a, _ADD_COLUMN, 1)
    action = (F.when(a.rlike(_PARTITIONS), "other").when(a.rlike(_ADD_CONSTRAINT), "add_constraint")
              .when(a.rlike(_ADD_COLUMN), "add_column")
              .when(a.rlike(_DROP_CONSTRAINT), "drop_constraint")
              .when(a.rlike(_DROP_COLUMN), "drop_column")
              .when(a.rlike(_MODIFY_COLUMN), "modify_column")
              .when(a.rlike(_CHANGE_COLUMN) | a.rlike(_RENAME_COLUMN), "change_column")
              .when(a.rlike(_RENAME_TO), "rename_table")
              .otherwise("other"))
    name = (F.when(action == "add_column", _unquote(add_c))
            .when(action == "add_constraint", _unquote(_nonempty(F.concat(F.regexp_extract(a, _ADD_CONSTRAINT_NAME, 1),
                                                                          F.regexp_extract(a, _ADD_CONSTRAINT_NAME, 2)))))
            .when(action == "drop_constraint", _unquote(_nonempty(F.concat(F.regexp_extract(a, _DROP_CONSTRAINT, 1),
                                                                           F.regexp_extract(a, _DROP_CONSTRAINT, 2)))))
            .when(action == "drop_column", _unquote(F.regexp_extract(a, _DROP_COLUMN, 1)))
            .when(action == "modify_column", _unquote(F.regexp_extract(a, _MODIFY_COLUMN, 1)))
            .when(action == "change_column", _unquote(F.coalesce(_nonempty(F.regexp_extract(a, _CHANGE_COLUMN, 1)),
                                                                 F.regexp_extract(a, _RENAME_COLUMN, 1))))
            .when(action == "rename_table", F.col("table_name")))
    new_name = (F.when(action == "change_column", _unquote(F.coalesce(_nonempty(F.regexp_extract(a, _CHANGE_COLUMN, 2)),
                                                                      F.regexp_extract(a, _RENAME_COLUMN, 2))))
                .when(action == "rename_table", _last_part(F.regexp_extract(a, _RENAME_TO, 1))))
    new_type = (F.when(action == "add_column", _type_text(F.regexp_extract(a, _ADD_COLUMN, 2)))
                .when(action == "modify_column", _type_text(F.regexp_extract(a, _MODIFY_COLUMN, 2)))
                .when(action == "change_column", _nonempty(_type_text(F.regexp_extract(a, _CHANGE_COLUMN, 3)))))
    blanked = _blank_quoted(a)
    after_col = F.when(blanked.rlike(_PLACE_AFTER), _unquote(F.regexp_extract(blanked, _PLACE_AFTER, 1)))
    alter_rows = alters.select("offset", "stmt_pos", "db", F.col("action_pos").cast("int").alias("action_pos"),
                               "table_name", action.alias("action"), name.alias("name"),
                               new_name.alias("new_name"), new_type.alias("new_type"),
                               after_col.alias("place_after"), blanked.rlike(_PLACE_FIRST).alias("place_first"),
                               _default_text(a).alias("default_text"))
    renames = st.where(F.col("stmt").rlike(RENAME_TABLE)).select(
        "offset", "stmt_pos", "event_db",
        F.posexplode(_items(F.regexp_extract("stmt", RENAME_TABLE, 1))).alias("action_pos", "pair"),
    )
    pair = F.trim(F.col("pair"))
    rename_rows = renames.where(pair.rlike(_RENAME_PAIR)).select(
        "offset", "stmt_pos", F.coalesce(_db_part(F.regexp_extract(pair, _RENAME_PAIR, 1)), F.col("event_db")).alias("db"), F.col("action_pos").cast("int").alias("action_pos"),
        _last_part(F.regexp_extract(pair, _RENAME_PAIR, 1)).alias("table_name"),
        F.lit("rename_table").alias("action"),
        _last_part(F.regexp_extract(pair, _RENAME_PAIR, 1)).alias("name"),
        _last_part(F.regexp_extract(pair, _RENAME_PAIR, 2)).alias("new_name"),
        F.lit(None).cast("string").alias("new_type"),
    )
    return alter_rows.unionByName(rename_rows, allowMissingColumns=True)


def current_columns(events: DataFrame, db: str, table: str) -> DataFrame:
    """One table's columns: those of its last CREATE TABLE, then those that ALTER TABLE added later and did not drop.

    Much cheaper than ``evolve_catalog``, which also follows columns through RENAME and LIKE.
    """
    of_table = (F.col("db") == db) & (F.col("table_name") == table)
    events = events.where(F.col("ddl").contains(table))
    created = latest_definitions(create_table_events(events).where(of_table))
    last = _alter_actions(events).where(of_table & F.col("action").isin("add_column", "drop_column")) \
        .groupBy(F.col("name").alias("column_name")).agg(F.max(F.struct("offset", "stmt_pos", "action_pos", "action", "new_type")).alias("a"))
    args = F.regexp_extract("a.new_type", TYPE_PARTS, 2)
    added = last.where(F.col("a.action") == "add_column").select(
        F.col("a.offset").alias("offset"), F.lit(db).alias("db"), F.lit(table).alias("table_name"),
        F.lit(None).cast("int").alias("ordinal"), "column_name", F.regexp_extract("a.new_type", TYPE_PARTS, 1).alias("base_type"),
        F.when(args != "", args).alias("type_args"), F.col("a.new_type").endswith("unsigned").alias("is_unsigned"),
        F.lit(False).alias("not_null"))
    known = created.groupBy().agg(F.max("offset").alias("_at"), F.max("ordinal").alias("_last"), F.collect_set("column_name").alias("_names"))
    # One table's column list is short, so numbering what was added to it in one window is bounded.
    place = F.col("_last") + F.row_number().over(Window.partitionBy("table_name").orderBy("offset", "column_name"))
    later = added.join(F.broadcast(known), (F.col("offset") >= F.col("_at")) & ~F.array_contains("_names", F.col("column_name")))
    return created.unionByName(later.withColumn("ordinal", place.cast("int")).select(created.columns))


def alter_table_events(events: DataFrame) -> DataFrame:
    """Every action of ALTER TABLE and RENAME TABLE statements, reported without applying it."""
    return _alter_actions(events).select("offset", "stmt_pos", "action_pos", "table_name", "action", "name",
                                         "new_name", "new_type")


def table_ddl_history(events: DataFrame) -> DataFrame:
    """For each table, the DDL statements that touched it, numbered in log order."""
    st = ddl_statements(events)
    creates = st.where(F.col("stmt").rlike(CREATE_WITH_BODY)).select(
        "offset", "stmt_pos", "timestamp", _last_part(F.regexp_extract("stmt", CREATE_WITH_BODY, 1)).alias("table_name"),
        F.lit("create").alias("kind"))
    likes = st.where(~F.col("stmt").rlike(CREATE_WITH_BODY) & F.col("stmt").rlike(CREATE_LIKE)).select(
        "offset", "stmt_pos", "timestamp", _last_part(F.regexp_extract("stmt", CREATE_LIKE, 1)).alias("table_name"),
        F.lit("create_like").alias("kind"))
    alters = st.where(F.col("stmt").rlike(ALTER_TABLE)).select(
        "offset", "stmt_pos", "timestamp", _last_part(F.regexp_extract("stmt", ALTER_TABLE, 1)).alias("table_name"),
        F.lit("alter").alias("kind"))
    drops = st.where(F.col("stmt").rlike(DROP_TABLE)).select(
        "offset", "stmt_pos", "timestamp",
        F.explode(F.transform(_items(F.regexp_extract("stmt", DROP_TABLE, 1)),
                              lambda x: _last_part(F.regexp_extract(F.trim(x), rf"^({QUALIFIED})", 1)))).alias("table_name"),
        F.lit("drop").alias("kind"))
    renames = st.where(F.col("stmt").rlike(RENAME_TABLE)).select(
        "offset", "stmt_pos", "timestamp",
        F.explode(F.flatten(F.transform(
            _items(F.regexp_extract("stmt", RENAME_TABLE, 1)),
            lambda x: F.array(_last_part(F.regexp_extract(F.trim(x), _RENAME_PAIR, 1)),
                              _last_part(F.regexp_extract(F.trim(x), _RENAME_PAIR, 2)))))).alias("table_name"),
        F.lit("rename").alias("kind"))
    touched = (creates.unionByName(likes).unionByName(alters).unionByName(drops).unionByName(renames)
               .where(F.col("table_name") != "")
               .dropDuplicates(["table_name", "offset", "stmt_pos"]))
    # DDL per table is a short list (one entry per migration), so a per-table window is bounded.
    w = Window.partitionBy("table_name").orderBy("offset", "stmt_pos")
    return touched.select("table_name", "offset", "stmt_pos", "kind",
                          F.row_number().over(w).cast("int").alias("version"),
                          F.col("timestamp").alias("ts"))


def strip_ddl_backticks(history: DataFrame) -> DataFrame:
    """(offset, ddl_plain): each non-null DDL with every backtick removed."""
    ev = extract_ddl(history)
    return ev.where(F.col("ddl").isNotNull()).select("offset", strip_backticks("ddl").alias("ddl_plain"))


# ---------------------------------------------------------------------------
# Folding the DDL log into current column lists
# ---------------------------------------------------------------------------
PLACE = "decimal(38,0)"


def _pack(offset: Column, stmt_pos: Column, action_pos: Column, ordinal: Column) -> Column:
    """One sortable number for a position in the DDL log: six digits each for statement, action and column."""
    million = F.lit(1_000_000)
    return ((offset.cast(PLACE) * million + stmt_pos).cast(PLACE) * million + action_pos).cast(PLACE) * million + ordinal


def _seq(major: Column, minor: Column | None = None) -> Column:
    return F.struct(major.cast(PLACE).alias("major"), (minor if minor is not None else F.lit(0)).cast(PLACE).alias("minor"))


def _in_db(db: Column, table: Column) -> Column:
    """One name for a table of a database, so that equal names in two databases stay apart."""
    return F.concat(F.coalesce(db, F.lit("")), F.lit("\0"), table)


def declared_type_text_expr() -> Column:
    return F.when(F.col("type_args").isNotNull(), F.concat(F.col("base_type"), F.lit("("), F.col("type_args"), F.lit(")"))) \
        .otherwise(F.col("base_type"))


def column_events(events: DataFrame) -> DataFrame:
    """Column-level DDL events: (table_name, seq, op, column_name, column_type, src_table, place_after, place_first, default_text).

    ``op`` is ``reset`` (CREATE, LIKE or RENAME target starts over), ``gone`` (DROP, or the old
    name of a RENAME), ``copy`` (take ``src_table``'s columns as of ``seq``), ``add``, ``drop``,
    ``modify`` or ``rename`` (a CHANGE COLUMN's new name, which keeps the old column's slot).
    """
    st = ddl_statements(events)
    creates = create_table_events(events).withColumn("table_name", _in_db(F.col("db"), F.col("table_name")))
    cols = column_catalog(creates)
    zero = F.lit(0)
    at_stmt = _pack(F.col("offset"), F.col("stmt_pos"), zero, zero)
    at_action = _pack(F.col("offset"), F.col("stmt_pos"), F.col("action_pos"), zero)

    def full_name(qualified: Column) -> Column:
        return _in_db(F.coalesce(_db_part(qualified), F.col("event_db")), _last_part(qualified))

    likes = st.where(F.col("stmt").rlike(CREATE_LIKE) & ~F.col("stmt").rlike(CREATE_TEMPORARY)).select(
        "offset", "stmt_pos", full_name(F.regexp_extract("stmt", CREATE_LIKE, 1)).alias("table_name"),
        full_name(F.regexp_extract("stmt", CREATE_LIKE, 2)).alias("src_table"))
    is_rename = F.col("action") == "rename_table"
    alters = _alter_actions(events).withColumns({
        "table_name": _in_db(F.col("db"), F.col("table_name")),
        "name": F.when(is_rename, _in_db(F.col("db"), F.col("name"))).otherwise(F.col("name")),
        "new_name": F.when(is_rename, _in_db(F.col("db"), F.col("new_name"))).otherwise(F.col("new_name"))})
    renames = alters.where(F.col("action") == "rename_table")
    drops = st.where(F.col("stmt").rlike(DROP_TABLE)).select(
        "offset", "stmt_pos",
        F.explode(F.transform(_items(F.regexp_extract("stmt", DROP_TABLE, 1)),
                              lambda x: full_name(F.regexp_extract(F.trim(x), rf"^({QUALIFIED})", 1)))).alias("table_name"))

    def col_action(action: str, op: str, name: str = "name", typ: str | None = "new_type", src: str | None = None,
                   sub: int = 0) -> DataFrame:
        a = alters.where(F.col("action") == action)
        placed = op == "add"
        return a.select("table_name", _seq(at_action + sub).alias("seq"), F.lit(op).alias("op"),
                        F.col(name).alias("column_name"),
                        (F.col(typ) if typ else F.lit(None).cast("string")).alias("column_type"),
                        (F.col(src) if src else F.lit(None).cast("string")).alias("src_table"),
                        (F.col("place_after") if placed else F.lit(None).cast("string")).alias("place_after"),
                        (F.col("place_first") if placed else F.lit(False)).alias("place_first"),
                        (F.col("default_text") if placed else F.lit(None).cast("string")).alias("default_text"))

    parts = [
        creates.select("table_name", _seq(at_stmt).alias("seq"), F.lit("reset").alias("op")),
        cols.select("table_name", _seq(_pack(F.col("offset"), F.col("stmt_pos"), zero, F.col("ordinal"))).alias("seq"),
                    F.lit("add").alias("op"), "column_name", declared_type_text_expr().alias("column_type")),
        likes.select("table_name", _seq(at_stmt).alias("seq"), F.lit("reset").alias("op")),
        likes.select("table_name", _seq(at_stmt + 1).alias("seq"), F.lit("copy").alias("op"), "src_table"),
        renames.select(F.col("new_name").alias("table_name"), _seq(at_action).alias("seq"), F.lit("reset").alias("op")),
        renames.select(F.col("new_name").alias("table_name"), _seq(at_action + 1).alias("seq"), F.lit("copy").alias("op"),
                       F.col("name").alias("src_table")),
        renames.select("table_name", _seq(at_action + 2).alias("seq"), F.lit("gone").alias("op")),
        drops.select("table_name", _seq(at_stmt).alias("seq"), F.lit("gone").alias("op")),
        col_action("add_column", "add"),
        col_action("drop_column", "drop", typ=None),
        col_action("modify_column", "modify"),
        col_action("change_column", "drop", typ=None),
        col_action("change_column", "rename", name="new_name", src="name", sub=1),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder."""
    from ..session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _after_last_reset(ev: DataFrame) -> DataFrame:
    """Events at or after each table's last reset or removal."""
    resets = ev.where(F.col("op").isin("reset", "gone")).groupBy("table_name").agg(F.max("seq").alias("_r"))
    return ev.join(resets, "table_name", "left").where(F.col("_r").isNull() | (F.col("seq") >= F.col("_r"))).drop("_r")


def _column_slots(col_ev: DataFrame) -> DataFrame:
    """(table_name, column_name, slot): where each column sits, from the add that created it.

    A plain add sits at its own log position; ``FIRST`` sits before every plain column (a later
    FIRST before an earlier one); ``AFTER y`` sits right after y (a later AFTER y before an
    earlier one), as MySQL places them.
    """
    lowest = F.lit("-" + "9" * 38).cast(PLACE)
    adds = col_ev.where(F.col("op") == "add").groupBy("table_name", "column_name").agg(
        F.min(F.struct("seq", "place_after", "place_first")).alias("a"))
    base = F.when(F.coalesce(F.col("a.place_first"), F.lit(False)),
                  F.struct(lowest.alias("major"), (-F.col("a.seq.major")).cast(PLACE).alias("minor"),
                           F.lit(0).cast(PLACE).alias("sub"))) \
        .otherwise(F.struct(F.col("a.seq.major").alias("major"), F.col("a.seq.minor").alias("minor"),
                            lowest.alias("sub")))
    slots = adds.select("table_name", "column_name", base.alias("base"), F.col("a.place_after").alias("after"),
                        F.col("a.seq.major").alias("at"))
    ref = slots.select("table_name", F.col("column_name").alias("after"), F.col("base").alias("ref"))
    placed = slots.join(ref, ["table_name", "after"], "left")
    after_slot = F.struct(F.col("ref.major").alias("major"), F.col("ref.minor").alias("minor"),
                          (-F.col("at")).cast(PLACE).alias("sub"))
    return placed.select("table_name", "column_name",
                         F.when(F.col("ref").isNotNull(), after_slot).otherwise(F.col("base")).alias("slot"))


def evolve_catalog(events: DataFrame) -> DataFrame:
    """Each table's current columns after folding CREATE, LIKE, ALTER, RENAME and DROP in log order.

    LIKE and RENAME copy the source table's column events as of the copy, placed at the copy's
    position (their own order kept).  Output: (db, table_name, ordinal, column_name, column_type)
    for tables that exist at the end of the log.
    """
    # Each round refers to the event table three times; checkpointing it (a small table) keeps
    # the plan from growing with every round.
    ev = _cut(column_events(events))
    # Each pass resolves at least the earliest copy in the log, so the passes end.
    while not ev.where(F.col("op") == "copy").isEmpty():
        pending = ev.where(F.col("op") == "copy")
        # A copy is ready once its source has no unresolved copy earlier in the log.
        waiting = pending.select(F.col("table_name").alias("of"), F.col("seq").alias("before"))
        copies = pending.select(F.col("table_name").alias("dst"), F.col("seq").alias("at"), F.col("src_table").alias("src")) \
            .join(waiting, (F.col("src") == F.col("of")) & (F.col("before") < F.col("at")), "left_anti")
        src_ev = ev.where(F.col("op") != "copy").withColumnRenamed("table_name", "src").drop("src_table") \
            .withColumn("src_table", F.lit(None).cast("string"))
        cand = src_ev.join(copies, "src").where(F.col("seq") < F.col("at"))
        last = cand.where(F.col("op").isin("reset", "gone")).groupBy("dst", "at").agg(F.max("seq").alias("_r"))
        kept = cand.join(last, ["dst", "at"], "left").where(F.col("_r").isNull() | (F.col("seq") > F.col("_r"))) \
            .where(F.col("op").isin("add", "drop", "modify", "rename"))
        # Copied events keep their original order after the copy point; one table's DDL events
        # are few, so numbering them in a window is bounded.
        order = F.row_number().over(Window.partitionBy("dst", "at").orderBy("seq")).cast("long")
        copied = kept.select(F.col("dst").alias("table_name"), _seq(F.col("at.major"), order).alias("seq"),
                             "op", "column_name", "column_type", "src_table", "place_after", "place_first", "default_text")
        resolved = copies.select(F.col("dst").alias("table_name"), F.col("at").alias("seq"))
        still_pending = pending.join(resolved, ["table_name", "seq"], "left_anti")
        ev = _cut(ev.where(F.col("op") != "copy").unionByName(copied).unionByName(still_pending)
                  .dropDuplicates(["table_name", "seq", "op", "column_name"]))
    col_ev = _after_last_reset(ev.where(F.col("op") != "copy"))
    gone = col_ev.where(F.col("op") == "gone").select("table_name").distinct()
    col_ev = col_ev.where(F.col("op").isin("add", "drop", "modify", "rename")).join(gone, "table_name", "left_anti")
    last = col_ev.groupBy("table_name", "column_name").agg(F.max(F.struct("seq", "op")).alias("last"))
    first_add = _column_slots(col_ev)
    # A renamed column keeps the slot of the column it came from.
    renamed = col_ev.where(F.col("op") == "rename").select("table_name", "column_name", F.col("src_table").alias("old"))
    old_slot = first_add.select("table_name", F.col("column_name").alias("old"), F.col("slot").alias("old_slot"))
    slots = renamed.join(old_slot, ["table_name", "old"], "left").groupBy("table_name", "column_name") \
        .agg(F.min("old_slot").alias("rename_slot"))
    typed = col_ev.where(F.col("column_type").isNotNull()).groupBy("table_name", "column_name").agg(
        F.max(F.struct("seq", "column_type")).alias("t"))
    exists = last.where(F.col("last.op").isin("add", "modify", "rename")) \
        .join(first_add, ["table_name", "column_name"], "left").join(slots, ["table_name", "column_name"], "left") \
        .join(typed, ["table_name", "column_name"], "left")
    # One table's column list is short, so ranking its columns in one window is bounded.
    w = Window.partitionBy("table_name").orderBy(F.coalesce("rename_slot", "slot"), "column_name")
    listed = exists.select("table_name", F.row_number().over(w).cast("int").alias("ordinal"), "column_name",
                           F.col("t.column_type").alias("column_type"))
    db = F.substring_index("table_name", "\0", 1)
    return listed.select(F.when(db != "", db).alias("db"), F.substring_index("table_name", "\0", -1).alias("table_name"),
                         "ordinal", "column_name", "column_type")
