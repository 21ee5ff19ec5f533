"""Column catalogs from hand-written spec files.

A spec file body is a JSON object mapping a table name to
``"name, type, nullability | name, type, nullability | …"``; spaces and case are loose
and empty or trailing separators are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import trim_blanks

# Split at commas that are not inside parentheses, e.g. "decimal(20,3)" stays whole.
_FIELD_SPLIT = r",(?![^(]*\))"


def catalog_from_spec(specs: DataFrame) -> DataFrame:
    """(path, table_name, ordinal, column_name, data_type, not_null) from spec files."""
    # from_json reads an object and ignores what follows it; a body with anything else around its object gives nothing.
    whole = F.regexp_replace("body", r'"(?:[^"\\]|\\.)*+"', "").rlike(r"^\s*\{[^{}]*\}\s*$")
    parsed = specs.where(whole).select("path", F.from_json("body", "map<string,string>").alias("m"))
    tables = parsed.select("path", F.explode("m").alias("table_name", "spec"))
    parts = tables.select(
        "path", "table_name",
        F.posexplode(F.filter(F.split("spec", r"\|"), lambda p: trim_blanks(p) != "")).alias("pos", "part"))
    fields = parts.select("path", "table_name", "pos", F.split("part", _FIELD_SPLIT).alias("f"))
    third = F.lower(trim_blanks(F.get(F.col("f"), 2)))
    return fields.select(
        "path", "table_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
        trim_blanks(F.get(F.col("f"), 0)).alias("column_name"),
        F.lower(trim_blanks(F.get(F.col("f"), 1))).alias("data_type"),
        F.coalesce(third == "not null", F.lit(False)).alias("not_null"),
    )
