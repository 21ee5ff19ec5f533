"""Typing of row images: declared, observed and caller-given schemas.

Three schemas meet for each table (precedence: caller, then declared, then observed):

* declared: the table's latest ``CREATE TABLE`` in the schema history;
* observed: the members and JSON types of the row images in the batch;
* target: the columns of the table the changes are merged into.

Observed types come from distributed aggregations (``schema_of_variant_agg`` or a
per-member explode), so only one small schema string per table reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.decode import (ColumnRule, decode_value, observed_to_spark_type, rule_for_declared,
                                rule_for_spark_type, split_object_schema)
from ..functions.envelope import INTEGER_TYPES, member
from ..functions.temporal import parse_date_text, parse_datetime_text, parse_instant_text

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def image_members(ch: DataFrame, image: str = "after") -> DataFrame:
    """One row per member of each row image: (topic, partition, offset, source_ms, column_name, vtype)."""
    imgs = ch.where(F.col(image).isNotNull()).select("topic", "partition", "offset", "source_ms", image)
    exploded = imgs.lateralJoin(imgs.sparkSession.tvf.variant_explode(F.col(image).outer()))
    return exploded.select("topic", "partition", "offset", "source_ms", F.col("key").alias("column_name"),
                           F.schema_of_variant("value").alias("vtype"))


def value_class(vtype_col: str = "vtype"):
    """'number', 'text', 'null' or 'other' for a VARIANT type name."""
    t = F.col(vtype_col)
    return (F.when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), "number")
            .when(t == "STRING", "text").when(t == "VOID", "null").otherwise("other"))


def observed_classes(members: DataFrame) -> DataFrame:
    """Per (topic, column_name): whether non-null values were all numbers, all text, or mixed."""
    cls = members.select("topic", "column_name", value_class().alias("cls"))
    agg = cls.groupBy("topic", "column_name").agg(
        F.max((F.col("cls") == "number").cast("int")).alias("has_number"),
        F.max((F.col("cls") == "text").cast("int")).alias("has_text"),
        F.max((F.col("cls") == "other").cast("int")).alias("has_other"))
    observed = (F.when((F.col("has_number") + F.col("has_text") + F.col("has_other")) > 1, "mixed")
                .when(F.col("has_number") == 1, "numbers").when(F.col("has_text") == 1, "text")
                .when(F.col("has_other") == 1, "other").otherwise("null"))
    return agg.select("topic", "column_name", observed.alias("observed"))


def declared_type_text(base: str = "base_type", args: str = "type_args"):
    return F.when(F.col(args).isNotNull(), F.concat(F.col(base), F.lit("("), F.col(args), F.lit(")"))) \
        .otherwise(F.col(base))


def reconcile_types(catalog: DataFrame, observed: DataFrame) -> DataFrame:
    """Decide, per (table_name, column_name), how to decode a column from declared and observed types.

    ``catalog`` is a column catalog of one database; ``observed`` has (table_name, column_name, observed).
    """
    decl = catalog.select("table_name", "column_name", "base_type", "type_args",
                          declared_type_text().alias("declared_type"), F.lit(True).alias("_declared"))
    obs = observed.select("table_name", "column_name", "observed", F.lit(True).alias("_observed"))
    both = decl.join(obs, ["table_name", "column_name"], "full_outer")
    precision = F.coalesce(F.regexp_extract(F.col("type_args"), r"^\s*(\d+)\s*$", 1).try_cast("int"), F.lit(0))
    base = F.col("base_type")
    temporal = base.isin("date", "datetime", "timestamp")
    action = (F.when(F.col("_declared").isNull(), "undeclared")
              .when(F.col("_observed").isNull(), "absent")
              .when((base == "datetime") & (F.col("observed") == "numbers") & (precision <= 3), "millis")
              .when((base == "datetime") & (F.col("observed") == "numbers") & precision.between(4, 6), "micros")
              .when((base == "date") & (F.col("observed") == "numbers"), "days")
              .when(temporal & F.col("observed").isin("text", "mixed"), "parse")
              .otherwise("keep"))
    return both.select("table_name", "column_name", "declared_type", "observed", action.alias("action"))


def declared_rules(catalog_rows: list) -> list[ColumnRule]:
    """Column rules, in declared order, from collected catalog rows of one table."""
    rules = []
    for r in sorted(catalog_rows, key=lambda r: r["ordinal"]):
        dtype, rule = rule_for_declared(r["base_type"], r["type_args"], bool(r["is_unsigned"]))
        rules.append(ColumnRule(r["column_name"], dtype, rule))
    return rules


def observed_schema(images: DataFrame, image: str = "after") -> list[tuple[str, str]]:
    """[(member, merged VARIANT type)] across all images of a batch (one distributed aggregation)."""
    return observed_schema_and_count(images, image)[0]


def observed_schema_and_count(images: DataFrame, image: str = "after") -> tuple[list[tuple[str, str]], int]:
    """The merged member types of the non-null images, and the number of rows, in one aggregation."""
    fields, n, _ = observed_schema_count_bytes(images, image)
    return fields, n


def observed_schema_count_bytes(images: DataFrame, image: str = "after") -> tuple[list[tuple[str, str]], int, int]:
    """Merged member types, row count and total JSON size of the images, in one aggregation."""
    row = images.agg(F.schema_of_variant_agg(image).alias("s"), F.count(F.lit(1)).alias("n"),
                     F.sum(F.octet_length(F.to_json(image))).alias("b")).first()
    fields = split_object_schema(row["s"]) if row and row["s"] else []
    return fields, int(row["n"]) if row else 0, int(row["b"] or 0) if row else 0


def inferred_rules(images: DataFrame, image: str = "after") -> list[ColumnRule]:
    """Column rules inferred from the batch: members sorted by name, JSON-inference style types."""
    fields = sorted(observed_schema(images, image), key=lambda f: f[0])
    rules = []
    for name, vtype in fields:
        dtype = observed_to_spark_type(vtype)
        rules.append(ColumnRule(name, dtype, "value"))
    return rules


def table_rules(declared: list[ColumnRule], observed: list[tuple[str, str]],
                target: list[tuple[str, str]] | None = None) -> list[ColumnRule]:
    """Decode rules for a table's output columns.

    With a target, its columns come first with the target's types (declared rules choose the
    temporal decoding) and members the target lacks are appended with observed types.
    Without one, declared columns come first, then undeclared members.
    """
    by_name = {r.name: r for r in declared}
    out: list[ColumnRule] = []
    if target is not None:
        for name, dtype in target:
            d = by_name.get(name)
            rule = d.rule if d is not None and d.rule != "value" else rule_for_spark_type(dtype)
            out.append(ColumnRule(name, dtype, rule))
    else:
        out.extend(declared)
    known = {r.name for r in out}
    for name, vtype in observed:
        if name not in known:
            d = by_name.get(name)
            out.append(d if d is not None else ColumnRule(name, observed_to_spark_type(vtype), "value"))
            known.add(name)
    return out


def decode_image(df: DataFrame, rules: list[ColumnRule], image: str = "after", keep: list[str] | None = None) -> DataFrame:
    """Typed columns from a VARIANT row image, one per rule, in rule order."""
    cols = [decode_value(member(image, r.name), r.data_type, r.rule).alias(r.name) for r in rules]
    return df.select(*(keep or []), *cols)


def temporal_forms(members_with_values: DataFrame) -> DataFrame:
    """Per (table_name, column_name, form): n values and n_undecoded texts.

    Input: (table_name, column_name, base_type, v) with one row per image and declared temporal column.
    """
    t = F.schema_of_variant("v")
    form = F.when(F.col("v").isNull() | (t == "VOID"), "null").when(t == "STRING", "text") \
        .when(t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number").otherwise("other")
    text = F.try_variant_get("v", "$", "string")
    decoded = (F.when(F.col("base_type") == "date", parse_date_text(text).isNotNull())
               .when(F.col("base_type") == "datetime", parse_datetime_text(text).isNotNull())
               .otherwise(parse_instant_text(text).isNotNull()))
    rows = members_with_values.select("table_name", "column_name", form.alias("form"),
                                      F.when(form == "text", ~decoded).otherwise(False).alias("bad"))
    return rows.groupBy("table_name", "column_name", "form").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("bad"), 1)).alias("n_undecoded"))
