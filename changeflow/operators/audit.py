"""Audit of a target table against the rows that its change log starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import ColumnRule, decode_value
from ..functions.envelope import member


def rows_before_log(keyed: DataFrame) -> DataFrame:
    """What the source held before each id's first change: id, ``exists`` and the row image.

    The first change tells by its ``before`` image, as a snapshot read (``r``) by what it read, or as an insert (``c``), before
    which there was no row.  Ids whose first change tells nothing are left out.
    """
    first = keyed.groupBy("id").agg(*[F.min_by(c, "offset").alias(c) for c in ("op", "before", "after")])
    image = F.coalesce("before", F.when(F.col("op") == "r", F.col("after")))
    return first.select("id", image.alias("image"), image.isNotNull().alias("exists"), "op") \
        .where(F.col("exists") | (F.col("op") == "c")).drop("op")


def _differs(rule: ColumnRule) -> Column:
    """Whether a target column differs from the image; members that the image lacks and zero dates aren't compared."""
    sent = member("image", rule.name)
    expected, actual = decode_value(sent, rule.data_type, rule.rule), F.col(rule.name)
    if rule.data_type.startswith("timestamp"):
        expected, actual = [F.substring(c.cast("string"), 1, 19) for c in (expected, actual)]
    differs = sent.isNotNull() & ~expected.eqNullSafe(actual)
    if rule.data_type == "date" or rule.data_type.startswith("timestamp"):
        zero = F.coalesce(F.try_variant_get(sent, "$", "string").rlike(r"^\s*0000-00-00"), F.lit(False))
        return differs & ~zero
    return differs


def audit_target(target: DataFrame, expected: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Ids on which ``target`` disagrees with ``expected`` (id, exists, image): id, problem, n_target_rows, columns.

    ``rules`` name the columns to compare, in the order in which ``columns`` lists those that differ in any target row.
    """
    rows = expected.join(target.withColumn("_found", F.lit(True)), "id", "left")
    per_id = rows.groupBy("id").agg(
        F.first("exists").alias("exists"), F.count("_found").alias("n_target_rows"),
        *[F.max(F.col("_found") & _differs(r)).alias(f"_{i}") for i, r in enumerate(rules)])
    columns = F.array_compact(F.array(*[F.when(F.col(f"_{i}"), F.lit(r.name)) for i, r in enumerate(rules)]))
    problem = (F.when(F.col("exists") & (F.col("n_target_rows") == 0), "missing")
               .when(~F.col("exists") & (F.col("n_target_rows") > 0), "unexpected")
               .when(F.col("exists") & (F.size(columns) > 0), "different"))
    return per_id.select("id", problem.alias("problem"), "n_target_rows", F.when(problem == "different", columns).alias("columns")) \
        .where(F.col("problem").isNotNull())
