"""Rows whose declared foreign key points to a row that does not exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(text: Column, is_number: Column) -> Column:
    """Numbers that are equal in value get the same text: ``5.00`` and ``5``.  Text stays exactly as it is."""
    return F.when(is_number & text.contains("."), F.regexp_replace(text, r"\.?0*$", "")).otherwise(text)


def orphaned_rows(children: DataFrame, parents: DataFrame, reference: list[str]) -> DataFrame:
    """The rows of ``children`` whose ``key`` no row of ``parents`` has.

    Both hold the columns ``reference``, which name the foreign key, and ``key``, an array of comparable values.  Keys with a
    null refer to nothing and are no orphans.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where(~F.exists("key", lambda v: v.isNull()))

    return whole(children).join(whole(parents).select(*reference, "key").distinct(), [*reference, "key"], "left_anti")
