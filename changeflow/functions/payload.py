"""Byte and text helpers for log records and DDL text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_payload(col: str | Column) -> Column:
    """Record bytes as UTF-8 text; null stays null.  Nothing is trimmed or normalised."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def strip_backticks(col: str | Column) -> Column:
    """Remove every MySQL identifier quote (backtick) and change nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "`", "")


def trim_blanks(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (Spark's trim only drops spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
