"""Versioned Parquet tables: write a new version, then switch readers to it.

Overwriting a Parquet folder that the same plan reads destroys the data, and a failed
overwrite leaves nothing.  A versioned table writes each new state to its own folder
(``v-000001-…``, ``v-000002-…``) and only then adds a commit marker ``_commits/000002`` naming
it.  Markers are only ever created, never replaced, and the highest one is current — so a
failed write leaves the previous version current and intact, readers never see a gap, and the
next write simply takes a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from . import fs

COMMITS = "_commits"


class VersionedTable:
    """A table stored as successive Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        markers = sorted(n for n in fs.list_names(self.spark, f"{self.root}/{COMMITS}") if n.isdigit())
        if not markers:
            return None
        text = fs.read_text(self.spark, f"{self.root}/{COMMITS}/{markers[-1]}")
        return text.strip() if text else None

    def current_path(self) -> str | None:
        v = self.current_version()
        return f"{self.root}/{v}" if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def _next_version(self) -> str:
        # A unique suffix keeps a folder left behind by a failed write from blocking the next one.
        v = self.current_version()
        n = int(v.split("-")[1]) + 1 if v else 1
        return f"v-{n:06d}-{uuid.uuid4().hex[:8]}"

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and make it current; returns the new folder."""
        version = self._next_version()
        path = f"{self.root}/{version}"
        df.write.mode("errorifexists").parquet(path)
        fs.create_marker(self.spark, f"{self.root}/{COMMITS}/{version.split('-')[1]}", version)
        return path


def create_table_like(spark: SparkSession, target_root: str, template: DataFrame) -> bool:
    """Create an empty table shaped like ``template`` unless the target exists; True if created."""
    table = VersionedTable(spark, target_root)
    if table.exists():
        return False
    table.commit(template.limit(0))
    return True


def load_with_hooks(spark: SparkSession, target_root: str, rows: DataFrame, pre_sql: str | None = None,
                    post_sql: str | None = None, view_name: str = "target") -> DataFrame:
    """Load ``rows`` into a versioned table with caller SQL run before and after the load.

    The hooks are SQL queries over a temporary view named ``view_name`` that return the
    table's new content (e.g. ``SELECT * FROM target WHERE status <> 'CANCELLED'``).  All
    three steps build one plan; the new version is committed only if it is written in
    full, so a failing step leaves the target unchanged.
    """
    table = VersionedTable(spark, target_root)
    current = table.read()
    if current is None:
        raise ValueError(f"no table at {target_root}")
    step = current
    if pre_sql:
        step.createOrReplaceTempView(view_name)
        step = spark.sql(pre_sql)
    step = step.unionByName(rows.select(*current.columns))
    if post_sql:
        step.createOrReplaceTempView(view_name)
        step = spark.sql(post_sql)
    path = table.commit(step.select(*current.columns))
    spark.catalog.dropTempView(view_name)
    return spark.read.parquet(path)
