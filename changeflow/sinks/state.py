"""Keyed state tables maintained by streaming micro-batches.

A micro-batch writes only its own rows, to ``deltas/batch_id=<n>`` (overwritten if the batch is
retried), so each batch costs O(its changes) rather than O(table).  Reads fold the compacted
base and the newer deltas per key with ``max`` — the streaming aggregations feeding these
tables emit monotone values (latest change by offset, cumulative counts), so ``max`` is the
upsert.  Every ``compact_every`` batches the folded content becomes a new base version, and
older deltas are pruned from reads by their ``batch_id`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from .tables import VersionedTable


class KeyedStateTable:
    """A table of (keys, values) where newer values are the per-key maximum of all writes."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every
        self.base = VersionedTable(spark, f"{self.root}/base")

    def _compacted_through(self) -> int:
        text = fs.read_text(self.spark, f"{self.root}/_COMPACTED")
        return int(text) if text else -1

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/deltas/batch_id={batch_id:012d}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _deltas(self, after: int) -> DataFrame | None:
        path = f"{self.root}/deltas"
        if not fs.exists(self.spark, path):
            return None
        d = self.spark.read.parquet(path)
        return d.where(F.col("batch_id") > after).drop("batch_id")

    def read(self) -> DataFrame | None:
        """The current content: per key, the maximum of every value written."""
        through = self._compacted_through()
        parts = [p for p in (self.base.read() if through >= 0 else None, self._deltas(through)) if p is not None]
        if not parts:
            return None
        allrows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in allrows.columns if c not in self.keys]
        return allrows.groupBy(*self.keys).agg(*[F.max(c).alias(c) for c in values])

    def compact(self, through_batch: int) -> None:
        """Fold everything written so far into a new base version."""
        current = self.read()
        if current is None:
            return
        self.base.commit(current)
        fs.write_text(self.spark, f"{self.root}/_COMPACTED", str(through_batch))
