"""Helpers for jobs of several steps: intermediate tables, connected components and row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sinks.fs import delete_own


class Scratch:
    """Intermediate Parquet tables of one run, in the cluster's shared checkpoint folder.

    A stored table cuts the lineage, so lost executors cost no more than the step that runs.
    ``result`` stores what the run returns and removes the tables that led to it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.paths: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        earlier = list(self.paths)
        stored = self.store(df)
        for path in earlier:
            delete_own(self.spark, path)
            self.paths.remove(path)
        self.paths = []
        self.root += "-next"
        return stored

    def clear(self) -> None:
        """Remove all tables stored here, once nothing reads them any more."""
        for path in self.paths:
            delete_own(self.spark, path)
        self.paths = []
        self.root += "-next"


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Labels spread to neighbours, then each label is replaced by its own label, so chains
    shorten by more than half in each pass.  Passes stop when no label changes.
    """
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = scratch.store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        spread = labels.join(near, "id").select("id", F.least("component", "near").alias("next"),
                                                F.col("component").alias("before"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        moved = scratch.store(spread.join(roots, "next")
                              .select("id", F.least("next", "root").alias("component"), "before"))
        if moved.where("component <> before").isEmpty():
            return moved.select("id", "component")
        labels = moved.select("id", "component")


def numbered(df: DataFrame, order: list[Column], name: str, scratch: Scratch) -> DataFrame:
    """``df`` with consecutive numbers from 0 in the given order, without gathering all rows in one task.

    Rows are dealt to ranges and sorted there; only the row count of each range is summed up centrally.
    """
    ranged = scratch.store(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_range", F.spark_partition_id())
                           .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    before, starts = 0, {}
    for row in sorted(ranged.groupBy("_range").count().collect()):
        starts[row["_range"]] = before
        before += row["count"]
    if not starts:
        return ranged.withColumn(name, F.col("_place")).drop("_range", "_place")
    start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("_range"))
    return ranged.withColumn(name, F.col("_place") + start.cast("long")).drop("_range", "_place")


def _places(group: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            keys = batch.column(group)
            if not len(keys):
                continue
            begins = np.append(np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))), len(keys))
            places = np.arange(len(keys)) - np.repeat(begins[:-1], np.diff(begins))
            if keys[0].as_py() == last:
                places[:begins[1]] += count
            last, count = keys[-1].as_py(), int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(keys), TaskContext.get().partitionId(), np.int32)), pa.array(places)],
                                             [*batch.schema.names, "_range", name])
    return run


def placed(df: DataFrame, group: str, order: list[str], name: str, scratch: Scratch, among: list[str] | None = None) -> DataFrame:
    """``df`` with each row's place within its group, from 0, in ascending order; groups may have any size.

    ``group`` is a column without nulls.  Rows are dealt to ranges by it and by ``among`` (``order`` unless given; columns that are
    short), then sorted and counted there.  Only a range's first group can have begun in earlier ranges: how many
    rows it has there comes from one small row per range.
    """
    ranged = df.repartitionByRange(group, *(among or order)).sortWithinPartitions(group, *order)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + ["_range int", f"`{name}` long"])
    stored = scratch.store(ranged.mapInArrow(_places(group, name), schema))
    ends = stored.groupBy("_range").agg(F.min(group).alias("first"), F.max(F.struct(group, name)).alias("last")).orderBy("_range").collect()
    ahead, last, count = [], None, 0
    for r in ends:
        before = count if r["first"] == last else 0
        if before:
            ahead.append((r["_range"], r["first"], before))
        count = r["last"][1] + 1 + (before if r["last"][0] == r["first"] else 0)
        last = r["last"][0]
    if not ahead:
        return stored.drop("_range")
    kind = df.schema[group].dataType.simpleString()
    earlier = F.broadcast(df.sparkSession.createDataFrame(ahead, f"_range int, `{group}` {kind}, _before long"))
    return (stored.join(earlier, ["_range", group], "left").withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0)))
            .select(*df.columns, name))
