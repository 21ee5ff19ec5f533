"""Merkle manifests of datasets: one digest vouches for all rows, and a short path of digests for each of them.

Every row is a leaf.  The leaves of a group, in order, are cut into runs of ``FAN_OUT``; each run's digests give their parent's, and so on up
to the group's root.  The groups' roots are the leaves of one more tree, whose root stands for the whole dataset.

Lag and lead columns of fixed offsets, masked by a node's slot and the length of its run, supply its siblings.  The first
node of a run so has all digests at hand that make the parent.  Whoever has a row, its siblings and those of its
ancestors can compute the root again: any change to the row shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import Scratch, placed

FAN_OUT = 16
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values, each with its length in bytes before it, so that none can pass for another; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["left"], below, level["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, digest) with their run, its length, and the digests of the siblings before (left) and after them (right)."""
    run = Window.partitionBy("tree", "run")
    ordered, slot = run.orderBy("place"), F.col("place") % FAN_OUT
    nodes = nodes.withColumn("run", F.expr(f"place div {FAN_OUT}")).withColumn("length", F.count("*").over(run))
    left = [F.when(slot >= k, F.lag("digest", k).over(ordered)) for k in reversed(range(1, FAN_OUT))]
    right = [F.when(slot + k < F.col("length"), F.lead("digest", k).over(ordered)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


IS_ROOT = "(run = 0 and length = 1)"


def _grow(leaves: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees from the leaves up, and each tree's root (tree, height, digest).  A lone leaf is a root."""
    levels, roots = [leaves], None
    while True:
        nodes = _with_siblings(levels[-1])
        tops = nodes.where(IS_ROOT).select("tree", F.lit(len(levels) - 1).alias("height"), "digest")
        roots = tops if roots is None else roots.unionByName(tops)
        parents = nodes.where(f"place % {FAN_OUT} = 0 and not {IS_ROOT}").select(
            "tree", F.col("run").alias("place"), digest(F.col("digest"), F.col("right")).alias("digest"))
        level = scratch.store(parents)
        if level.isEmpty():
            return levels, scratch.store(roots)
        levels.append(level)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their paths.  ``tops`` (tree, height, path, ...) holds what follows above each tree's root; its further columns go to all leaves."""
    given = [c for c in tops.columns if c not in ("tree", "height")]
    above = None
    for height, level in reversed(list(enumerate(levels))):
        own = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("run"), *given)
        above = own if above is None else own.unionByName(above.select("tree", F.col("place").alias("run"), *given))
        nodes = _with_siblings(level)
        siblings = F.array(F.struct("left", "right"))
        above = nodes.join(above, ["tree", "run"]).withColumn(
            "path", F.when(F.expr(IS_ROOT), F.col("path")).otherwise(F.concat(siblings, "path"))).drop("run", "length", "left", "right")
    return above


def merkle_manifest(rows: DataFrame, group: str, order: str, hashed: list[str], keep: list[str]) -> DataFrame:
    """One row per row of the table: the columns ``keep``, and its leaf, subroot (its group's root), root and path.

    Leaves are digests of the columns ``hashed`` and stand in ascending order of ``order``, nulls first and equal ones by their digest; groups
    in byte order of their names, null first.  Rows without siblings have a path of empty texts.  Repeated rows are leaves of
    their own.  An empty table gives no rows.  A group may hold any share of the rows; only digests are ever shuffled, not long texts.
    """
    scratch = Scratch(rows.sparkSession, "merkle")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("_order"),
                         row_digest(*[F.col(c) for c in hashed]).alias("digest"), *[F.col(c).alias(f"_kept_{c}") for c in keep])
    leaves = placed(leaves, "tree", ["_order", "digest"], "place", scratch)
    levels, subroots = _grow(leaves, scratch)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "height", "digest")
    group_levels, root = _grow(placed(groups, "tree", ["group"], "place", scratch), scratch)
    ends = root.select("tree", "height", F.lit(None).cast(PATH).alias("path"), F.col("digest").alias("root")).withColumn("path", F.array().cast(PATH))
    # The leaves of the upper tree keep their group's height, which the lower trees' paths go on from.
    group_levels[0] = group_levels[0].withColumnsRenamed({"height": "group_height"})
    tops = scratch.store(_paths(group_levels, ends).select(F.col("group").alias("tree"), F.col("group_height").alias("height"), "path", "root",
                                                           F.col("digest").alias("subroot")))
    return _paths(levels, tops).select(*[F.col(f"_kept_{c}").alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot", "root", "path")
