"""The trie of conversations that begin alike, with what sharing their beginnings would save.

A node is a distinct sequence of first turns; its members are the conversations that begin with it.  Sums over
subtrees come from an Euler tour: every node has an arc that enters it and one that leaves it, and each arc leads to the next.
The tour is list-ranked in two steps.  First, tasks follow the links inside their own block of nodes, which turns each stretch of
the tour inside a block into a single link.  Then those links double their reach in each round until all reach the end.
Every arc so knows its place and the sums of all that follows it; a subtree's sums are the difference of its node's two arcs.

No step gathers a node's members, its children or a conversation's turns in one task, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import Scratch, placed

#: Turns whose hashes are combined in one window; longer conversations take several.
TURNS_TOGETHER = 1024
#: Nodes whose links one task follows at once.
BLOCK_NODES = 200_000
#: A table of fewer links is sent to all tasks; larger ones are shuffled.
BROADCAST_LINKS = 500_000
KEY = ["depth", "x", "y"]
SUMS = ["steps", "leaves", "saved"]
FAMILIES = "range int, edge int, kind int, node long, parent long, parent_conv_id long, next long, n_convs long, saving long"
TOUR = ("node long, parent long, parent_conv_id long, enter_first boolean, leave_first boolean, "
        + ", ".join(f"{arc}_{what} long" for arc in ("enter", "leave") for what in ["next", *SUMS]))
UNKNOWN = -2


def _prefixes(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """For every turn the hash (x, y) of its conversation up to it, that of the turns before (before_x, before_y), and its text's bytes."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit("a"), role, text).alias("a"),
                         F.xxhash64(F.lit("b"), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    turns = placed(turns.where("conv_id is not null"), "conv_id", ["turn", "role", "a", "b"], "place", scratch)
    turns = turns.select("conv_id", (F.col("place") + 1).alias("depth"), F.expr(f"place div {TURNS_TOGETHER}").alias("part"), "bytes",
                         F.xxhash64("place", "a", "b").alias("own_x"), F.xxhash64("b", "a", "place").alias("own_y"))
    upto = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"x": F.bit_xor("own_x").over(upto), "y": F.bit_xor("own_y").over(upto)})
    full = (turns.groupBy("conv_id", "part").agg(F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"), F.count("*").alias("n"))
            .where(F.col("n") == TURNS_TOGETHER))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    full = full.select("conv_id", (F.col("part") + 1).alias("part"), F.bit_xor("x").over(earlier).alias("ahead_x"), F.bit_xor("y").over(earlier).alias("ahead_y"))
    turns = turns.join(full, ["conv_id", "part"], "left")
    x, y = [F.col(c).bitwiseXOR(F.coalesce(f"ahead_{c}", F.lit(0))) for c in "xy"]
    return scratch.store(turns.select("conv_id", "depth", x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("own_x")).alias("before_x"),
                                      y.bitwiseXOR(F.col("own_y")).alias("before_y"), "bytes"))


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record with its family's parent and the next record of its family; a parent's next is its first child.

    Records come family by family, parents first.  What lies beyond the range's ends stays ``UNKNOWN``.
    """
    number, parent, conv, held, first = TaskContext.get().partitionId(), UNKNOWN, UNKNOWN, None, True
    names = ["range", "edge", "kind", "node", "parent", "parent_conv_id", "next", "n_convs", "saving"]

    def out(columns: list[np.ndarray], following: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        kind, node, parents, convs, n, saving = columns
        made = [np.full(len(kind), number, np.int32), edge.astype(np.int32), kind, node, parents, convs, following, n, saving]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in made], names)

    for batch in batches:
        if not len(batch):
            continue
        kind, node, conv_id, n, saving = [batch.column(c).to_numpy() for c in ("kind", "node", "conv_id", "n_convs", "saving")]
        at = np.maximum.accumulate(np.where(kind == 0, np.arange(len(kind)), -1))
        parents, convs = np.where(at >= 0, node[at], parent), np.where(at >= 0, conv_id[at], conv)
        parent, conv = int(parents[-1]), int(convs[-1])
        columns = [kind, node, parents, convs, n, saving]
        if held:
            columns = [np.concatenate((a, b)) for a, b in zip(held, columns)]
        held = [c[-1:] for c in columns]
        if len(columns[0]) > 1:
            edge = np.zeros(len(columns[0]) - 1)
            edge[0] = first
            first = False
            yield out([c[:-1] for c in columns], np.where(columns[0][1:] == 1, columns[1][1:], -1), edge)
    if held:
        yield out(held, np.array([UNKNOWN]), np.array([2 + first]))


def _related(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Two records per node: as a parent (kind 0) ``next`` is its first child; as a child (kind 1), which the root isn't, its next sibling."""
    own = nodes.select(*KEY, F.lit(0).alias("kind"), "conv_id", "node", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"))
    child = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("before_x").alias("x"), F.col("before_y").alias("y"), F.lit(1).alias("kind"),
                                            "conv_id", "node", F.lit(0).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("saving"))
    order = [*KEY, "kind", "conv_id"]
    records = scratch.store(own.unionByName(child).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_families, FAMILIES))
    edges, gaps, parent, last = records.where("edge > 0").orderBy("range", "edge").collect(), [], (UNKNOWN, UNKNOWN), None
    for r in edges:  # at most two rows per range
        if r["edge"] % 2:
            if last is not None:
                gaps[last][3] = r["node"] if r["kind"] == 1 else -1
            gaps.append([r["range"], *parent, -1])
            last = len(gaps) - 1
        if r["edge"] >= 2 and r["parent"] != UNKNOWN:
            parent = (r["parent"], r["parent_conv_id"])
    known = F.broadcast(records.sparkSession.createDataFrame(gaps, "range int, from_parent long, from_conv_id long, then long"))

    def fill(name: str, unknown: str, other: str):
        return F.when(F.col(unknown) == UNKNOWN, F.col(other)).otherwise(F.col(name)).alias(name)

    return records.join(known, "range").select("kind", "node", fill("parent", "parent", "from_parent"), fill("parent_conv_id", "parent", "from_conv_id"),
                                               fill("next", "next", "then"), "saving")


def _follow(arcs: np.ndarray, following: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each arc: the first arc of the tour after it that isn't among ``arcs`` (sorted), the sums up to there, and whether it is met from outside."""
    place = np.minimum(np.searchsorted(arcs, following), len(arcs) - 1)
    to = np.where(arcs[place] == following, place, -1)
    met = np.ones(len(arcs), bool)
    met[to[to >= 0]] = False
    beyond = following.copy()
    while (going := np.flatnonzero(to >= 0)).size:
        reached = to[going]
        gained, ahead, then = sums[reached], beyond[reached], to[reached]
        sums[going] += gained
        beyond[going] = ahead
        to[going] = then
    return beyond, sums, met


def _tour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each block's arcs (2 * node enters it, 2 * node + 1 leaves it) to the first arc outside the block."""
    names = ["kind", "node", "parent", "parent_conv_id", "next", "saving"]

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        kind, node, parent, conv, following, saving = [np.concatenate([p.column(c).to_numpy() for p in parts]) for c in names]
        top = np.flatnonzero(kind == 0)
        node, child, saving = node[top], following[top], saving[top]
        # A child record comes right after its node's parent record; the root has none.
        below = np.minimum(top + 1, len(kind) - 1)
        has = kind[below] == 1
        sibling, parent, conv = [np.where(has, c[below], -1) for c in (following, parent, conv)]
        arcs = np.stack((2 * node, 2 * node + 1), 1).ravel()
        then = np.stack((np.where(child >= 0, 2 * child, 2 * node + 1),
                         np.where(sibling >= 0, 2 * sibling, np.where(parent >= 0, 2 * parent + 1, -1))), 1).ravel()
        sums = np.zeros((len(arcs), 3), np.int64)
        sums[:, 0] = 1
        sums[::2, 1] = child < 0
        sums[::2, 2] = saving
        beyond, sums, met = _follow(arcs, then, sums)
        columns = [node, parent, conv, met[::2], met[1::2]]
        for i in (0, 1):
            columns += [beyond[i::2], *[sums[i::2, k] for k in range(3)]]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [f.split()[0] for f in TOUR.split(", ")])

    waiting, rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        if rows >= 2 * BLOCK_NODES:
            # A node's two records stay together.
            own = int(batch.column("kind")[0].as_py() == 1)
            waiting.append(batch.slice(0, own))
            yield block(waiting)
            waiting, rows, batch = [], 0, batch.slice(own)
        waiting.append(batch)
        rows += len(batch)
    if rows:
        yield block(waiting)


def _ranked(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (arc, next, sums) with the sums from each arc to the end of the tour; ``next`` is null at the end.

    Each round joins every link with the one it leads to, so the number of rounds grows with the logarithm of their number.
    """
    links = scratch.store(links)
    while not links.where("next is not null").isEmpty():
        further = links.select(F.col("arc").alias("next"), F.col("next").alias("then"), *[F.col(s).alias(f"more_{s}") for s in SUMS])
        moved = links.join(further, "next").select("arc", F.col("then").alias("next"), *[(F.col(s) + F.col(f"more_{s}")).alias(s) for s in SUMS])
        links = scratch.store(links.where("next is null").unionByName(moved))
    return links


def _subtree_sums(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, parent, parent_conv_id, n_leaves, saved) for every node, by an Euler tour."""
    tour = _related(nodes, scratch).repartitionByRange("node").sortWithinPartitions("node", "kind").mapInArrow(_tour, TOUR)
    tour = scratch.store(tour)
    links = [tour.where(f"{arc}_first").select((2 * F.col("node") + i).alias("arc"), F.expr(f"nullif({arc}_next, -1)").alias("next"),
                                               *[F.col(f"{arc}_{s}").alias(s) for s in SUMS]) for i, arc in enumerate(("enter", "leave"))]
    ranked = _ranked(links[0].unionByName(links[1]), scratch)
    few = ranked.count() <= BROADCAST_LINKS
    for arc in ("enter", "leave"):
        rest = ranked.select(F.col("arc").alias(f"{arc}_next"), *[F.col(s).alias(f"{arc}_more_{s}") for s in SUMS[1:]])
        tour = tour.join(F.broadcast(rest) if few else rest, f"{arc}_next", "left")

    def within(what: str):
        enter, leave = [F.col(f"{arc}_{what}") + F.coalesce(f"{arc}_more_{what}", F.lit(0)) for arc in ("enter", "leave")]
        return enter - leave

    return tour.select("node", F.expr("nullif(parent, -1)").alias("parent"), F.when(F.col("parent") >= 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                       within("leaves").alias("n_leaves"), within("saved").alias("saved"))


def _runs(batch: pa.RecordBatch) -> list[tuple[tuple[int, int, int], int, int]]:
    """Stretches of rows with the same key, as (key, first, last)."""
    keys = np.stack([batch.column(c).to_numpy() for c in KEY], 1)
    begins = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
    return [(tuple(keys[a].tolist()), a, b) for a, b in zip(begins[:-1], begins[1:])]


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            ids = batch.column("conv_id").to_pylist()
            rows = [(*key, ids[a], ",".join(map(str, ids[a:b]))) for key, a, b in _runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*KEY, "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*KEY, "ends_sha256"])

    for batch in batches:
        if not len(batch):
            continue
        texts, done = batch.column("ids"), []
        for own, a, b in _runs(batch):
            if own != key:
                if state:
                    done.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256()
            elif state:
                state.update(b",")
            state.update(",".join(texts.slice(a, b - a).to_pylist()).encode())
        if done:
            yield made(done)
    if state:
        yield made([(*key, state.hexdigest())])


def _ends_digest(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, in ascending order and joined by commas, of the conversations that end at each node.

    Ids are first joined range by range, so that one task only has to hash a large node's few long texts, one after the other.
    """
    lists = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(_listed, "depth long, x long, y long, first long, ids string")
    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_hashed, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text); ``conversations`` (conv_id) also lists those without turns.

    Turns go by their number, null first; those with the same number by role, then in a fixed order.  A null role or text counts as empty.
    Turns without a conv_id are left out, repeated ones count each time, and further columns are ignored.  Without conversations there are no nodes.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's; null for the root), n_convs (members), n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (bytes of text that the subtree's conversations repeat) and ends_sha256 (a
    digest of the ids of the conversations that end here).
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    prefixes = _prefixes(turns, scratch)
    conversations = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").union(prefixes.select("conv_id")).distinct()
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    ends = scratch.store(conversations.join(last, "conv_id", "left")
                         .select("conv_id", *[F.coalesce(f"last.{c}", F.lit(0).cast("long")).alias(c) for c in KEY]))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *[zero.alias(c) for c in [*KEY, "before_x", "before_y", "bytes"]], "n_convs", "conv_id")
    nodes = prefixes.groupBy(*KEY).agg(*[F.min(c).alias(c) for c in ("before_x", "before_y", "bytes")], F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = scratch.store(root.unionByName(nodes).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
                          .withColumn("node", F.monotonically_increasing_id()))
    sums = scratch.store(_subtree_sums(nodes, scratch))
    children = sums.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    found = nodes.join(sums, "node").join(children, "node", "left").join(_ends_digest(ends), KEY, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
