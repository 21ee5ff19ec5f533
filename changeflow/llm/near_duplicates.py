"""Near-duplicate documents by an inverted index over MinHash signatures.

Each distinct set of five-word shingles gets a signature of ``COORDINATES`` minima.  A posting is
(coordinate, value) -> document.  Two sets that are just similar enough agree in at least
``matches`` coordinates (all but 4 of a million such pairs do; for a similarity of 0.85 it is 40), so they
meet in a posting among the ``COORDINATES - matches + 1`` rarest of each: only those are joined (prefix), and
documents whose rarest postings hold nobody else are skipped.  Links are confirmed on the full sets.

Large postings never become all their pairs.  First every document of a posting is compared with
the one that shares most (its centre).  What then still lies in different components is compared
in blocks of bounded size, and each block returns only links that join two components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import Scratch, connected_components
from .words import hash_shingles, hash_words, text_blocks

SHINGLE_WORDS = 5
COORDINATES = 64
#: The share of just similar pairs that may agree in fewer coordinates than asked for.
MISSED = 4e-6
#: Documents of one posting that one task compares with as many others.
BLOCK_DOCUMENTS = 512
#: Small postings share a group of about so many rows, to save calls.
GROUP_ROWS = 4096

_RANDOM = np.random.default_rng(7_919)
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)


class Rule(NamedTuple):
    """When two sets are linked: intersection / union >= part / whole.  Such sets agree in at least ``matches`` coordinates."""

    part: int
    whole: int
    matches: int

    def similar(self, common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        return self.whole * common >= self.part * (size_a + size_b - common)


def link_rule(similarity: float) -> Rule:
    """The rule for a least Jaccard similarity above 0 and up to 1."""
    least = Fraction(str(similarity))
    if not 0 < least <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    matches, missed = 0, 0.0
    while matches < COORDINATES:
        missed += math.comb(COORDINATES, matches) * similarity ** matches * (1 - similarity) ** (COORDINATES - matches)
        if missed > MISSED:
            break
        matches += 1
    return Rule(least.numerator, least.denominator, max(1, matches))


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their distinct shingles, sorted within each text, and where each text's begin."""
    for first, last, raw, offsets in text_blocks(batch.column("text")):
        shingles, begins = hash_shingles(*hash_words(raw, offsets), SHINGLE_WORDS)
        sets = [np.unique(shingles[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        yield first, last, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, begins in _sets(batch):
            sizes = np.diff(begins)
            filled = np.flatnonzero(sizes)
            minima = np.zeros((last - first, COORDINATES), np.uint32)
            sums = np.zeros((last - first, 2), np.uint64)
            if len(filled):
                at = begins[:-1][filled]
                for i in range(COORDINATES):
                    values = ((shingles * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)).astype(np.uint32)
                    minima[filled, i] = np.minimum.reduceat(values, at)
                sums[filled, 0] = np.add.reduceat(shingles, at)
                sums[filled, 1] = np.add.reduceat(shingles * shingles, at)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first), pa.array(sizes, pa.int64()),
                pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                pa.array([row.tobytes() for row in minima], pa.binary())],
                ["doc_id", "n_shingles", "sum", "square_sum", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, begins in _sets(batch):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first),
                pa.array([shingles[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())],
                ["id", "shingles"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _agreeing(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of (a, b, signature_a, signature_b): the pairs that agree in enough coordinates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = (_matrix(batch.column("signature_a")) == _matrix(batch.column("signature_b"))).sum(1)
                yield batch.select(["a", "b"]).filter(pa.array(same >= rule.matches))
    return run


def _confirmed(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of (a, b, shingles_a, shingles_b): the pairs whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                keep.append(bool(rule.similar(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _postings_of(table: pa.Table) -> Iterator[pa.Table]:
    """The blocks' pairs of one group: rows with equal posting, left block and right block."""
    table = table.sort_by([("posting", "ascending"), ("left", "ascending"), ("right", "ascending")])
    keys = np.stack([table.column(c).to_numpy() for c in ("posting", "left", "right")])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
    for a, b in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [table.num_rows]))):
        yield table.slice(a, b - a)


def _candidates(table: pa.Table, rule: Rule) -> np.ndarray:
    """Which rows of two blocks agree well with which, where the two lie in different components."""
    signatures = _matrix(table.column("signature"))
    component = table.column("component").to_numpy()
    agree = np.zeros((len(component), len(component)), np.uint8)
    for i in range(COORDINATES):
        agree += signatures[:, i][:, None] == signatures[:, i][None, :]
    return (agree >= rule.matches) & (component[:, None] != component[None, :])


def _undecided(rule: Rule) -> Callable[[pa.Table], pa.Table]:
    """Rows that agree well with a row of another component; the others need no closer look."""
    def run(table: pa.Table) -> pa.Table:
        kept = [part.filter(pa.array(_candidates(part, rule).any(1))) for part in _postings_of(table)]
        return pa.concat_tables(kept).select(["posting", "left", "right", "id"])
    return run


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices of a bounded number of columns."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    place = (np.cumsum(count > 1) - 1)[place[shared]]
    rows = rows[shared]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, (first, first + columns))
        dense = np.zeros((len(sets), columns), np.float32)
        dense[rows[a:b], place[a:b] - first] = 1
        total += dense @ dense.T
    return total.astype(np.int64)


def _joining_links(rule: Rule) -> Callable[[pa.Table], pa.Table]:
    """Confirmed links of a group that join components not yet joined by its earlier ones."""
    def run(table: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        for part in _postings_of(table):
            ids, component = part.column("id").to_numpy(), part.column("component").to_numpy().copy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in part.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            linked = _candidates(part, rule) & rule.similar(_common(sets), sizes[:, None], sizes[None, :])
            for i, j in zip(*np.nonzero(np.triu(linked))):
                if component[i] != component[j]:
                    found_a.append(ids[i])
                    found_b.append(ids[j])
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})
    return run


def _in_blocks(members: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to groups that hold whole block pairs; one group is bounded by two blocks or ``GROUP_ROWS``."""
    return members.groupBy("unit", "left", "right").applyInArrow(work, schema)


def _posting_blocks(postings: DataFrame) -> DataFrame:
    """Deal the rows of each posting (id, posting, rows) to pairs of blocks, so that any two rows meet."""
    blocks = F.ceil(F.col("rows") / BLOCK_DOCUMENTS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("own", other).alias("left"), F.greatest("own", other).alias("right")))
    return (postings.withColumn("blocks", blocks).withColumn("own", own)
            .select("posting", "id", "unit", F.inline(pairs)))


def _confirm(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    return (pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
            .select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirmed(rule), "a long, b long"))


def _rare_postings(classes: DataFrame, rule: Rule) -> DataFrame:
    """(posting, id, shared): the postings of each set that can hold a similar one, after prefix and skipping.

    ``shared`` counts the postings that a set shares with any other, so the centre of a group of copies has most.
    """
    value = F.conv(F.hex(F.expr("substring(signature, 4 * coordinate + 1, 4)")), 16, 10).cast("long")
    postings = (classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(COORDINATES - 1))).alias("coordinate"))
                .select("id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + value).alias("posting")))
    shared = postings.groupBy("posting").agg(F.count("*").alias("rows")).where("rows > 1")
    ranked = (postings.join(shared, "posting").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("rows", "posting"))).alias("shared")))
    room = F.size("shared") - F.lit(rule.matches - 1)
    return (ranked.where(room > 0)
            .select("id", F.size("shared").alias("shared"), F.explode(F.slice("shared", F.lit(1), room)).alias("p"))
            .select("p.posting", "id", "shared"))


def near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Group documents (doc_id, text) whose five-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept (whether the
    document stands for its component), one row for each input row.

    A null or blank text has no shingles and is linked with nothing.  Rows without a doc_id are not compared:
    they get a null component_id and are kept.  Rows that repeat a doc_id each get a row.  Further columns are ignored.
    """
    rule = link_rule(similarity)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = scratch.store(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, sum long, square_sum long, signature binary"))
    same_set = ["n_shingles", "sum", "square_sum"]
    classes = scratch.store(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                            .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    postings = scratch.store(_rare_postings(classes, rule))

    centres = postings.groupBy("posting").agg(F.max(F.struct("shared", -F.col("id"))).alias("centre"), F.count("*").alias("rows"))
    centres = scratch.store(centres.where("rows > 1").select("posting", (-F.col("centre.col2")).alias("a"), "rows"))
    signatures = classes.select("id", "signature")
    pairs = (postings.join(centres, "posting").where("a <> id").select("a", F.col("id").alias("b")).distinct()
             .join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
             .select("a", "b", "signature_a", "signature_b").mapInArrow(_agreeing(rule), "a long, b long"))
    pairs = scratch.store(pairs)
    met = postings.join(centres, "posting").select(F.col("id").alias("doc_id")).distinct()
    sets = scratch.store(docs.join(met, "doc_id", "left_semi").mapInArrow(_full_sets, "id long, shingles binary")
                         .dropDuplicates(["id"]))
    links = scratch.store(_confirm(pairs, sets, rule))
    grouped = connected_components(links, scratch)

    members = (postings.select("posting", "id").join(grouped, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    open_postings = (members.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                    F.count("*").alias("rows")).where("low < high"))
    groups = F.greatest(F.lit(1), F.lit(postings.count() // GROUP_ROWS))
    open_postings = open_postings.select("posting", "rows", F.when(F.col("rows") > BLOCK_DOCUMENTS, F.col("posting"))
                                         .otherwise(-1 - F.pmod(F.xxhash64("posting"), groups)).alias("unit"))
    members = scratch.store(_posting_blocks(members.join(open_postings, "posting")))
    component = postings.select("id").distinct().join(grouped, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    known = scratch.store(component.join(signatures, "id"))
    undecided = scratch.store(_in_blocks(members.join(known, "id"), _undecided(rule), "posting long, left int, right int, id long"))
    closer = (undecided.join(members, ["posting", "left", "right", "id"]).join(known, "id").join(sets, "id"))
    links = links.union(_in_blocks(closer, _joining_links(rule), "a long, b long"))
    grouped = connected_components(links, scratch)

    of_class = (classes.join(grouped, "id", "left")
                .select(*same_set, F.coalesce("component", "id").alias("of_class")))
    found = (signed.drop("signature").join(of_class, same_set, "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_class", "doc_id"))))
    return scratch.result(found.select("doc_id", "n_shingles", "component_id",
                                       F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
