"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts space along ``DIRECTIONS`` random lines into cells of width ``width``.  A row lies in one cell
per table.  A query visits its own cell and then those around it, in the order in which they are expected
to hold near rows: first across the boundaries that are closest to it.  What the visited cells of all tables hold is ranked by exact
distance.  Rows with equal vectors are hashed and compared as one.  Queries that met too few rows are compared with all.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import Scratch

TABLES = 8
DIRECTIONS = 4
#: Cells that a query visits in each table.
VISITS = 80
#: Rows and queries of one cell that one task compares; fuller cells are dealt to several.
CELL_ROWS, CELL_QUERIES = 8192, 2048
#: A cell's width as a share of the median distance between vectors, which is measured on so many.
WIDTH_SHARE, MEASURED = 0.7, 1000


def visiting_order(directions: int, visits: int) -> list[tuple[int, ...]]:
    """The boundaries to cross for each visit, numbered from the closest to the farthest of the 2 * ``directions``.

    Visits are ordered by the expected sum of squared distances; nobody crosses both boundaries of one line.
    """
    m = directions
    expected = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
                1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
                for j in range(1, 2 * m + 1)]
    order: list[tuple[int, ...]] = [()]
    waiting = [(expected[0], (0,))]
    while waiting and len(order) < visits:
        cost, crossed = heapq.heappop(waiting)
        if len({min(c, 2 * m - 1 - c) for c in crossed}) == len(crossed):
            order.append(crossed)
        last = crossed[-1]
        if last + 1 < 2 * m:
            heapq.heappush(waiting, (cost - expected[last] + expected[last + 1], (*crossed[:-1], last + 1)))
            heapq.heappush(waiting, (cost + expected[last + 1], (*crossed, last + 1)))
    return order


class Tables:
    """The random lines of all tables, for vectors of one size."""

    def __init__(self, size: int, width: float):
        rng = np.random.default_rng(11)
        self.lines = rng.normal(size=(TABLES, size, DIRECTIONS)) / width
        self.shifts = rng.random((TABLES, DIRECTIONS))
        self.factors = rng.integers(1, 1 << 62, DIRECTIONS) | 1
        order = visiting_order(DIRECTIONS, VISITS)
        self.crossed = np.zeros((len(order), 2 * DIRECTIONS), np.int64)
        for i, boundaries in enumerate(order):
            self.crossed[i, list(boundaries)] = 1

    def cells(self, vectors: np.ndarray, table: int, visit: bool) -> np.ndarray:
        """For each vector the number of its cell, or of all cells to visit."""
        at = vectors @ self.lines[table] + self.shifts[table]
        floor = np.floor(at)
        own = (floor.astype(np.int64) * self.factors).sum(1, keepdims=True)
        if not visit:
            return own
        inside = at - floor
        nearest = np.argsort(np.concatenate((inside, 1 - inside), 1), 1, kind="stable")
        steps = np.concatenate((-self.factors, self.factors))[nearest]
        return own + steps @ self.crossed.T


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _place(tables: Tables, visit: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                vectors = _vectors(part.column("vector"))
                for table in range(TABLES):
                    cells = tables.cells(vectors, table, visit)
                    rows = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(cells.size, table, np.int32)), pa.array(cells.ravel()),
                         part.column("id").take(rows), part.column("vector").take(rows)], ["table", "cell", "id", "vector"])
    return run


def _nearest(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and rows.num_rows:
            asked, held = _vectors(queries.column("vector")), _vectors(rows.column("vector"))
            asked_ids, held_ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
            # Rough distances are taken from the middle of the rows, as far-off vectors would lose their last digits.
            middle, keep = held.mean(0), min(most, len(held))
            centred = held - middle
            squares = (centred ** 2).sum(1)
            for first in range(0, len(asked), 64):
                some = asked[first:first + 64]
                rough = squares - 2 * (some - middle) @ centred.T
                slack = 1e-9 * (squares.max() + ((some - middle) ** 2).sum(1))
                query, row = np.nonzero(rough <= (np.partition(rough, keep - 1, 1)[:, keep - 1] + slack)[:, None])
                distance = np.concatenate([np.sqrt(((some[query[a:a + 50_000]] - held[row[a:a + 50_000]]) ** 2).sum(1)) for a in range(0, len(row), 50_000)])
                order = np.lexsort((held_ids[row], distance, query))
                query, row, distance = query[order], row[order], distance[order]
                nearest = np.arange(len(query)) - np.searchsorted(query, query) < keep
                found.append((asked_ids[first + query[nearest]], held_ids[row[nearest]], distance[nearest]))
        query, near, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query": query, "near": near, "distance": distance})
    return run


def cell_width(vectors: np.ndarray) -> float:
    """The width of cells that suits the distances between these vectors."""
    squares = (vectors ** 2).sum(1)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))[np.triu_indices(len(vectors), 1)]
    median = float(np.median(distances)) if len(distances) else 0.0
    return WIDTH_SHARE * median if 0 < median < float("inf") else 1.0


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.asarray(v, np.float64).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def nearest_neighbours(rows: DataFrame, is_query: Column, most: int = 10) -> DataFrame:
    """For each row (vec_id, embedding) that ``is_query`` picks, the ``most`` nearest other rows found by Euclidean distance, or all if there are fewer.

    Returns query_id, rank (from 1), vec_id and score, the exact distance in double precision; ties go to the smaller vec_id.

    Null, zero and non-finite vectors, and those of another size than most, take no part, and neither do rows without a vec_id.  A repeated row counts
    once.  An empty table gives no rows.  Further columns are ignored.
    """
    scratch = Scratch(rows.sparkSession, "neighbours")
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asked")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(sound)
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes["size"])
    coded = scratch.store(valid.select("vec_id", "vector").mapInArrow(_as_bytes, "vec_id long, vector binary").distinct())
    same = Window.partitionBy("vector").orderBy("vec_id")
    classes = scratch.store(coded.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most + 1)
                            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("id", F.col("ids")[0]))
    asked = valid.where("asked").select(F.col("vec_id").alias("query_id")).distinct()
    asked = scratch.store(coded.join(asked, F.col("vec_id") == F.col("query_id")).join(classes.select("vector", "id"), "vector").select("query_id", "id"))

    measured = classes.orderBy(F.xxhash64("id"), "id").select("vector").limit(MEASURED).collect()
    tables = Tables(sizes["size"], cell_width(np.array([np.frombuffer(row["vector"], np.float64) for row in measured])))
    schema = "table int, cell long, id long, vector binary"
    placed = classes.select("id", "vector").mapInArrow(_place(tables, False), schema)
    visits = classes.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector").mapInArrow(_place(tables, True), schema)
    placed, visits = scratch.store(placed), scratch.store(visits)
    cell = ["table", "cell"]
    dealt = (placed.groupBy(cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("row_blocks"))
             .join(visits.groupBy(cell).agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_blocks")), cell))
    keys = [*cell, "row_block", "query_block"]

    def blocks(side: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        return (side.withColumn(names[0], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(*keys, "id", "vector"))

    def compared(queries: DataFrame, held: DataFrame) -> DataFrame:
        return (blocks(queries, "query_blocks", "row_blocks", ("query_block", "row_block")).groupBy(keys)
                .cogroup(blocks(held, "row_blocks", "query_blocks", ("row_block", "query_block")).groupBy(keys))
                .applyInArrow(_nearest(most + 1), "query long, near long, distance double"))

    by_distance = Window.partitionBy("query").orderBy("distance", "near")

    def closest(found: DataFrame) -> DataFrame:
        return (found.groupBy("query", "near").agg(F.min("distance").alias("distance"))
                .withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= most + 1).drop("place"))

    best = scratch.store(closest(compared(visits.join(dealt, cell), placed.join(dealt, cell))))
    copies = classes.select(F.col("id").alias("near"), F.size("ids").alias("copies"))
    enough = best.join(copies, "near").groupBy("query").agg(F.sum("copies").alias("met")).where(F.col("met") >= min(most + 1, coded.count()))
    short = scratch.store(asked.select("id").distinct().join(enough, F.col("id") == F.col("query"), "left_anti").join(classes.select("id", "vector"), "id"))
    n_short = short.count()
    if n_short:
        whole = {"table": F.lit(0), "cell": F.lit(0), "row_blocks": F.lit(-(-classes.count() // CELL_ROWS)), "query_blocks": F.lit(-(-n_short // CELL_QUERIES))}
        best = closest(best.union(compared(short.withColumns(whole), classes.withColumns(whole))))
    best = best.join(classes.select(F.col("id").alias("near"), "ids"), "near").select("query", "distance", F.explode("ids").alias("vec_id"))
    ranked = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return scratch.result(asked.join(best, F.col("id") == F.col("query")).where("vec_id <> query_id")
                          .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
                          .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))
