"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the counts of each length matter to a packing, so the plan is made from one count per length
(at most ``capacity`` numbers, however many documents there are).  Dominance reduction comes first: a
longest piece is fixed together with its partner where no other choice can save a sequence.  That is so
where the partner fills the sequence exactly, or where at most one more piece fits and the
partner is the largest that does.  Best fit, longest first, packs the rest.  All pieces of one length are
interchangeable, so each step places many at once.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import Scratch
from .tokens import worker_encoder
from .words import text_blocks

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, place long"
#: Words that a worker remembers; few enough to leave room for what earlier jobs left in the same workers.
REMEMBERED_WORDS = 350_000
PLAN = "length int, first long, last long, sequence long, offset int"


def _tokenise(tokenizer_json: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer_json, REMEMBERED_WORDS), TaskContext.get().partitionId()
        placed: dict[int, int] = defaultdict(int)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for first, last, raw, offsets in text_blocks(batch.column("text")):
                texts = [raw[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").slice(first, last - first).to_pylist(), encoder.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, at // 4, length, own, part, placed[length]))
                        placed[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(),
                                                                 pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids", "part", "place"])
    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces go, as (length, first, last, sequence, offset).

    Pieces ``first`` to ``last`` - 1 of that length go to ``sequence``, ``sequence`` + 1 and so on, each at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + times, sequence, offset))
        used[length] += times
        left[length] -= times
        if not left[length]:
            del left[length]

    def fix(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            put(length, times, sequences, offset)
            offset += length
        sequences += times

    def partner(length: int) -> tuple[list[int], int] | None:
        """A set that dominates all others with a piece of this length, and how often it can be taken."""
        room = capacity - length
        rest = left if left[length] > 1 else {n: c for n, c in left.items() if n != length}
        sizes = sorted(rest)
        fitting = bisect.bisect_right(sizes, room)
        if not fitting:
            return [length], left[length] if length > room else 1
        smallest = sizes[0]
        only_one = smallest + (smallest if rest[smallest] - (smallest == length) > 1 else (sizes + [capacity])[1]) > room
        best = sizes[fitting - 1]
        if best == room or only_one:
            return [length, best], left[length] // 2 if best == length else min(left[length], left[best])
        return None

    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while length in left and (found := partner(length)):
                fix(*found)
                changed = True

    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence and how many
    rooms: list[int] = []

    def leave_open(room: int, sequence: int, many: int) -> None:
        if room:
            if not open_bins[room]:
                bisect.insort(rooms, room)
            open_bins[room].append((sequence, many))

    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, many = open_bins[room].pop()
                if not open_bins[room]:
                    rooms.pop(at)
                times = min(many, left[length])
                if many > times:
                    leave_open(room, sequence + times, many - times)
                put(length, times, sequence, capacity - room)
                leave_open(room - length, sequence, times)
            else:
                each = min(capacity // length, left[length])
                times = left[length] // each
                for i in range(each):
                    put(length, times, sequences, i * length)
                leave_open(capacity - each * length, sequences, times)
                sequences += times
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents (doc_id, text), cut the long ones and pack all pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (tokens of its document before it), length, ids (little-endian
    32-bit), sequence_id and offset (its place in the sequence; places are gapless from 0).

    Each document ends with ``end_id``, so a null or empty text gives one piece of one token.  Repeated rows and rows
    without a doc_id are packed as documents of their own.  An empty table gives no rows.  Further columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    pieces = scratch.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                           .mapInArrow(_tokenise(tokenizer_json, capacity, end_id), PIECES))
    by_part = scratch.store(pieces.groupBy("part", "length").count())
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    starts = by_part.select("part", "length", before.alias("before"))
    numbered = pieces.join(starts, ["part", "length"]).withColumn("number", F.col("place") + F.col("before"))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "of_length")),
                           (F.col("length") == F.col("of_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                         (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
                         F.col("offset").cast("long").alias("offset"))
