"""Token ids of a corpus in compact files: canonical Huffman codes of limited length, read back without loss.

A folder of token files holds three Parquet tables:

- ``lengths``: the code length in bits of every id that occurs.  Canonical codes follow from the lengths alone.
- ``frames``: runs of whole documents in ascending order of their ids, file by file.  A frame holds their coded ids as one string of
  bits and a checkpoint for every ``BLOCK`` ids: the bit where they begin.  Blocks are decoded side by side.
- ``shards``: how many ids each file holds, which gives every document's place in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import Scratch
from .tokens import worker_encoder
from .words import text_blocks

#: The longest code in bits; longer only for vocabularies of more than 2 ** 18 ids.
LONGEST_CODE = 18
#: Ids between two checkpoints.
BLOCK = 128
#: Ids that are coded at once, a multiple of ``BLOCK``.
PART = 1 << 15
#: Ids after which a frame ends with the current document.
FRAME = 1 << 18
FRAMES = "shard int, first long, doc_ids array<long>, n_tokens array<long>, checkpoints binary, bits binary"
DOCUMENTS = "shard int, doc_id long, before long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The code length of each id that makes the corpus smallest, by package-merge; 0 for ids that don't occur."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    longest = max(longest, int(len(used) - 1).bit_length())
    merged, single = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        single.append(order < len(weights))
    take = 2 * len(used) - 2
    for alone in reversed(single):
        ids = int(alone[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the ids in the order of their codes: by length, then id."""
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=0))
    steps = np.left_shift(1, longest - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order])
    return codes, order


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The coded ids, and the bit at which each block of them begins.  Ids are coded part by part, so that the work stays in the cache."""
    table = codes << np.uint64(6) | lengths.astype(np.uint64)
    words = np.zeros(int(lengths[ids].sum()) // 32 + 2, np.uint64)
    at, checkpoints = 0, [np.zeros(0, np.int64)]
    for first in range(0, len(ids), PART):
        coded = table[ids[first:first + PART]]
        size = (coded & np.uint64(63)).astype(np.int64)
        ends = np.cumsum(size) + at
        starts = ends - size
        checkpoints.append(starts[::BLOCK])
        shifted = (coded >> np.uint64(6)) << (64 - (starts & 31) - size).astype(np.uint64)
        word = starts >> 5
        begins = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
        words[word[begins]] |= np.add.reduceat(shifted >> np.uint64(32), begins)
        # Only the last code that begins in a word can reach into the next one.
        over = shifted & np.uint64(0xFFFFFFFF)
        reaching = np.flatnonzero(over)
        words[word[reaching] + 1] |= over[reaching]
        at = int(ends[-1])
    return words.astype(">u4").tobytes(), np.concatenate(checkpoints).astype("<i8").tobytes()


class Decoder:
    """Reads coded ids by one table that tells the id and the length of its code from the next bits."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        repeats = np.left_shift(1, self.longest - lengths[order])
        self.table = np.repeat((order << 6 | lengths[order]).astype(np.int32), repeats)
        self.table = np.concatenate((self.table, np.full((1 << self.longest) - len(self.table), 1, np.int32)))

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """All ids of a frame; its blocks advance together, one id each at a time."""
        at = np.frombuffer(checkpoints, "<i8").copy()
        words = np.frombuffer(bits, ">u4").astype(np.int64)
        # The next 63 bits of each word; the last block may read on past the end until the others are done.
        pairs = np.append(words[:-1] << 31 | words[1:] >> 1, np.zeros(BLOCK * self.longest // 32 + 2, np.int64))
        out = np.empty((min(BLOCK, count), len(at)), np.uint32)
        room, mask = 63 - self.longest, (1 << self.longest) - 1
        for step in out:
            found = self.table[pairs[at >> 5] >> (room - (at & 31)) & mask]
            np.right_shift(found, 6, out=step, casting="unsafe")
            at += found & 63
        return out.T.ravel()[:count]


def _tokenise(tokenizer_json: str, end_id: int, width: str):
    """Each document's ids, and in a last row how often each id occurred in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = worker_encoder(tokenizer_json), np.zeros(end_id + 1, np.int64)

        def out(doc_ids: pa.Array, ids: list, counted: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), pa.array(counted, pa.binary())], ["doc_id", "ids", "counts"])

        for batch in batches:
            for first, last, raw, offsets in text_blocks(batch.column("text"), 1 << 20):
                coded = list(encoder.encode([raw[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]))
                ids = np.frombuffer(b"".join(coded), "<u4")
                own = np.bincount(ids, minlength=end_id + 1)
                counts = np.pad(counts, (0, max(0, len(own) - len(counts))))
                counts[:len(own)] += own
                counts[end_id] += len(coded)
                narrow, ends = ids.astype(width).tobytes(), (np.cumsum([0, *map(len, coded)]) // 4 * int(width[-1])).tolist()
                end = np.array(end_id, width).tobytes()
                yield out(batch.column("doc_id").slice(first, last - first), [narrow[a:b] + end for a, b in zip(ends[:-1], ends[1:])], [None] * len(coded))
        yield out(pa.nulls(1, pa.int64()), [None], [counts.astype("<i8").tobytes()])
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for counted in batch.column("counts"):
            own = np.frombuffer(counted.as_py(), "<i8")
            totals = np.pad(totals, (0, max(0, len(own) - len(totals))))
            totals[:len(own)] += own
    ids = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "n"])


def _write_frames(lengths: np.ndarray, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, _), size_of = canonical_codes(lengths), int(width[-1])
        shard, first, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def frame() -> pa.RecordBatch:
            bits, checkpoints = encode_bits(np.frombuffer(b"".join([ids for _, ids in waiting]), width), lengths, codes)
            row = [shard, first, [doc_id for doc_id, _ in waiting], [len(ids) // size_of for _, ids in waiting], checkpoints, bits]
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              ["shard", "first", "doc_ids", "n_tokens", "checkpoints", "bits"])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                waiting.append((doc_id, ids.as_py()))
                size += len(waiting[-1][1]) // size_of
                if size >= FRAME:
                    yield frame()
                    first, waiting, size = first + size, [], 0
        if waiting:
            yield frame()
    return run


def _read_frames(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                sizes = np.array(row["n_tokens"], np.int64)
                ids = decoder.decode(row["bits"], row["checkpoints"], int(sizes.sum()))
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), row["shard"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first"] + ends - sizes), pa.array(sizes),
                     pa.array([raw[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    ["shard", "doc_id", "before", "n_tokens", "ids"])
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Tokenise documents (doc_id, text) and write their ids to a new ``folder``, in ascending order of doc_id.

    ``end_id`` follows each document, so a null or empty text gives that one id.  Repeated rows are documents of their own,
    and rows without a doc_id come first.  An empty table gives files without documents.  Texts of any length stay whole,
    each in one frame.  Further columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    scratch = Scratch(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = "<u2" if max([end_id, *Tokenizer.from_str(tokenizer_json).get_vocab(True).values()]) < 1 << 16 else "<u4"
    coded = scratch.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                          .mapInArrow(_tokenise(tokenizer_json, end_id, width), "doc_id long, ids binary, counts binary"))
    # At most one row per id of the vocabulary.
    counts = (coded.where("counts is not null").select("counts").mapInArrow(_add_counts, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = code_lengths(totals)
    ordered = coded.where("counts is null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_write_frames(lengths, width), FRAMES).write.parquet(f"{folder}/frames")
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, length int").coalesce(1).write.parquet(f"{folder}/lengths")
    (spark.read.parquet(f"{folder}/frames").select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
     .groupBy("shard").agg(F.sum("n").alias("n_tokens")).coalesce(1).write.parquet(f"{folder}/shards"))
    scratch.clear()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    rows = spark.read.parquet(f"{folder}/lengths").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        lengths[r["id"]] = r["length"]
    starts, before = [], 0
    for r in spark.read.parquet(f"{folder}/shards").orderBy("shard").collect():  # one row per file
        starts.append((r["shard"], before))
        before += r["n_tokens"]
    documents = spark.read.parquet(f"{folder}/frames").mapInArrow(_read_frames(lengths), DOCUMENTS)
    return (documents.join(F.broadcast(spark.createDataFrame(starts, "shard int, ahead long")), "shard")
            .select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids"))
