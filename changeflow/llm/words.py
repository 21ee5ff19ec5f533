"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of characters other than the six ASCII blanks; A-Z count as a-z.  Texts are
read straight from Arrow's buffers, a bounded number of bytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 18

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(20_240_602).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for radix in (_RADIX, _RADIX_INVERSE):
            steps = np.full(max(n, BLOCK_BYTES + 1), radix, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers


def _hash_block(raw: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of a byte block; ``breaks`` are positions where a text begins."""
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = blank[:-1]
    edge[breaks] = True
    starts = np.flatnonzero(edge[:-1] & ~blank)
    edge[1:-1] = blank[1:]
    edge[breaks] = True
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = _powers_upto(len(raw) + 1)
    lower = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[lower] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts, and where each text's words begin (one more entry than texts).

    ``raw`` holds the UTF-8 bytes, ``offsets`` the start of each text and the end of the last.
    Long stretches are cut at blanks, so memory stays bounded for texts of any length.
    """
    hashes, places, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(end, at + BLOCK_BYTES)
        while stop < end:
            blanks = np.flatnonzero(np.isin(raw[at:stop], (32, 9, 10, 11, 12, 13)))
            if len(blanks):
                stop = at + int(blanks[-1]) + 1
                break
            stop = min(end, stop + BLOCK_BYTES)
        inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        found, starts = _hash_block(raw[at:stop], inside)
        hashes.append(found)
        places.append(starts + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, repeats included, and where each text's begin.

    A text with fewer words gives its whole sequence as one shingle; a text without words gives none.
    """
    counts = np.diff(bounds)
    full = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(full) else 0):
        full += words[i:i + len(full)] * _PLACES[i]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(made)))
    index = np.arange(begins[-1]) - np.repeat(begins[:-1] - bounds[:-1], made)
    out = np.zeros(len(index), np.uint64)
    whole = np.repeat(counts >= size, made)
    out[whole] = full[index[whole]]
    for n in range(1, size):
        texts = np.flatnonzero(counts == n)
        for i in range(n):
            out[begins[texts]] += words[bounds[texts] + i] * _PLACES[i]
        out[begins[texts]] += np.uint64(n)
    return mix(out), begins


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts of about ``block_bytes``: first and last row, the bytes and the offsets.  Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(len(column), max(last, first + 1))
        yield first, last, raw, offsets[first:last + 1]
        first = last


def with_text_column(docs: DataFrame, compute: Callable[[pa.Array], list], name: str, kind: str, keep_text: bool) -> DataFrame:
    """``docs`` with a column ``name`` of SQL type ``kind`` that ``compute`` makes from each batch of ``text``.

    All other columns stay, ``text`` only if asked for; one called ``name`` is overwritten.
    """
    docs = docs.drop(name).withColumn("text", F.col("text").cast("string"))
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    arrow = {"double": pa.float64(), "binary": pa.binary()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(compute(batch.column("text")), arrow)
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [made], [f.name for f in kept] + [name])

    return docs.mapInArrow(run, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} {kind}"]))
