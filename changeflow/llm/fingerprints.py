"""Document fingerprints by consistent weighted sampling.

A text's terms are its five-word shingles, weighted by how often they occur.  Each sample of a fingerprint picks one
term and a level of its weight from gamma-distributed random numbers that depend on the term alone.  Two texts pick the same with a
probability equal to their generalised Jaccard similarity, sum(min) / sum(max) over the weights, so the share of equal samples estimates it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import hash_shingles, hash_words, mix, text_blocks, with_text_column

SHINGLE_WORDS = 5
SAMPLES = 64
#: Terms share this many rows of random numbers; which of two terms in a row wins is settled by their hashes.
RANDOM_ROWS = 1 << 14

_rng = np.random.default_rng(99)
_RATE = _rng.gamma(2.0, 1.0, (RANDOM_ROWS, SAMPLES))
_SHIFT = _rng.random((RANDOM_ROWS, SAMPLES))
_LOG_COST = np.log(_rng.gamma(2.0, 1.0, (RANDOM_ROWS, SAMPLES)))
#: The log of the cost of a term that occurs once: its level is 0.
_SINGLE = (_LOG_COST + _RATE * (_SHIFT - 1)).astype(np.float32)


def _samples(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fingerprint of one text from its distinct terms, sorted, and their counts."""
    rows = (terms & np.uint64(RANDOM_ROWS - 1)).astype(np.int64)
    best, level, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.int64), np.zeros(SAMPLES, np.uint64)
    for first in range(0, len(terms), 4096):
        own = slice(first, first + 4096)
        cost = _SINGLE[rows[own]]
        levels = None
        if counts[own].max() > 1:
            often = np.flatnonzero(counts[own] > 1)
            at = rows[own][often]
            up = np.floor(np.log(counts[own][often])[:, None] / _RATE[at] + _SHIFT[at])
            cost[often] = _LOG_COST[at] - _RATE[at] * (up - _SHIFT[at] + 1)
            levels = (often, up)
        pick = cost.argmin(0)
        lowest = cost[pick, np.arange(SAMPLES)]
        better = lowest < best
        best[better] = lowest[better]
        chosen[better] = terms[own][pick[better]]
        level[better] = 0
        if levels is not None:
            place = np.full(len(cost), -1)
            place[levels[0]] = np.arange(len(levels[0]))
            many = better & (place[pick] >= 0)
            level[many] = levels[1][place[pick[many]], np.flatnonzero(many)]
    return mix(chosen ^ mix(level.view(np.uint64) + np.uint64(1))).astype(np.uint32)


def _fingerprints(texts: pa.Array) -> list[bytes]:
    made = []
    for _, _, raw, offsets in text_blocks(texts):
        shingles, begins = hash_shingles(*hash_words(raw, offsets), SHINGLE_WORDS)
        for a, b in zip(begins[:-1], begins[1:]):
            made.append(_samples(*np.unique(shingles[a:b], return_counts=True)).tobytes() if b > a else b"")
    return made


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``text`` replaced by its ``fingerprint``: ``SAMPLES`` 32-bit samples as bytes.

    Equal texts have equal fingerprints.  A text without words, null included, has an empty one.  All other columns
    stay, except one called ``fingerprint``, which is overwritten.
    """
    return with_text_column(docs, _fingerprints, "fingerprint", "binary", keep_text=False)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; two empty ones are alike, an empty and a full one aren't."""
    equal = F.aggregate(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(a, 4 * i + 1, F.lit(4)) == F.substring(b, 4 * i + 1, F.lit(4)), 1).otherwise(0))
    return F.when(F.length(a) != F.length(b), 0.0).when(F.length(a) == 0, 1.0).otherwise(equal / F.lit(float(SAMPLES)))
