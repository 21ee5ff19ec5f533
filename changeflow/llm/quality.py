"""A text quality classifier: support vectors on n-gram indicators scaled by naive Bayes.

A text's features say which byte trigrams it holds, and in which band its length and its share of distinct
words lie.  Each feature is scaled by the log ratio of how often good and bad texts have it.  A linear hinge-loss
model is fitted to that by dual coordinate descent, and its margins are turned into probabilities on rows it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_words, text_blocks, with_text_column

TRIGRAM_BITS = 17
BANDS = 16
FEATURES = (1 << TRIGRAM_BITS) + 2 * BANDS
#: Labelled texts that a model is fitted to, at most.  The weights hardly change beyond a few thousand.
TRAINING_TEXTS = 8000


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted feature numbers of each text."""
    seen = np.zeros(FEATURES, bool)
    for _, _, raw, offsets in text_blocks(column):
        start = offsets[0]
        own = raw[start:offsets[-1]].astype(np.uint32)
        grams = (own[:-2] | own[1:-1] << 8 | own[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIGRAM_BITS)
        words, bounds = hash_words(raw, offsets)
        for i in range(len(offsets) - 1):
            a, b = offsets[i] - start, offsets[i + 1] - start
            some = words[bounds[i]:bounds[i + 1]]
            share = len(np.unique(some)) / len(some) if len(some) else 0
            seen[grams[a:max(a, b - 2)]] = True
            seen[(1 << TRIGRAM_BITS) + min(BANDS - 1, int(b - a).bit_length())] = True
            seen[(1 << TRIGRAM_BITS) + BANDS + int(share * (BANDS - 1))] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.int32)


@dataclass
class Model:
    """Feature weights, and the line that turns a margin into the log odds of a good text."""

    weights: np.ndarray
    slope: float
    base: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.base, -30, 30))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of the hinge-loss model, one dual variable at a time in random order."""
    weights, dual = np.zeros(FEATURES), np.zeros(len(rows))
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    squares = [max(float(v @ v), 1e-12) for v in values]
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights * scale


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve through the margins, by Newton's method with a weak prior."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - good) + 0.01 * (line - [1, 0]))
        line -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit to feature lists and labels 0 or 1.  With only one of the labels, every score is its share."""
    share = (good.sum() + 1) / (len(good) + 2)
    if len(set(good.tolist())) < 2 or len(rows) < 10:
        return Model(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, FEATURES))
    for r, y in zip(rows, good):
        counts[int(y), r] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs, aside = np.where(good == 1, 1.0, -1.0), np.arange(len(rows)) % 5 == 0
    part = _descend([r for r, a in zip(rows, aside) if not a], signs[~aside], scale)
    margins = np.array([part[r].sum() / np.sqrt(len(r)) for r, a in zip(rows, aside) if a])
    slope, base = _calibrate(margins, good[aside])
    return Model(part, slope, base)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = [r.tobytes() for r in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.binary())], ["good", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Fit to documents (doc_id, text) with labels (doc_id, quality 0 or 1): ``most`` of them, chosen by a hash of the id.

    Labels that are null or neither 0 nor 1 don't count; of several for one document, the highest does.
    """
    labels = (labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("of")).agg(F.max("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("of"), "of").limit(most))
    texts = docs.join(F.broadcast(labels), docs.doc_id == F.col("of")).select("of", "good", F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_features, "good int, features binary").limit(2 * most).collect()
    rows.sort(key=lambda r: (bytes(r["features"]), r["good"]))
    order = np.random.default_rng(1).permutation(len(rows))
    return fit([np.frombuffer(rows[i]["features"], np.int32) for i in order], np.array([rows[i]["good"] for i in order]))


def score_quality(docs: DataFrame, model: Model, keep_text: bool = False) -> DataFrame:
    """``docs`` with a column ``score``: how likely each ``text`` is good, from 0 to 1.

    Null and empty texts are scored by their length alone.  All other columns stay, ``text`` only if asked for; one called
    ``score`` is overwritten.
    """
    def scores(texts: pa.Array) -> list[float]:
        return [model.score(features) for features in text_features(texts)]

    return with_text_column(docs, scores, "score", "double", keep_text)
