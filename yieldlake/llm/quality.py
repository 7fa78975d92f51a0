"""Text quality by ordinal cumulative-link regression on hashed text features.

Graded ratings 0, 1, 2... share one weight vector: a document's level is the mean weight
of its features (words, word endings, and repeats of the word before, hashed), and
ordered thresholds turn the level into the probability of each grade.  The expected grade
ranks documents; the probability of reaching a grade selects them.

Fitting uses a bounded sample of ratings.  Null and empty texts have the level 0 of a text
without features; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import text as T
from yieldlake.llm.sampling import labelled

FEATURE_BITS = 18
#: The most ratings that a fit uses.
RATED_ROWS = 4000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, three for each word, and the number of words of each text."""
    starts, ends, owner = T.words(data, offsets)
    prefix = T.prefixes(data)
    whole = T.spans(prefix, starts, ends)
    ending = T.spans(prefix, np.maximum(starts, ends - 2), ends)
    again = np.zeros(len(starts), np.uint64)
    again[1:] = (whole[1:] == whole[:-1]) & (owner[1:] == owner[:-1])
    hashed = np.stack([T.mix(whole), T.mix(ending ^ T.GRAM), T.mix(again + np.uint64(1))], axis=1)
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.bincount(owner, minlength=len(offsets) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Model:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def levels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hashed, counts = features(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[hashed].sum(axis=1))])
        ends = np.cumsum(counts)
        return (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)

    def reaching(self, levels: np.ndarray) -> np.ndarray:
        """The probability of each grade from 1 up, or a higher one, per text."""
        return _sigmoid(levels[:, None] - self.thresholds[None, :])


def fit(hashed: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 1.0, shrink: float = 1e-7) -> Model:
    """Maximum likelihood by Adam over all rated texts at once."""
    top = max(int(grades.max(initial=0)), 1)
    lengths = np.array([h.size // 3 for h in hashed], np.int64)
    flat = np.concatenate([h.ravel() for h in hashed]) if hashed else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(hashed)), lengths * 3)
    size = 1 << FEATURE_BITS
    cells, at = np.unique(owner * size + flat, return_counts=True)
    owner, flat, share = cells // size, cells % size, at / np.maximum(lengths, 1)[cells // size]
    weights, gaps = np.zeros(size), np.r_[-1.0, np.zeros(top - 1)]
    state = [np.zeros(size + top), np.zeros(size + top)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])
        levels = np.bincount(owner, weights[flat] * share, len(hashed))
        edges = np.c_[np.zeros(len(hashed)), _sigmoid(thresholds[None, :] - levels[:, None]), np.ones(len(hashed))]
        rows = np.arange(len(hashed))
        above, below = edges[rows, grades + 1], edges[rows, grades]
        chance = np.maximum(above - below, 1e-12)
        pull = 1 - above - below  # the derivative of the negative log-likelihood by level
        by_edge = np.zeros((len(hashed), top + 2))
        by_edge[rows, grades + 1] -= above * (1 - above) / chance
        by_edge[rows, grades] += below * (1 - below) / chance
        by_threshold = by_edge[:, 1:-1].sum(axis=0)
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.r_[1.0, np.exp(gaps[1:])]
        slope = np.r_[np.bincount(flat, pull[owner] * share, size) / len(hashed) + shrink * weights, by_gap / len(hashed)]
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights -= rate * move[:size]
        gaps -= 0.05 * move[size:]
    return Model(weights.astype(np.float32), np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])]))


def learn(docs: DataFrame, ratings: DataFrame, rows: int = RATED_ROWS) -> Model:
    """Fit on ``ratings`` (``doc_id``, ``grade`` from 0; null grades are left out)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(0)):
                hashed, counts = features(data, offsets)
                parts = [h.tobytes() for h in np.split(hashed, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), batch.column(1)[first:end]], ["hashed", "grade"])

    rated = ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    found = labelled(docs, rated, rows).select("text", "grade").mapInArrow(run, "hashed binary, grade int").collect()
    found.sort(key=lambda r: (r.grade, bytes(r.hashed)))
    return fit([np.frombuffer(r.hashed, np.int32) for r in found], np.array([r.grade for r in found], np.int64))


def score(docs: DataFrame, model: Model, select: int = 1, above: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every whole text.

    ``tail_probability`` is the chance of grade ``select`` or higher; texts at ``above`` or
    more are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(1)):
                reaching = shared.value.reaching(shared.value.levels(data, offsets))
                tail = reaching[:, select - 1]
                columns = [batch.column(0)[first:end], pa.array(reaching.sum(axis=1)), pa.array(tail), pa.array(tail >= above)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "tail_probability", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_grade double, tail_probability double, kept boolean")


def keep(docs: DataFrame, model: Model, select: int = 1, above: float = 0.5) -> DataFrame:
    """The documents that ``score`` keeps, with all their columns, without a shuffle."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [shared.value.levels(data, offsets) for _, _, data, offsets in T.chunks(batch.column(at))]
            if levels:
                yield batch.filter(pa.array(shared.value.reaching(np.concatenate(levels))[:, select - 1] >= above))

    return docs.mapInArrow(run, docs.schema)
