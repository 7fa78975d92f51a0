"""Toxic passages as maximum-scoring segments of word log-odds.

Every word weighs the log-odds of appearing in toxic rather than clean documents, under a
Dirichlet prior whose mean is the corpus at large: a word seen in few documents stays near
zero.  Word beginnings are weighed too, and a word takes the strongest weight of its own
and its beginnings', so inflected and compound forms count that no label has shown.  Words
without firm evidence share one slightly negative weight.  A linear-time scan
finds all maximal segments of positive total, the toxic passages, each with its place.

The best segment of a clean document grows with its length and follows an extreme-value
distribution.  A document's evidence is how unlikely its best segment is under that
distribution, turned into a probability by a logistic fit.  Null and empty texts have no
segment and the lowest evidence; repeated rows score alike.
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

#: The most labelled documents that a fit uses; they also bound the words that it weighs.
LABELLED_ROWS = 20_000
PRIOR = 1.0
#: Documents that a word must stand in, and its least log-odds, to weigh on its own.
LEAST_DOCS, LEAST_ODDS = 3, 2.2


#: Lengths in bytes of the word beginnings that are weighed like words.
STEMS = (4, 5, 6, 7)
#: The weight of a word without firm evidence.
REST = -0.1


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings, one row per word, and the word's text number.

    A word shorter than a beginning gives itself there.
    """
    starts, ends, owner = T.words(data, offsets, T.LETTERS_ONLY)
    prefix = T.prefixes(T.LOWER[data])
    whole = T.mix(T.spans(prefix, starts, ends))
    out = [np.where(ends - starts > n, T.mix(T.spans(prefix, starts, np.minimum(starts + n, ends)) + np.uint64(n)), whole) for n in STEMS]
    return np.stack([whole, *out], axis=1), owner


def segments(places: list[int], weights: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, end word, score)``, left to right.

    ``places`` and ``weights`` are the positive words; every other word weighs ``rest`` < 0.
    Each candidate keeps the running total before and after it.  A new one joins back
    to the nearest candidate that starts lower, if that one also ends lower.
    """
    found: list[tuple[int, int, float, float]] = []
    total, seen = 0.0, 0
    for place, weight in zip(places, weights, strict=True):
        total += (place - seen) * rest
        first, end, low, total = place, place + 1, total, total + weight
        seen = end
        behind = len(found) - 1
        while behind >= 0:
            if found[behind][2] >= low:
                behind -= 1
            elif found[behind][3] >= total:
                break
            else:
                first, low = found[behind][0], found[behind][2]
                del found[behind:]
                behind = len(found) - 1
        found.append((first, end, low, total))
    return [(first, end, high - low) for first, end, low, high in found]


@dataclass
class Model:
    """Positive words by hash, the weight of all others, and the calibration."""

    words: np.ndarray
    weights: np.ndarray
    rest: float
    by_length: float = 0.0
    place: float = 0.0
    spread: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
        """The segments of each text and its number of words."""
        hashes, owner = units(data, offsets)
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        out: list[list[tuple[int, int, float]]] = [[] for _ in counts]
        if len(self.words) and len(hashes):
            near = np.zeros(1 << 18, bool)
            near[self.words >> np.uint64(46)] = True
            some = np.flatnonzero(near[hashes >> np.uint64(46)].any(axis=1))
            at = np.minimum(np.searchsorted(self.words, hashes[some]), len(self.words) - 1)
            strongest = np.where(self.words[at] == hashes[some], self.weights[at], 0.0).max(axis=1)
            hits, strongest = some[strongest > 0], strongest[strongest > 0]
            first = np.cumsum(counts) - counts
            cuts = np.searchsorted(owner[hits], np.arange(len(counts) + 1))
            places, weights = (hits - first[owner[hits]]).tolist(), strongest.tolist()
            for i in np.flatnonzero(np.diff(cuts)):
                out[i] = segments(places[cuts[i] : cuts[i + 1]], weights[cuts[i] : cuts[i + 1]], self.rest)
        return out, counts

    def chance(self, best: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of the toxic label from the best segment's score and the text's length."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(best, counts) + self.shift, -40, 40)))

    def evidence(self, best: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How surprising the best segment is, from 0: with ``p`` the chance that a clean text of
        this length scores as high, ``ln(1 - ln p)``."""
        above = (best - self.by_length * np.log1p(counts) - self.place) / self.spread
        below = np.exp(-np.clip(above, -30, 30))
        return np.log1p(np.where(above > 20, above, -np.log(np.maximum(-np.expm1(-below), 1e-300))))

    def calibrate(self, best: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the extreme-value distribution on clean texts, then the logistic on all."""
        clean = toxic == 0
        if clean.sum() < 2 or clean.all():
            return
        # A few clean texts that quote or are mislabelled would widen the fit; they count as the 97th percentile.
        length, usual = np.log1p(counts[clean]), np.minimum(best[clean], np.quantile(best[clean], 0.97))
        self.by_length = max(float(np.cov(length, usual)[0, 1] / max(length.var(), 1e-9)), 0.0)
        left = usual - self.by_length * length
        self.spread = max(float(left.std()) * 6**0.5 / np.pi, 0.1)
        self.place = float(left.mean()) - 0.5772 * self.spread
        x = self.evidence(best, counts)
        centre, scale = x.mean(), x.std() + 1e-9
        z, slope, shift = (x - centre) / scale, 1.0, 0.0
        for _ in range(50):  # Newton steps, slightly ridged since the classes may part cleanly
            p = 1 / (1 + np.exp(-np.clip(slope * z + shift, -40, 40)))
            w = p * (1 - p) + 1e-6
            gradient = np.array([((p - toxic) * z).sum() + 0.01 * slope, (p - toxic).sum()])
            curve = np.array([[(w * z * z).sum() + 0.01, (w * z).sum()], [(w * z).sum(), w.sum()]])
            move = np.linalg.solve(curve, gradient)
            slope, shift = slope - np.clip(move[0], -2, 2), shift - np.clip(move[1], -2, 2)
        self.slope, self.shift = slope / scale, shift - slope * centre / scale


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1; null labels are left out).

    Three quarters of the sample give word counts, the rest the calibration.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample = labelled(docs, marked, rows).select("text", "toxic", part.alias("held")).repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, end, data, offsets in T.chunks(batch.column(0)):
                hashes, owner = units(data, offsets)
                hashes, owner = hashes.ravel(), np.repeat(owner, hashes.shape[1])
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                words, at = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(at, toxic[first:end][owner[new]], len(words)).astype(np.int64)
                both = np.bincount(at, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(both - bad)], ["word", "bad", "good"])

    counted = sample.where("not held").select("text", "toxic").mapInArrow(count, "word long, bad long, good long")
    words = counted.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    texts = {r.toxic: r.n for r in sample.where("not held").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = (texts.get(1, 0) + 0.5) / (sum(texts.values()) + 1)
    odds = F.log((F.col("bad") + PRIOR * share) / (F.col("good") + PRIOR * (1 - share)) * ((1 - share) / share))
    firm = words.where(F.col("bad") >= LEAST_DOCS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
    kept = sorted(((r.word % 2**64, r.odds) for r in firm.collect()))
    model = Model(np.array([w for w, _ in kept], np.uint64), np.array([o for _, o in kept]), REST)
    scored = _best(sample.where("held").select(F.col("toxic").alias("doc_id"), "text"), model).collect()
    sample.unpersist()
    ordered = np.array(sorted((r.best, r.words, r.doc_id) for r in scored)).reshape(-1, 3)
    model.calibrate(ordered[:, 0], ordered[:, 1], ordered[:, 2])
    return model


def _best(docs: DataFrame, model: Model) -> DataFrame:
    """Each text's segments, the best score among them, and the resulting probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    shape = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(1)):
                found, counts = model.passages(data, offsets)
                best = np.array([max((s[2] for s in row), default=0.0) for row in found])
                spans = pa.array([[dict(zip(("first_word", "end_word", "score"), s, strict=True)) for s in row] for row in found], shape)
                columns = [batch.column(0)[first:end], pa.array(counts), pa.array(best), pa.array(model.chance(best, counts)), spans]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "best", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<first_word: long, end_word: long, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, words long, best double, score double, passages {spans}")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``passages`` of every whole text."""
    return _best(docs, model).select("doc_id", "score", "passages")
