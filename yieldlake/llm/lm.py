"""Scoring whole documents with a recurrent language model and corpus-wide word counts.

Tokens are lower-cased words and one end for each text.  Every token belongs to a unit: the
most frequent tokens are units of their own, all others share one by their first letters.
A recurrent network predicts units from everything before them in the text; within a
unit, a word has its smoothed share of the counts, where all words that training never
showed count as one.  The product is a probability over all texts.

* Counts are taken over all training texts and stay a distributed table.  Only the most
  frequent words, a bounded list, are sent to every task; rarer ones are looked up by a
  join, which no single word can dominate.
* The network starts from a bounded sample, then each partition goes on training on all
  its texts, and the weights are averaged by tokens.

Null and empty texts consist of the end alone.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import gru
from yieldlake.llm import text as T
from yieldlake.sources.store import materialize

#: Tokens with a unit of their own, and words whose counts every task gets.
OWN_UNITS, HEAD_WORDS = 128, 1 << 17
#: Texts of the first fit, and bytes of text that run side by side.
FIRST_TEXTS, TOGETHER = 1_000, 1 << 23
END = np.uint64(1)
SMOOTH = 0.5


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with each text's end, the unit that each shares by first letters, and token counts."""
    starts, ends, owner = T.words(data, offsets)
    prefix = T.prefixes(T.LOWER[data])
    hashes = T.mix(T.spans(prefix, starts, ends) + (ends - starts).astype(np.uint64))
    letters = T.mix(T.spans(prefix, starts, np.minimum(starts + 2, ends)))
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    last = np.cumsum(counts)
    shared = (letters >> np.uint64(32)).astype(np.int64) % (gru.UNITS - OWN_UNITS) + OWN_UNITS
    return np.insert(hashes, last, END), np.insert(shared, last, OWN_UNITS), counts + 1


def _count(texts: DataFrame) -> DataFrame:
    """``word``, ``shared`` unit and ``count`` of all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in T.chunks(batch.column(0), TOGETHER):
                hashes, shared, _ = tokens(data, offsets)
                words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shared[first].astype(np.int32)), pa.array(counts.astype(np.int64))], ["word", "shared", "count"])

    found = texts.select("text").mapInArrow(run, "word long, shared int, count long")
    return found.groupBy("word", "shared").agg(F.sum("count").alias("count"))


@dataclass
class Model:
    """What every task needs: frequent words with counts, units, and the network."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    order: np.ndarray
    inside: np.ndarray
    total: int
    distinct: int
    weights: dict[str, np.ndarray]

    def units(self, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's unit, its count (-1: not among the frequent words), and whether the unit is its own."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        counts = np.where(known, self.counts[at], -1) if len(self.words) else np.full(len(hashes), -1)
        own = np.where(known, self.own[at], -1) if len(self.words) else np.full(len(hashes), -1)
        return self.order[np.where(own >= 0, own, shared)], counts, own >= 0

    @property
    def end(self) -> int:
        return int(self.units(np.array([END]), np.array([OWN_UNITS]))[0][0])


def _frequent(vocabulary: DataFrame) -> DataFrame:
    """The most frequent words, ``HEAD_WORDS`` at most: all whose count reaches a common level.

    Levels are sixteenths of a power of two, so their number stays small for any corpus.
    """
    level = F.floor(F.log2("count") * 16)
    sizes = sorted(((r.level, r.n) for r in vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect()), reverse=True)
    words = np.cumsum([n for _, n in sizes])
    reached = [at for (at, _), n in zip(sizes, words, strict=True) if n <= HEAD_WORDS]
    return vocabulary.where(level >= reached[-1]) if reached else vocabulary.limit(0)


def learn(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``text``s, and the table of all word counts."""
    vocabulary = materialize(_count(texts), "words")
    head = _frequent(vocabulary).toPandas().sort_values(["count", "word"], ascending=[False, True])
    words, counts = head["word"].to_numpy(np.int64).view(np.uint64), head["count"].to_numpy(np.int64)
    own = np.where(np.arange(len(words)) < OWN_UNITS, np.arange(len(words)), -1)
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    size, kinds = np.zeros(gru.UNITS), np.zeros(gru.UNITS)
    for row in vocabulary.groupBy("shared").agg(F.sum("count").alias("size"), F.count("*").alias("kinds")).collect():
        size[row.shared], kinds[row.shared] = row["size"], row.kinds
    for unit, (shared, count) in enumerate(zip(head["shared"][:OWN_UNITS], counts, strict=False)):
        size[shared], kinds[shared], size[unit] = size[shared] - count, kinds[shared] - 1, count
    by_word = np.argsort(words)
    order = np.empty(gru.UNITS, np.int64)
    order[np.argsort(-size, kind="stable")] = np.arange(gru.UNITS)
    inside = np.empty(gru.UNITS)
    inside[order] = np.log10(size + SMOOTH * (kinds + 1))
    model = Model(words[by_word], counts[by_word], own[by_word], order, inside, total, distinct, gru.start())
    model.weights = _train(texts, model)
    return model, vocabulary


def _fit(trainer: gru.Trainer, model: Model, column: pa.Array) -> int:
    seen = 0
    for _, _, data, offsets in T.chunks(column, TOGETHER):
        hashes, shared, counts = tokens(data, offsets)
        trainer.learn(model.units(hashes, shared)[0], counts, model.end)
        seen += len(hashes)
    return seen


def _first_texts(texts: DataFrame) -> list[str]:
    """``FIRST_TEXTS`` different texts at most, those of lowest hash.

    The hashes are cut first, so that tasks send no texts to the driver but the chosen ones.
    """
    placed = texts.where("text is not null").select(F.xxhash64("text").alias("place"), "text")
    lowest = placed.select("place").distinct().orderBy("place").limit(FIRST_TEXTS)
    last = lowest.agg(F.max("place")).first()[0]
    chosen = placed.where(F.col("place") <= F.lit(last)).dropDuplicates(["text"]).collect()
    return [r.text for r in sorted(chosen)]


def _train(texts: DataFrame, model: Model) -> dict[str, np.ndarray]:
    trainer = gru.Trainer(model.weights, 0.01)
    sample = pa.array(_first_texts(texts), pa.string())
    for _ in range(3):
        _fit(trainer, model, sample)
    model.weights = trainer.w
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        trainer = gru.Trainer(model.weights, 0.003)
        seen = sum(_fit(trainer, model, batch.column(0)) for batch in batches)
        if seen:
            values = gru.flat(trainer.w).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), seen))], ["at", "value", "seen"])

    trained = texts.select("text").mapInArrow(run, "at long, value double, seen long")
    mean = trained.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("at")
    return gru.shaped(mean["value"].to_numpy()) if len(mean) else model.weights


def score(docs: DataFrame, model: Model, vocabulary: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of its
    tokens drawn independently by their smoothed counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(1), TOGETHER):
                hashes, letters, lengths = tokens(data, offsets)
                units, counts, own = model.units(hashes, letters)
                text = np.repeat(np.arange(len(lengths)), lengths)
                add = lambda values: np.bincount(text, values, len(lengths))
                frequent = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + SMOOTH), 0.0)
                network = gru.likelihood(model.weights, units, lengths, model.end) / np.log(10) - np.where(own, 0.0, model.inside[units])
                rare = counts < 0
                cuts = np.r_[0, np.cumsum(add(rare))].astype(np.int32)
                rarer = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64)))
                known = (add(counts > 0)).astype(np.int64)
                columns = [lengths.astype(np.int64), known, add(frequent), add(network + np.where(own, 0.0, frequent))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *map(pa.array, columns), rarer], ["doc_id", "n_tokens", "known", "frequent", "network", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, known long, frequent double, network double, rare array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    looked = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.select("word", "count"), "word", "left")
    share = F.log10(F.coalesce("count", F.lit(0)) + SMOOTH)
    rare = looked.groupBy("row").agg(F.sum(share).alias("rarer"), F.count("count").alias("found"))
    rarer: Column = F.coalesce("rarer", F.lit(0.0))
    whole = float(np.log10(model.total + SMOOTH * (model.distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("frequent") + rarer - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("network") + rarer).alias("score"),
    )
