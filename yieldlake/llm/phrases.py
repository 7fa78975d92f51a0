"""Collocations: words that stand together far more often than their own counts suggest.

1. Texts are cut into pieces at punctuation and line ends, and pieces into words.  Slices of
   texts become number sequences, each with its own word list, so that a word travels once
   a slice instead of once an occurrence.
2. Word lists add up to corpus counts per language.  A phrase can't be more frequent than its
   rarest word, so words below the phrase limit get no number and end every phrase.
3. Pairs and triples of word numbers are counted in quotient filters (see ``quotient``):
   first all texts of a task in one filter, then, cut into ranges of quotients, those of all tasks.
   Permuted keys fall evenly into the ranges, however common a phrase is.
4. Phrases meet the counts of their parts.  The commonest parts are sent to the phrases.

A word holds at most a tenth of its count in frequent phrases of one length, and a language's best phrases are
picked before they are gathered, so no language or word fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.ranking import row_numbers
from yieldlake.llm import quotient as Q
from yieldlake.llm import text as T
from yieldlake.llm.lookup import attach
from yieldlake.sources.store import materialize

LEAST, BEST, COVER_PERCENT = 10, 2000, 50
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[list(b" \t")] = True
#: Bytes of text in one sequence, keys a task holds before it hands on its filter, and words per range of quotients.
SLICE, HELD, SHARD_WORDS = 1 << 22, 1 << 20, 1 << 20
#: A part is common if it makes up this share of all words, so there are at most a thousand.
COMMON = 0.001


def sequence(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The words of a slice as numbers from 1, with a 0 between pieces, and its word list.

    ``group`` tells the language of each text; equal words of two languages are two entries.
    The list comes as words, groups and counts.
    """
    data = T.LOWER[data]
    starts, ends, owner = T.words(data, offsets, WORD_ENDS)
    edges = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    letters = np.ascontiguousarray(data[~WORD_ENDS[data]])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    kinds = len(words.dictionary)
    found, codes, counts = np.unique(group[owner] * max(kinds, 1) + words.indices.to_numpy(), return_inverse=True, return_counts=True)
    piece = np.cumsum(PIECE_ENDS[data])[starts] if len(starts) else starts
    breaks = np.flatnonzero((piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])) + 1
    codes = np.insert(codes.astype(np.int32) + 1, breaks, 0)
    return codes, words.dictionary.take(pa.array(found % max(kinds, 1))), found // max(kinds, 1), counts


def sequences(docs: DataFrame) -> DataFrame:
    """One row per slice of texts: ``codes`` and the word list ``words`` of (lang, word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            groups = langs.indices.to_numpy().astype(np.int64)
            for first, end, data, offsets in T.chunks(batch.column(1), SLICE):
                codes, words, group, counts = sequence(data, offsets, groups[first:end])
                fields = [langs.dictionary.take(pa.array(group)), words.cast(pa.string()), pa.array(counts)]
                listed = pa.StructArray.from_arrays(fields, ["lang", "word", "n"])
                whole = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)
                yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()]), whole], ["codes", "words"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "codes binary, words array<struct<lang: string, word: string, n: long>>")


def filters(numbered: DataFrame, shards: int, bits: int) -> DataFrame:
    """Quotient filters of ``numbered`` slices (``codes``, and ``known``: places and ids of their frequent words)."""

    def packed(held: list[Q.Filter]) -> pa.RecordBatch:
        rows = [(shard, *Q.pack(part)) for shard, part in Q.parts(Q.merged(held, bits), shards, bits)]
        shard, *columns = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["shard", "gaps", "remainders", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Q.EMPTY]
        for batch in batches:
            for i in range(len(batch)):
                codes = np.frombuffer(batch.column(0)[i].as_py(), np.int32)
                known = batch.column(1).slice(i, 1).flatten()
                ids = np.zeros(codes.max(initial=0) + 1, np.uint32)
                ids[known.field(0).to_numpy() + 1] = known.field(1).to_numpy()
                held.append(Q.counted(ids[codes], bits))
                if sum(len(f.counts) for f in held) > HELD:
                    yield packed(held)
                    held = [Q.EMPTY]
        yield packed(held)

    return numbered.select("codes", "known").mapInArrow(run, "shard long, gaps binary, remainders binary, counts binary")


def totals(packed: DataFrame, least: int, bits: int) -> DataFrame:
    """Frequent word sequences (``first``, ``second``, ``third`` or 0) and their corpus counts ``a``."""

    def frequent(filters: list[Q.Filter]) -> pa.RecordBatch:
        whole = Q.merged(filters, bits)
        often = np.flatnonzero(whole.counts >= np.uint64(least))
        words = Q.restored(whole.quotients[often], whole.remainders[often], bits)
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (*words, whole.counts[often])], ["first", "second", "third", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, waiting = None, [Q.EMPTY], 0
        for batch in batches:
            for i, at in enumerate(batch.column(0).to_pylist()):
                if at != shard:
                    yield frequent(held)
                    shard, held, waiting = at, [Q.EMPTY], 0
                held.append(Q.unpack(*(batch.column(c)[i].as_py() for c in (1, 2, 3))))
                waiting += len(held[-1].counts)
                # What waits is merged once it outgrows what has been merged before.
                if waiting > max(len(held[0].counts), HELD):
                    held, waiting = [Q.merged(held, bits)], 0
        yield frequent(held)

    return packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "first long, second long, third long, a long")


def _score(whole: str, left: str, right: str) -> Column:
    """A million times the squared count over the product of the parts' counts, rounded down, exact to 10^16 occurrences."""
    a, l, r = (f"cast({c} as decimal(16, 0))" for c in (whole, left, right))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({l} * {r})")


def _cut(left: str, right: str) -> Column:
    return F.struct(_score("a", left, right).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))


def scored(grams: DataFrame, words: DataFrame, common: int) -> DataFrame:
    """Pairs and triples with ``lang``, ``score``, ``l`` and ``r``, less the pairs that a triple mostly covers.

    ``words`` has ``id``, ``lang`` and ``f``; parts counted ``common`` times or more are sent to the phrases.
    """
    part = lambda key, count: words.select(F.col("id").alias(key), F.col("f").alias(count))
    pairs = grams.where("third = 0").select("first", "second", "a")
    pairs = attach(pairs, words.select(F.col("id").alias("first"), "lang", F.col("f").alias("f1")), ["first"], F.col("f1") >= common)
    pairs = materialize(attach(pairs, part("second", "f2"), ["second"], F.col("f2") >= common), "pairs")
    heads = pairs.select("first", "second", "lang", F.col("a").alias("a12"), "f1")
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("a23"), F.col("f2").alias("f3"))
    triples = attach(grams.where("third > 0"), heads, ["first", "second"], F.col("a12") >= common)
    triples = materialize(attach(triples, tails, ["second", "third"], F.col("a23") >= common), "triples")

    inside = F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second"))))
    covers = triples.select(inside.alias("pair"), "a").groupBy("pair").agg(F.max("a").alias("longest")).select("pair.*", "longest")
    left = pairs.join(covers, ["first", "second"], "left").where(f"longest is null or 100 * longest < {COVER_PERCENT} * a")
    # The first cut wins unless the second scores lower.
    one, two = _cut("f1", "a23"), _cut("a12", "f3")
    best = F.when(two["score"] < one["score"], two).otherwise(one)
    shape = ["lang", "first", "second", "third", "a", "cut.*"]
    return left.select("*", F.lit(0).cast("long").alias("third"), _cut("f1", "f2").alias("cut")).select(*shape).unionByName(
        triples.select("*", best.alias("cut")).select(*shape)
    )


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of two and three words that occur ``least`` times or more.

    Cutting a phrase in two parts counted ``l`` and ``r`` scores floor(10^6 a^2 / (l r)), where ``a`` counts
    the phrase itself; its lowest-scoring cut counts, the earlier one on a tie.  Pairs inside a triple that is at least half
    as frequent are left out.  Phrases rank by score, count, then bytes; ``n`` is the language's number of words.

    A null ``lang`` is the language ``und``; null and empty texts hold no words.  Repeated rows count each time, and
    other columns of ``docs``, ids included, play no part.
    """
    slices = materialize(sequences(docs).withColumn("slice", F.monotonically_increasing_id()), "sequences")
    listed = slices.select("slice", F.posexplode("words").alias("place", "entry")).select("slice", "place", "entry.*")
    counts = materialize(listed.groupBy("lang", "word").agg(F.sum("n").alias("f")), "words")
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    words = materialize(row_numbers(counts.where(F.col("f") >= least), ["lang", "word"], "id").withColumn("id", F.col("id").cast("long")), "vocabulary")
    total = counts.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]

    known = listed.join(words, ["lang", "word"]).groupBy("slice").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    bits = max(words.count().bit_length(), 1)
    shards = min(1 + total // SHARD_WORDS, 1 << bits)
    packed = filters(slices.select("slice", "codes").join(known, "slice"), shards, bits)
    grams = materialize(totals(packed, least, bits), "grams")
    phrases = materialize(scored(grams, words, max(int(total * COMMON), 1)), "phrases")

    order = [F.desc("score"), F.desc("a")]
    top = phrases.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= best)
    for key in ("first", "second", "third"):
        top = top.join(words.select(F.col("id").alias(key), F.col("word").alias(f"{key}_word")), key, "left")
    top = top.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    top = top.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
