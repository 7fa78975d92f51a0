"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents, in a shuffled order that depends on their ids alone, form one
stream of words, read again from its start when it ends, and cut into blocks of equal
length.  Slot ``i`` of the schedule goes to the source whose share of the unit interval
holds the fractional part of ``i`` times the golden ratio, so every stretch of the
schedule, short or long, is close to the target weights.  The ``r``-th slot of a source
takes its ``r``-th block, until the source has given its target.

Positions and ranks are running sums in two steps (over ranges, then inside them), so no
task holds a whole source.  Null texts have no words; a null source is a source of its
own; repeated rows each give their words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
EPOCHS = 3
RANGES = 4096
CELLS = 1024
GOLDEN = (5**0.5 - 1) / 2
#: The fractional part of 2^20 times the golden ratio, so large slot numbers lose no digits.
GOLDEN_HIGH = (1 << 20) * 6180339887498948482 % 10**19 / 10**19


def measured(docs: DataFrame, *keys: str) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``keys``; ``stream`` is the source as a key without nulls."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stream"), *keys)


def targets(sizes: DataFrame, weight: Callable[[Column], Column], epochs: int = EPOCHS) -> DataFrame:
    """Each source's size and target words; the targets share the size of all sources.

    ``weight`` maps a source's place (from 0, in code point order, null last) to its
    weight.  No target exceeds ``epochs`` times its source; the excess goes to the others by
    weight.  Sources are few beside documents, so they are ordered in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    by_place = everything.orderBy(F.asc_nulls_last("source"))
    sources = sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight(F.row_number().over(by_place) - 1).cast("double"))
    sources = sources.withColumn("cap", F.col("source_size") * float(epochs))
    # A source is full when filling all up to its own level needs no more than there is.
    level = F.col("cap") / F.col("weight")
    filling = everything.orderBy(level, F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    needed = F.sum("cap").over(filling) + level * (weights - F.sum("weight").over(filling))
    sources = sources.withColumns({"total": total, "full": needed <= total})
    spare = lambda c: F.sum(F.when(F.col("full"), F.col(c)).otherwise(0)).over(everything)
    rest = F.greatest(weights - spare("weight"), F.lit(1e-9))
    share = (F.col("total") - spare("cap")) / rest * F.col("weight")
    sources = sources.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", share)))
    upto = F.sum("target").over(by_place.rowsBetween(Window.unboundedPreceding, 0)) / F.greatest(F.sum("target").over(everything), F.lit(1.0))
    return sources.withColumns({"high": upto, "low": upto - F.col("target") / F.greatest(F.sum("target").over(everything), F.lit(1.0))}).select(
        "stream", "source_size", "target", "total", "low", "high"
    )


def _running(rows: DataFrame, size: Column, order: list[Column | str]) -> DataFrame:
    """``rows`` with ``start``: the sum of ``size`` over earlier rows of the stream."""
    inside = Window.partitionBy("stream", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("stream").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("stream", "range").agg(F.sum(size).alias("all"))
    sums = sums.select("stream", "range", F.coalesce(F.sum("all").over(above), F.lit(0)).alias("base"))
    placed = rows.withColumns({"at": F.coalesce(F.sum(size).over(inside), F.lit(0)), "row": F.count(F.lit(1)).over(inside)})
    return placed.join(sums, ["stream", "range"]).withColumn("start", F.col("base") + F.col("at")).drop("base", "at")


def schedule(sources: DataFrame, words: int, block: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``stream`` and ``rank``: which source each slot reads, and which of its blocks.

    The schedule runs a quarter beyond the words wanted, and ``mix`` leaves the slots of
    sources that are done unused.  Blocks that a source still lacks for its target, as a
    small one may, get slots of their own after the others.
    """
    slots = words * 5 // (4 * block) + 256
    high, low = F.shiftright("slot", 20), F.col("slot").bitwiseAND(F.lit((1 << 20) - 1))
    point = (high * GOLDEN_HIGH + low * GOLDEN) % 1.0
    points = sources.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
    cell = lambda c: F.least(F.floor(c * CELLS), F.lit(CELLS - 1))
    shares = sources.where("target > 0").select("stream", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    dealt = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where("point >= low and point < high")
    ranged = dealt.select("slot", "stream", F.floor(F.col("slot") / F.lit(max(slots / RANGES, 1.0))).alias("range"))
    ranked = _running(ranged, F.lit(1), ["slot"]).select("slot", "stream", F.col("start").alias("rank"))
    lacking = sources.join(dealt.groupBy("stream").agg(F.count("*").alias("got")), "stream", "left")
    lacking = lacking.select("stream", F.coalesce("got", F.lit(0)).alias("got"), F.ceil(F.col("target") / block).alias("wanted")).where("got < wanted")
    before = F.sum(F.col("wanted") - F.col("got")).over(Window.partitionBy(F.lit(0)).orderBy("stream").rowsBetween(Window.unboundedPreceding, -1))
    lacking = lacking.withColumn("slot", slots + F.coalesce(before, F.lit(0)) - F.col("got"))
    added = lacking.select("slot", "stream", F.explode(F.sequence("got", F.col("wanted") - 1)).alias("rank"))
    return ranked.unionByName(added.withColumn("slot", F.col("slot") + F.col("rank")))


def mix(sizes: DataFrame, sources: DataFrame, *keys: str, block: int = BLOCK_WORDS, epochs: int = EPOCHS) -> DataFrame:
    """The training order: which words of which document each slot takes.

    One row per document and slot with ``slot``, ``doc_id``, ``from`` (where this reading of
    the document starts in its stream), ``first_word`` (from 0) and ``words``; a document that isn't taken has one row without a slot.  ``sizes`` comes
    from ``measured`` and ``sources`` from ``targets``.  ``stream``, ``range`` and ``row``
    tell rows with the same id apart, as do ``keys``, further columns of ``sizes``.
    """
    mixed = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("order"))
    rows = sizes.withColumn("order", mixed).withColumn("range", F.floor(F.col("order") / (2**64 // RANGES)))
    placed = _running(rows, F.col("size"), ["order", "doc_id", "size", *keys]).join(sources, "stream")
    words = (sources.agg(F.first("total")).first()[0] or 0)
    again = F.explode_outer(F.filter(F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), lambda e: e * F.col("source_size") + F.col("start")), lambda at: (at < F.col("target")) & (F.col("size") > 0)))
    copies = placed.select("stream", "range", "row", "doc_id", "size", "source_size", "target", again.alias("from"), *keys)
    to = F.least(F.col("from") + F.col("size"), F.floor(F.col("target")))
    blocks = F.sequence(F.floor(F.col("from") / block), F.floor(F.greatest(to - 1, F.col("from")) / block))
    cut = copies.withColumn("to", to).withColumn("rank", F.explode_outer(blocks))
    slots = schedule(sources, words, block)
    pieces = cut.join(slots, ["stream", "rank"], "left")
    first = F.greatest(F.col("from"), F.col("rank") * block)
    taken = F.when(F.col("slot").isNotNull(), F.greatest(F.least(F.col("to"), (F.col("rank") + 1) * block) - first, F.lit(0)))
    return pieces.select(
        "slot", "stream", "range", "row", "doc_id", "size", "source_size", "target", "from", (first - F.col("from")).alias("first_word"), F.coalesce(taken, F.lit(0)).cast("long").alias("words"), *keys
    )


def ordered(docs: DataFrame, *keys: str, weight: Callable[[Column], Column] = lambda place: place % 3 + 1) -> DataFrame:
    """The training order of ``docs``, as ``mix`` gives it."""
    sizes = materialize(measured(docs, *keys), "sizes")
    return mix(sizes, materialize(targets(sizes, weight), "sources"), *keys)


def taken(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, with its source's target."""
    kept = ["doc_id", "size", "source_size", "target"]
    return ordered(docs).groupBy("stream", "range", "row", *kept).agg(F.sum("words").alias("taken")).select(*kept, "taken")
