"""SimHash document fingerprints and search within a Hamming radius.

Each distinct word pair of a text hashes to 128 signed bits and votes on them with the
weight ``1 + ln(occurrences)``; the signs of the sums are the fingerprint, written as 32
hex digits.  Texts that share most of their pairs differ in few bits, and the share of
differing bits estimates the angle between them (``likeness``).

Null and empty texts share the all-zero fingerprint.  Equal texts have equal
fingerprints; letter case A-Z and the amount of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import text as T

BITS = 128


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes per text."""
    out = np.zeros((len(column), BITS // 8), np.uint8)
    for first, end, data, offsets in T.chunks(column):
        terms, owner = T.shingles(*T.word_hashes(T.LOWER[data], offsets), 2)
        cuts = np.searchsorted(owner, np.arange(end - first + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            distinct, counts = np.unique(terms[cuts[i] : cuts[i + 1]], return_counts=True)
            halves = np.stack([distinct, T.mix(distinct ^ T.GRAM)], axis=1)
            votes = np.unpackbits(halves.view(np.uint8), axis=1).astype(np.float32)
            weights = (1 + np.log(counts)).astype(np.float32)
            out[first + i] = np.packbits(weights @ votes > weights.sum() / 2)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine similarity of the texts behind two sets of fingerprints, from 0 to 1."""
    apart = np.unpackbits(a ^ b, axis=1).sum(axis=1)
    return np.maximum(0.0, np.cos(np.pi * apart / BITS))


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [row.tobytes().hex() for row in fingerprints(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints."""
    halves = [
        F.bit_count(F.conv(F.substring(a, at, 16), 16, -10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 16), 16, -10).cast("long")))
        for at in range(1, BITS // 4, 16)
    ]
    return sum(halves[1:], halves[0])


def within(prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs ``left < right`` of different fingerprints at most ``radius`` bits apart.

    Permuted block tables: the bits are cut into ``radius + spare`` blocks, so two such
    fingerprints agree on at least ``spare`` of them.  One table for each choice of
    ``spare`` blocks is keyed by those blocks, and only rows with equal keys are compared.
    Documents with equal fingerprints are one row here, however many they are.
    """
    blocks = radius + spare
    digits = [BITS // 4 * i // blocks + 1 for i in range(blocks + 1)]
    piece = lambda i: F.substring("fingerprint", digits[i], digits[i + 1] - digits[i])
    keys = [F.concat(F.lit(f"{n}:"), *map(piece, chosen)) for n, chosen in enumerate(combinations(range(blocks), spare))]
    table = prints.where("fingerprint is not null").select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    left, right = table.withColumnRenamed("fingerprint", "left"), table.withColumnRenamed("fingerprint", "right")
    pairs = left.join(right, "key").where("left < right")
    return pairs.withColumn("distance", distance(F.col("left"), F.col("right"))).where(F.col("distance") <= radius).select("left", "right", "distance").distinct()


def _beside_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Every document in the id range that holds it, and the first of a range also in the one before.

    Rows come back grouped by range and in id order, so each document stands right before
    its successor; the first document of all also follows the last.  Only the range
    bounds and one id for each range pass through the driver.
    """
    shares = ", ".join(str(i / ranges) for i in range(1, ranges)) or "0.5"
    bounds = docs.agg(F.expr(f"percentile_approx(doc_id, array({shares}), 10000)")).first()[0] or []
    placed = docs.withColumn("range", F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>"), lambda b: b <= F.coalesce("doc_id", F.lit(-(2**63))))))
    firsts = sorted(placed.groupBy("range").agg(F.min("doc_id").alias("doc_id")).collect())
    also = [(row.doc_id, firsts[i - 1].range) for i, row in enumerate(firsts)]
    also = docs.sparkSession.createDataFrame(also, "first_id long, before int")
    copied = placed.join(F.broadcast(also), placed["doc_id"].eqNullSafe(also["first_id"]), "left")
    rows = F.array(F.struct(F.col("range"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    dealt = copied.select("doc_id", "text", F.explode(F.filter(rows, lambda r: r["range"].isNotNull())).alias("at"))
    return dealt.select("doc_id", "text", "at.*").repartition(ranges, "range").sortWithinPartitions("range", "copy", "doc_id")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell a document's edited copy from an unrelated document.

    The edit replaces the last quarter of a text's characters by the first as many of the
    next document in id order (after the last comes the first).  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``.
    Documents need numeric ids; a null id comes first.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edited string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            prints = fingerprints(batch.column(1))
            pairs = []
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), prints, strict=True):
                if held is not None and held[2] == row[2]:
                    pairs.append((held, row))
                held = None if row[3] else row
            texts = [(a[1] or "", b[1] or "") for a, b in pairs]
            edited = pa.array([a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in texts], pa.string())
            if not pairs:
                continue
            own, following, changed = np.stack([a[4] for a, _ in pairs]), np.stack([b[4] for _, b in pairs]), fingerprints(edited)
            hexed = lambda rows: pa.array([r.tobytes().hex() for r in rows], pa.string())
            columns = [pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(a) for a, _ in texts], pa.int64()), pa.nulls(len(pairs), pa.string())]
            columns += [hexed(own), hexed(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, following)), edited]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([(n.split()[0], c.type) for n, c in zip(schema.split(", "), columns, strict=True)]))

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = _beside_next(docs.select(F.col("doc_id").cast("long"), "text"), ranges).mapInArrow(run, schema)
    return scored.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited")
