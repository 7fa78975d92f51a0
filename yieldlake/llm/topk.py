"""Exact top-k inner products by reading sorted lists, without random access.

Candidates are dealt into blocks of a few thousand vectors, and so are queries; every
pair of blocks is one unit of work, and a task of its own for most of them.  Within a block each dimension is a sorted list, read
from the top for positive query weights and from the bottom for negative ones.  The values
read so far, and the frontier of each list for the rest, bound every candidate's score from
below and above.  Reading goes deeper until few candidates can still reach the k-th best
lower bound, then those few get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192

#: Scores held at once, queries times vectors.
SCORES = 2**22


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its number and the rows and scores of its ``k`` best vectors."""
    rows, width = vectors.shape
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(width, 1) < 2**53
    kind = np.float64 if exact else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    others = own[:, None] != ids[None, :]
    lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    depth = max(rows // 8, 1)
    while True:
        # Each list is read to the end of the tie at its frontier.
        high, low = lists[-min(depth, rows)], lists[min(depth, rows) - 1]
        upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
        lower = up @ np.where(vectors >= high, vectors, lists[0]).T + down @ np.where(vectors <= low, vectors, lists[-1]).T
        lower[~others] = lowest
        bar = np.partition(lower, rows - k, axis=1)[:, rows - k] if rows > k else np.full(len(queries), lowest)
        alive = (upper >= bar[:, None]) & others
        if depth >= rows or alive.sum() <= 8 * k * len(queries):
            break
        depth *= 2
    for i in range(len(queries)):
        left = np.flatnonzero(alive[i])
        scores = vectors[left] @ queries[i]
        order = np.lexsort((ids[left], -scores))[:k]
        yield i, left[order], scores[order].astype(np.int64)


def _blocks(rows: DataFrame, block: str, other: str, others: Column, prefix: str) -> DataFrame:
    """One row per block with its ids and values, repeated for each block of the other side."""
    packed = rows.groupBy(block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return packed.select(block, F.explode(F.sequence(F.lit(0), others - 1)).alias(other), F.col("rows.vec_id").alias(f"{prefix}_ids"), F.col("rows.vector").alias(f"{prefix}_vectors"))


def top(queries: DataFrame, vectors: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's ``k`` best vectors.

    Both sides have ``vec_id`` and ``vector``, an array of 64-bit integers; a missing end
    counts as zeros.  Rows with the query's own id are no candidates for it; ties go to the
    smaller id, and a query with fewer candidates gets them all.  Rows with a null or an
    empty vector, or without an id, take no part.
    """
    kept = F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    queries, vectors = queries.where(kept), vectors.where(kept)
    counts = [max(-(-side.count() // size), 1) for side, size in ((queries, 2 * block), (vectors, block))]
    dealt = lambda side, n, name: side.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name))
    left = _blocks(dealt(queries, counts[0], "q"), "q", "v", F.lit(counts[1]), "query")
    right = _blocks(dealt(vectors, counts[1], "v"), "v", "q", F.lit(counts[0]), "vector")
    # Every block is repeated for each one it meets, so neither side may be sent whole to all tasks.
    left, right = (side.repartition(counts[0] * counts[1], "q", "v") for side in (left, right))
    pairs = left.join(right.hint("merge"), ["q", "v"]).select("query_ids", "query_vectors", "vector_ids", "vector_vectors")

    def matrix(lists: pa.ListScalar, width: int) -> np.ndarray:
        rows = lists.values
        lengths, flat = rows.value_lengths().to_numpy(), rows.flatten().to_numpy(zero_copy_only=False)
        out = np.zeros((len(rows), width), np.int64)
        out[np.arange(width) < lengths[:, None]] = flat
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, wanted, ids, given = (batch.column(c)[row] for c in range(4))
                own, ids = own.values.to_numpy(), ids.values.to_numpy()
                width = max(x.values.value_lengths().to_numpy().max() for x in (wanted, given))
                queries, vectors, step = matrix(wanted, width), matrix(given, width), max(SCORES // len(ids), 1)
                parts = (slice(start, start + step) for start in range(0, len(own), step))
                found = [f for part in parts for f in best(queries[part], own[part], vectors, ids, k)]
                columns = [np.repeat(own, [len(f[1]) for f in found]), ids[np.concatenate([f[1] for f in found])], np.concatenate([f[2] for f in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
