"""Groups of near-duplicate documents by a MinHash forest.

A document is the set of its five-word shingles.  Two documents are linked if the sets
share at least three quarters of their union, and linked documents form groups.

1. 128 min-hashes per set form 32 trees of 4 values, and one bit of each forms a sketch.
   Equal sets are one node from here on.
2. Each tree is a sorted order of all nodes.  Nodes with the longest common prefix stand
   side by side; a region that many nodes share is ordered by the values that follow, so
   its neighbours agree to a greater depth than those of a sparse one.  Neighbours that
   agree on a tree's four values at least are candidates.  Two sets at the threshold miss
   each other in all 32 trees about five times in a million.
3. Candidates whose sketches are far below the threshold are dropped; the others are
   compared on their full sets and joined into groups.  The first trees come first, and later
   ones only look for candidates of different groups that haven't met yet.  So a large group,
   whose members stand side by side in every tree, isn't compared over and over.
4. More nodes may share a tree's four values than the neighbours cover.  In such a crowded
   region, the node with most links, a likely original, meets all nodes outside its group, by
   sketch and then on full sets.  So an original joins all its copies, however little they
   are like one another.
5. Crowded regions that still hold several groups are mostly alike but unlinked.  Their nodes order
   their shingles by rarity.  Two sets at the threshold share one of their rarest
   quarter (and one more), so only nodes that do are compared, and no link is lost.

The order is range-partitioned, so a region with a large share of all nodes is spread over
tasks, and a region's original is found by a partial maximum in each.  Null texts and texts without words have an empty set and are linked with nothing.
Rows without an id join no group; rows that repeat an id share its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import text as T
from yieldlake.llm.graph import components
from yieldlake.sources.store import in_small_batches, materialize

WORDS, PERCENT = 5, 75
TREES, DEPTH = 32, 4
#: Trees searched together, one lot after the other, and neighbours in each sorted order.
LOTS, BESIDE = ((0, 2), (2, 8), (8, TREES)), 3
#: Bits in which the sketches of linked sets may differ: 16 on average at the threshold, over four standard errors more here.
MOST_APART = 33
SKETCH = ("bits_1", "bits_2")
#: Bytes of text taken at once; hashing them takes about 20 times as much memory.
SLICE = 1 << 18
SEEDS = np.random.default_rng(20).integers(1, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order, text by text, and where each text's begin and end."""
    values, owner = T.shingles(*T.word_hashes(T.LOWER[data], offsets), WORDS)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``kind`` (equal for equal sets), ``trees`` (4 min-hashes in each number) and a sketch in two numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(1), SLICE):
                values, cuts = sets(data, offsets)
                sizes = np.diff(cuts)
                some = np.flatnonzero(sizes)
                least = np.zeros((end - first, TREES * DEPTH), np.uint16)
                kinds = np.zeros((end - first, 2), np.uint64)
                if len(some):
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    for k, seed in enumerate(SEEDS):
                        least[some, k] = np.minimum.reduceat(T.scrambled(short, seed), cuts[some]) & np.uint32(0xFFFF)
                    kinds[some, 0] = np.add.reduceat(values, cuts[some])
                    kinds[some, 1] = np.add.reduceat(T.mix(values ^ T.GRAM), cuts[some])
                trees = pa.FixedSizeListArray.from_arrays(pa.array(least.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))
                sketch = np.packbits((least & 1).astype(bool), axis=1).view(np.int64).T
                columns = [batch.column(0)[first:end], pa.array(sizes.astype(np.int64)), pa.array([k.tobytes() for k in kinds], pa.binary()), trees]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sketch)], ["doc_id", "n_shingles", "kind", "trees", *SKETCH])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, kind binary, trees array<long>, bits_1 long, bits_2 long")


def neighbours(nodes: DataFrame, met: DataFrame | None, first: int, end: int) -> DataFrame:
    """Likely pairs ``a`` < ``b`` from trees ``first`` to ``end``, of different groups if some have ``met``."""
    wanted = F.slice(F.concat("trees", F.slice("trees", 1, 1)), first + 1, end - first + 1)
    own = nodes.select(F.col("doc_id").alias("node"), wanted.alias("trees"), *SKETCH)
    own = own.join(met, "node") if met else own.withColumn("root", F.col("node"))
    deeper = F.transform(F.slice("trees", 1, end - first), lambda x, i: F.struct(i.alias("tree"), x.alias("prefix"), F.element_at("trees", i + 2).alias("then")))
    rows = own.select("node", "root", *SKETCH, F.explode(deeper).alias("at")).select("at.*", "node", "root", *SKETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            tree, prefix, node, root = rows[:4]
            out = []
            for step in range(1, BESIDE + 1):
                near = np.flatnonzero((tree[step:] == tree[:-step]) & (prefix[step:] == prefix[:-step]) & (root[step:] != root[:-step]))
                near = near[near + step >= held.shape[1]]
                apart = np.bitwise_count((rows[4:, near] ^ rows[4:, near + step]).view(np.uint64)).sum(axis=0)
                near = near[apart <= MOST_APART]
                out.append(np.stack([np.minimum(node[near], node[near + step]), np.maximum(node[near], node[near + step])]))
            pairs = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["a", "b"])
            held = rows[:, -BESIDE:]

    ordered = rows.repartitionByRange("tree", "prefix", "then", "node").sortWithinPartitions("tree", "prefix", "then", "node")
    return ordered.select(F.col("tree").cast("long"), "prefix", "node", "root", *SKETCH).mapInArrow(run, "a long, b long").distinct()


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def both(column: pa.Array) -> Iterator[np.ndarray]:
            for first, end, data, offsets in T.chunks(column, SLICE):
                values, cuts = sets(data, offsets)
                yield from (values[cuts[i] : cuts[i + 1]] for i in range(end - first))

        for batch in batches:
            keep = []
            for left, right in zip(both(batch.column(2)), both(batch.column(3)), strict=True):
                shared = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose sketches agree in enough bits."""
    side = lambda c: nodes.select(F.col("doc_id").alias(c), *[F.col(k).alias(f"{k}_{c}") for k in SKETCH])
    apart = sum(F.bit_count(F.col(f"{k}_a").bitwiseXOR(F.col(f"{k}_b"))) for k in SKETCH)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(apart <= MOST_APART).select("a", "b")


def _regions(nodes: DataFrame, met: DataFrame) -> DataFrame:
    """``tree``, ``prefix`` and the columns of ``met`` of every node in every tree."""
    return nodes.select(F.col("doc_id").alias("node"), "trees").join(met, "node").select(*met.columns, F.posexplode("trees").alias("tree", "prefix"))


def _crowded(regions: DataFrame, *more: Column) -> DataFrame:
    """Regions of several groups that neighbours don't cover, with ``more`` about each."""
    several = (F.min("root") < F.max("root")) & (F.count("*") > BESIDE + 1)
    return regions.groupBy("tree", "prefix").agg(several.alias("several"), *more).where("several").drop("several")


def _met_by_originals(nodes: DataFrame, met: DataFrame, degrees: DataFrame) -> DataFrame:
    """Pairs of each crowded region's node with most links and the region's nodes outside its group."""
    regions = _regions(nodes, met.join(degrees, "node", "left").select("node", "root", F.coalesce("links", F.lit(0)).alias("links")))
    original = F.max(F.struct("links", "node", "root")).alias("original")
    found = _crowded(regions, original).where("original.links > 0")
    apart = regions.join(found, ["tree", "prefix"]).where("root != original.root")
    return apart.select(F.least("node", "original.node").alias("a"), F.greatest("node", "original.node").alias("b")).distinct()


def _met_by_rare_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``members`` (``node``, ``root``) of different groups that share one of their rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(2), SLICE):
                values, cuts = sets(data, offsets)
                row = pa.array(np.repeat(np.arange(first, end), np.diff(cuts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(values.view(np.int64))], ["node", "root", "shingle"])

    own = texts.withColumnRenamed("doc_id", "node").join(members, "node").select("node", "root", "text")
    with in_small_batches(texts.sparkSession):
        held = materialize(own.mapInArrow(run, "node long, root long, shingle long"), "shingles")
    counts = held.groupBy("shingle").agg(F.count("*").alias("holders"))
    ordered = held.join(counts, "shingle").groupBy("node", "root").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("all"))
    # Of n shingles a linked set holds 75% at least, and 6/7 if it is no smaller: one of the others, or the next, is shared.
    size, shared = F.size("all"), lambda least: F.expr(f"cast(ceil(size(all) * {least}) as int)")
    rarest = F.slice("all", F.lit(1), size - shared(f"{PERCENT} / 100") + 1)
    keys = ordered.select("node", "root", size.alias("size"), (size - shared(f"{2 * PERCENT} / {100 + PERCENT}")).alias("last"), F.posexplode(rarest).alias("place", "key"))
    keys = materialize(keys.where("key.holders > 1").select("node", "root", "size", "last", "place", "key.shingle"), "rarest")
    side = lambda c: keys.select(F.col("node").alias(c), *[F.col(k).alias(f"{k}_{c}") for k in ("root", "size", "last", "place")], "shingle")
    # What follows the first shared shingle in both must still hold enough of them.
    enough = f"{100 + PERCENT} * least(size_a - place_a, size_b - place_b) >= {PERCENT} * (size_a + size_b)"
    pairs = side("a").where("place_a <= last_a").join(side("b"), "shingle").where(f"root_a != root_b and (size_a < size_b or size_a = size_b and a < b) and {enough}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _regrouped(met: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` once ``links`` have joined groups."""
    if links.isEmpty():
        return met
    root = lambda c: met.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
    moves = components(links.join(root("a"), "a").join(root("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moves = moves.select(F.col("node").alias("root"), F.col("root").alias("further"))
    return materialize(met.join(moves, "root", "left").select("node", F.coalesce("further", "root").alias("root")), "groups")


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs, which are written already, that are linked."""
    with in_small_batches(docs.sparkSession):
        return materialize(linked(pairs, _texts(docs, pairs)), "links")


def _confirmed(likely: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs that are linked, written once."""
    return _compared(materialize(likely, "likely"), docs)


def uncrowded(nodes: DataFrame, met: DataFrame, links: DataFrame, docs: DataFrame) -> DataFrame:
    """``met`` (``node`` and ``root``) with the groups joined that crowded regions kept apart."""
    degrees = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links")), "degrees")
    met = _regrouped(met, _confirmed(_likely(_met_by_originals(nodes, met, degrees), nodes), docs))
    regions = _regions(nodes, met)
    members = regions.join(_crowded(regions), ["tree", "prefix"], "left_semi").select("node", "root").distinct()
    members = materialize(members, "crowds")
    if members.isEmpty():
        return met
    return _regrouped(met, _confirmed(_likely(_met_by_rare_shingles(members, docs), nodes), docs))


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in ``pairs``, each once."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return docs.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id").dropDuplicates(["doc_id"])


def groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether it is that one)."""
    with in_small_batches(docs.sparkSession):
        signed = materialize(signatures(docs), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("kind")
    kinds = sets.agg(F.min("doc_id").alias("node"), F.min_by(F.struct("trees", *SKETCH), "doc_id").alias("signature"))
    nodes = materialize(kinds.select(F.col("node").alias("doc_id"), "signature.*"), "nodes")
    met = compared = links = None
    for first, end in LOTS:
        pairs = neighbours(nodes, met, first, end)
        pairs = materialize(pairs.join(compared, ["a", "b"], "left_anti") if compared else pairs, "neighbours")
        found = _compared(pairs, docs)
        met = _regrouped(met or nodes.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("root")), found)
        compared, links = (compared.unionByName(pairs), links.unionByName(found)) if compared else (pairs, found)
    joined = uncrowded(nodes, met, links, docs)
    rooted = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("kind")).alias("kind"))
    rooted = rooted.join(kinds.select("kind", "node"), "kind", "left").join(joined, "node", "left").withColumn("group", F.coalesce("root", "node"))
    smallest = rooted.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = rooted.join(smallest, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
