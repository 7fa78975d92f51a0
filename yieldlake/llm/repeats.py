"""Removing repeated passages by suffix order and longest previous factors.

A passage is repeated if a string of ``width`` bytes in it also starts somewhere else, in
the same document or another.  Anchors (see ``anchors``) cut every document into stretches
such that equal strings lie under equal anchors.  That sorts the work into small parts:

1. Stretches whose anchor occurs once are done: nothing in them is repeated.
2. Stretches that are equal as a whole, the bulk of all copies, are counted by hash.
3. Where stretches share an anchor but differ, one of each kind meets the others in a
   suffix array.  In suffix order, positions whose longest common prefix with their
   neighbour reaches ``width`` form runs, and a position has a previous factor of that
   length exactly if a smaller position stands in its run.
4. An anchor with very many differing stretches, such as the edge of a passage that a
   large share of all documents quotes, is counted by window hash instead, so no task
   holds such a group.

With ``keep_first`` the first copy of a repeated passage, by document id and place, stays;
otherwise every copy goes.  All decisions are made on the input, not on what is left.

Null texts count as empty.  A row without an id is kept whole, though others may repeat it.
Ids may repeat only with the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import text as T
from yieldlake.llm.anchors import stretches
from yieldlake.sources.store import materialize

WIDTH = 200
#: Differing stretches under one anchor that a suffix array takes; more are counted by window.
CROWD = 10_000
#: Bytes of text cut into stretches at a time, and bytes of stretches in one suffix array.
SLICE_BYTES, ARRAY_BYTES = 1 << 18, 1 << 20


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in T.chunks(batch.column(1), SLICE_BYTES):
                found = stretches(data, offsets, width)
                owner, base = found["owner"], offsets[found["owner"]]
                ids = batch.column(0).take(pa.array(owner + row))
                places = [pa.array(found[k] - base, pa.int64()) for k in ("first", "last")]
                hashes = [pa.array(found[k].view(np.int64)) for k in ("anchor", "same")]
                yield pa.RecordBatch.from_arrays([ids, *places, *hashes], ["doc_id", "first", "last", "anchor", "same"])

    return docs.mapInArrow(run, "doc_id long, first long, last long, anchor long, same long")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every unbroken run of true values."""
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def factors(data: np.ndarray, offsets: np.ndarray, width: int, earlier: bool) -> np.ndarray:
    """Which positions start a string of ``width`` bytes that also starts elsewhere in ``data``.

    With ``earlier``, only those with a previous factor of that length.  The suffix array comes
    from prefix doubling: ranks of 8-byte prefixes combine to ranks of 16, 32 and so on;
    two overlapping ranks cover ``width``.  Strings don't cross ``offsets``.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(width + 8, np.uint8)].astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + n]
    reach = 8
    while True:
        rank = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        if 2 * reach >= width:
            break
        following = np.r_[rank[reach:], np.zeros(min(reach, n), np.uint64)][:n]
        keys, reach = rank * np.uint64(n + 1) + following, 2 * reach
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(n) + width <= offsets[owner + 1])
    out = np.zeros(n, bool)
    if not len(starts):
        return out
    prefixes = rank[starts] * np.uint64(n + 1) + rank[starts + width - reach]
    order = np.argsort(prefixes, kind="stable")
    common = prefixes[order][1:] == prefixes[order][:-1]
    # A stable sort puts each run's smallest position first: it alone has no previous factor.
    found = np.r_[False, common] if earlier else np.r_[False, common] | np.r_[common, False]
    out[starts[order[found]]] = True
    return out


def _compared(parts: DataFrame, width: int, earlier: bool) -> DataFrame:
    """Repeated windows of differing stretches, from suffix arrays over whole anchor groups."""

    def resolve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        body = pa.array(table.column("bytes").to_pylist(), pa.large_binary())
        offsets = np.frombuffer(body.buffers()[1], np.int64)[: len(body) + 1]
        flags = factors(np.frombuffer(body.buffers()[2], np.uint8)[: offsets[-1]], offsets, width, earlier)
        # The end of a stretch starts no window, so runs never pass from one to the next.
        first, last = runs(flags)
        row = np.searchsorted(offsets, first, "right") - 1
        base = table.column("first").to_numpy()[row] - offsets[row]
        return pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks().take(pa.array(row)), pa.array(base + first), pa.array(base + last + width)], ["doc_id", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            cuts = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)]
            sizes = np.cumsum(np.r_[0, batch.column(3).to_numpy() - batch.column(2).to_numpy() + width])
            last = held[-1].column(0)[-1].as_py() if held else None
            start = 0
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if size + sizes[a] - sizes[start] > ARRAY_BYTES and not (a == 0 and anchors[0] == last):
                    yield resolve([*held, batch.slice(start, a - start)])
                    held, size, start = [], 0, a
            held.append(batch.slice(start))
            size += sizes[-1] - sizes[start]
        if held:
            yield resolve(held)

    ordered = parts.select("anchor", "doc_id", "first", "last", "bytes").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    return ordered.mapInArrow(run, "doc_id long, from long, to long")


def _counted(parts: DataFrame, width: int, earlier: bool) -> DataFrame:
    """The same for anchors with very many stretches: windows are grouped by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in T.chunks(batch.column(2), 1 << 20):
                prefix = T.prefixes(data)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - width + 1)
                starts = np.arange(len(owner)) + owner * (width - 1)
                hashes = T.mix(T.spans(prefix, starts, starts + width)).view(np.int64)
                at = batch.column(1).to_numpy()[owner + row] + starts - offsets[owner]
                yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(0).take(pa.array(owner + row)), pa.array(at)], ["window", "doc_id", "from"])

    windows = parts.select("doc_id", "first", "bytes").mapInArrow(run, "window long, doc_id long, from long")
    place = F.struct("doc_id", "from")
    seen = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    again = windows.join(seen, "window")
    return (again.where(place != F.col("earliest")) if earlier else again).select("doc_id", "from", (F.col("from") + width).alias("to"))


def covered(docs: DataFrame, width: int = WIDTH, keep_first: bool = True) -> DataFrame:
    """``doc_id`` and the byte ranges ``from`` to ``to`` that repeat; ranges may overlap."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = _stretches(texts, width)
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = materialize(found.join(often, "anchor"), "stretches")
    kinds = shared.groupBy("anchor", "same").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    kinds = materialize(kinds.select("anchor", "same", "copies", "one.*"), "kinds")
    # All but the stretches that stay; with the place in the key, copies of one kind spread evenly.
    staying = kinds if keep_first else kinds.where("copies = 1")
    equal = shared.join(staying, ["anchor", "same", "doc_id", "first"], "left_anti").select("doc_id", F.col("first").alias("from"), (F.col("last") + width).alias("to"))
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(differing, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "kinds")).alias("parts"))
    cut = texts.join(wanted, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part"))
    piece = F.substring("text", F.col("part.first").cast("int") + 1, (F.col("part.last") - F.col("part.first")).cast("int") + width)
    parts = materialize(cut.select("part.*", "doc_id", piece.alias("bytes")), "parts")
    some, many = parts.where(F.col("kinds") <= CROWD), parts.where(F.col("kinds") > CROWD)
    return equal.unionByName(_compared(some, width, keep_first)).unionByName(_counted(many, width, keep_first))


def ranges(docs: DataFrame, width: int = WIDTH, keep_first: bool = True) -> DataFrame:
    """``doc_id`` and ``ranges``, its repeated byte ranges in order, of every document that has any."""
    return covered(docs, width, keep_first).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("ranges"))


def remove(docs: DataFrame, width: int = WIDTH, keep_first: bool = True, characters: bool = False) -> DataFrame:
    """What is left of every document without its repeated passages, as ``cut`` gives it."""
    return cut(docs, ranges(docs, width, keep_first), characters)


def cut(docs: DataFrame, ranges: DataFrame, characters: bool = False) -> DataFrame:
    """What ``ranges`` leave of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    ``kept`` holds the remaining bytes joined together, and ``n_spans`` counts the unbroken
    runs of removed bytes.  With ``characters``, what is left of a character cut in two goes
    as well, so ``kept`` is valid UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                text, rest, at, spans = text or b"", [], 0, 0
                if ranges.is_valid:
                    begins, ends = (ranges.values.field(k).to_numpy() for k in (0, 1))
                    reach = np.maximum.accumulate(ends)
                    opens = np.r_[True, begins[1:] > reach[:-1]]
                    spans = int(opens.sum())
                    for a, b in zip(begins[opens].tolist(), reach[np.r_[opens[1:], True]].tolist(), strict=True):
                        rest.append(text[at:a])
                        at = b
                rest.append(text[at:])
                kept = b"".join(part.decode("utf-8", "ignore").encode() for part in rest) if characters else b"".join(rest)
                out.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)] if out else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.binary(),)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(ranges, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
