"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging a piece of text repeatedly joins the adjacent pair of lowest merge rank.  The
queue keeps one bucket of positions per rank and a two-level bitmap of 256-bit words over
the ranks in use, so finding the next rank takes two find-first-set steps however many
positions wait.  Positions form a linked list; an entry whose pair changed since it was queued
is stale and is skipped when it surfaces.  A piece of a million letters therefore costs
little more per byte than a short word, and all new pieces of many texts go through one queue.

``encode`` and ``decode`` work row by row with no shuffle.  Null and empty texts have no
tokens; repeated rows give repeated results; other columns of the input are not read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are split before merging: contractions, letters, digits, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of up to this many characters are remembered, up to this many pieces a worker.
KEPT_CHARS, KEPT_PIECES = 48, 250_000
#: Characters of text split in one go, and new pieces merged in one go: few enough for the processor's cache.
TOGETHER, MERGED = 1 << 18, 2_000
#: Rows decoded before they are handed on.
DECODED = 256


class RankQueue:
    """Positions by rank: the lowest rank comes first and, within it, the leftmost position."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.used = [0] * (ranks // 256 + 1)
        self.top = 0

    def add(self, rank: int, positions: list[int]) -> None:
        """Open the bucket of a rank not in use; ``positions`` ascend."""
        self.buckets[rank] = positions
        self.used[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
        else:
            self.add(rank, [position])

    def lowest(self) -> int:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.used[word]
        return word << 8 | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take an emptied bucket out of use."""
        del self.buckets[rank]
        self.used[rank >> 8] ^= 1 << (rank & 255)
        if not self.used[rank >> 8]:
            self.top ^= 1 << (rank >> 8)


class ByteBpe(dict):
    """A vocabulary of byte strings by rank, and the pieces encoded so far as 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.single = np.array([ranks[bytes([x])] for x in range(256)])
        self.double = np.array([ranks.get(bytes([x, y]), -1) for x in range(256) for y in range(256)])

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The ids of each piece.  All pieces, none of them empty, share one queue."""
        data, ranks, queue = b"".join(pieces), self.ranks, self.queue
        size, ends = len(data), np.cumsum([len(piece) for piece in pieces])
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        pairs = np.append(self.double[codes[:-1] << 8 | codes[1:]], -1)
        pairs[ends - 1] = -1
        order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs < 0) :]
        found, first = np.unique(pairs[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(order, first[1:]), strict=False):
            queue.add(rank, positions.tolist())
        opens = bytearray(size + 1)
        np.frombuffer(opens, np.uint8)[np.append(ends, 0)] = 1
        after, before = list(range(1, size + 1)), list(range(-1, size))
        pair, token = pairs.tolist(), self.single[codes].tolist()
        while queue.top:
            rank = queue.lowest()
            bucket, lower = queue.buckets[rank], False
            while bucket and not lower:
                i = heappop(bucket)
                if pair[i] != rank:
                    continue
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                token[i], token[gone], pair[gone] = rank, -1, -1
                pair[i] = new = -1 if opens[end] else ranks.get(data[i : after[end]], -1)
                if new >= 0:
                    queue.push(new, i)
                    lower = new < rank
                if not opens[i]:
                    left = before[i]
                    pair[left] = new = ranks.get(data[left:end], -1)
                    if new >= 0:
                        queue.push(new, left)
                        lower = lower or new < rank
            if not bucket:
                queue.close(rank)
        ids = np.array(token)
        cuts = np.append(0, np.cumsum(ids >= 0)[ends - 1]) * 4
        joined = ids[ids >= 0].astype("<u4").tobytes()
        return [joined[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def _meet(self, pieces: set[str]) -> list[str]:
        """Encode pieces not met before; those too long to be remembered are returned."""
        if len(self) >= KEPT_PIECES:
            self.clear()
        new = [(piece, piece.encode()) for piece in pieces.difference(self)]
        whole = {piece: self.ranks[code].to_bytes(4, "little") for piece, code in new if code in self.ranks}
        rest = [(piece, code) for piece, code in new if piece not in whole]
        self.update(whole)
        for at in range(0, len(rest), MERGED):
            names, codes = zip(*rest[at : at + MERGED], strict=True)
            self.update(zip(names, self.merge(codes), strict=True))
        return [piece for piece, _ in new if len(piece) > KEPT_CHARS]

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.split.findall(text) for text in texts]
        long = self._meet(set().union(*pieces))
        ids = [b"".join(map(self.__getitem__, found)) for found in pieces]
        for piece in long:
            del self[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _together(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in order, null as empty, ``TOGETHER`` characters or one text at a time."""
    texts, size = [], 0
    for value in column:
        text = value.as_py() or ""
        if texts and size + len(text) > TOGETHER:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


_LOADED: dict[str, ByteBpe] = {}


def load(rank_lines: bytes) -> ByteBpe:
    """The vocabulary of a rank file's content, parsed once in each worker."""
    key = hashlib.sha256(rank_lines).hexdigest()
    if key not in _LOADED:
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        _LOADED[key] = ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs})
    return _LOADED[key]


def encode(docs: DataFrame, rank_file: str | Path) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of every whole text.

    ``rank_file`` lists base64 tokens and their ranks; it is read where the job starts
    and sent to the executors.
    """
    lines = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(lines.value)
        for batch in batches:
            first = 0
            for texts in _together(batch.column(1)):
                ids = bpe.encode(texts)
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
                first += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode(tokens: DataFrame, rank_file: str | Path) -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    lines = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(lines.value)
        for batch in batches:
            for first in range(0, len(batch), DECODED):
                part = batch.slice(first, DECODED)
                texts = [bpe.decode(ids.as_py() or b"") for ids in part.column(2)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, decoded binary"
    )
