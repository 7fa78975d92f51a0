"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes.  Wherever tokens of both end at one
byte, the text is cut; between two cuts lies a group, the smallest piece that both
tokenizers spell with whole tokens.  Tokens whose bytes overlap are linked.

All texts of a batch advance together.  One state vector holds a pointer into A's tokens
and one into B's for every lane, a stretch of 512 A tokens; each step emits one link per
lane, moves the pointer whose token ends first (both, at a cut) and drops lanes that are
done.  A long text is many lanes, so it takes no more steps than a short one.

How often two ids are linked in the whole corpus is counted from one row per document and
id pair, and joined back.  The commonest pairs, a bounded number, are sent to the rows; the others
meet by shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.llm import text as T
from yieldlake.llm.bpe import SPLIT
from yieldlake.llm.lookup import attach
from yieldlake.sources.store import materialize

LANE = 512
#: Bytes of text that are tokenised and aligned at a time.
SLICE = 1 << 20
#: A pair is common if it makes up this share of all rows, so there are no more common pairs than 2^16.
COMMON = 2.0**-16


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Pair:
    """Two tokenizers with the bytes of their tokens: ``a`` byte-level, ``b`` of pieces.

    A byte-level vocabulary lists its tokens in the order of their merges, so ids serve as ranks.
    """

    def __init__(self, a: bytes, b: bytes):
        file, letters = json.loads(a), byte_letters()
        special = {token["content"] for token in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in file["model"]["vocab"].items() if entry not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(token) for token in self.bytes_b])
        numbers = [str(i).encode() for i in range(max(len(self.sizes_a), len(self.sizes_b)))]
        self.written = [n + end for end in (b",", b"|", b";") for n in numbers]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Token ids of both; none where either doesn't spell a space and the text.

        A's tokens are joined from the text's own bytes, so they spell all of it if their sizes add up.
        """
        a = [self.a.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            plain = b" " + text.encode()
            if not text or self.sizes_a[a[i]].sum() != len(plain) or b"".join(map(self.bytes_b.__getitem__, b[i])) != plain:
                a[i], b[i] = a[i][:0], []
        return a, b


@lru_cache(maxsize=1)
def _pair(a: bytes, b: bytes) -> Pair:
    """The tokenizers of a worker, built once."""
    return Pair(a, b)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links and cuts, each as A and B token numbers, from the bytes at which tokens end."""
    a = np.arange(0, len(ends_a), LANE)
    stop = np.minimum(a + LANE, len(ends_a))
    b = np.searchsorted(ends_b, np.r_[0, ends_a][a], "right")
    links, cuts = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    while len(a):
        at = np.stack([a, b])
        end_a, end_b = ends_a[a], ends_b[b]
        links.append(at)
        cuts.append(at[:, end_a == end_b])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        on = a < stop
        if not on.all():
            a, b, stop = a[on], b[on], stop[on]
    return np.concatenate(links, axis=1), np.concatenate(cuts, axis=1)


def _aligned(texts: list[str], tools: Pair) -> dict[str, pa.Array]:
    """The columns of ``alignments`` for one slice of texts."""
    ids_a, ids_b = tools.encode(texts)
    n_a, n_b = (np.array([len(x) for x in side]) for side in (ids_a, ids_b))
    a, b = np.concatenate(ids_a).astype(np.int64), np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
    links, cuts = lockstep(np.cumsum(tools.sizes_a[a]), np.cumsum(tools.sizes_b[b]))
    owner = np.repeat(np.arange(len(texts)), n_a)

    # Both sequences in one, group by group, as numbers of written ids with what follows them.
    cut_a, cut_b = np.sort(cuts, axis=1)
    groups_a, groups_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    size = len(tools.written) // 3
    both = np.zeros(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.repeat(np.r_[0, cut_b + 1][:-1], groups_a)
    place_b = np.arange(len(b)) + np.repeat(cut_a + 1, groups_b)
    both[place_a], both[place_b] = a, b
    both[place_a[cut_a]] += size
    both[place_b[cut_b]] += 2 * size
    edges = np.r_[0, np.cumsum(n_a + n_b)]
    digests = []
    for start, end in zip(edges, edges[1:]):
        line = b"".join(map(tools.written.__getitem__, both[start:end].tolist()))
        digests.append(hashlib.sha256(line[:-1]).hexdigest() if line else "")

    span = len(tools.sizes_a) * len(tools.sizes_b)
    keys = owner[links[0]] * span + a[links[0]] * len(tools.sizes_b) + b[links[1]]
    keys, times = np.unique(keys, return_counts=True)
    starts = np.searchsorted(keys // span, np.arange(len(texts) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(keys % span), pa.array(times.astype(np.int32))], ["pair", "links"])
    count = lambda tokens: pa.array(np.bincount(owner[tokens], minlength=len(texts)))
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": count(cut_a),
        "n_links": count(links[0]),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pairs),
    }


def alignments(docs: DataFrame, a: Path, b: Path) -> DataFrame:
    """Every document with its token, group and link counts, its groups' digest, and its linked id pairs.

    ``pair`` is A's id times the size of B's vocabulary, plus B's id.  The vocabulary files
    are read where the job starts and sent to the executors.
    """
    files = docs.sparkSession.sparkContext.broadcast((a.read_bytes(), b.read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _pair(*files.value)
        for batch in batches:
            for first, end, _, _ in T.chunks(batch.column(1), SLICE):
                found = _aligned([t or "" for t in batch.column(1)[first:end].to_pylist()], tools)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *found.values()], ["doc_id", *found])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: long, links: int>>"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, schema)


def compare(docs: DataFrame, a: Path, b: Path) -> DataFrame:
    """How the byte-level tokens (``a``) and pieces (``b``) of every document line up.

    ``n_groups`` counts the smallest pieces that both spell with whole tokens, ``n_links``
    the pairs of overlapping tokens.  An id pair's count is the number of its links in all
    documents: ``count_sum`` adds it up over the document's links, and ``n_best`` counts links whose
    pair is the commonest of its B id, ties included.  ``groups_sha256`` digests the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer alters, have no tokens: zeros and
    an empty digest.  Rows with repeated or null ids are compared one by one.
    """
    found = alignments(docs, a, b).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "alignments")
    rows = found.select("row", F.inline("pairs"))
    counts = rows.groupBy("pair").agg(F.sum("links").alias("count"), F.count("*").alias("holders"))
    counts = materialize(counts.withColumn("b", F.col("pair") % _pieces(b)), "pairs")
    # One row per id of B's vocabulary.
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    marked = counts.join(F.broadcast(best), "b").select("pair", "count", "holders", (F.col("count") == F.col("best")).cast("int").alias("best"))
    common = F.col("holders") >= counts.select(F.sum("holders") * COMMON).scalar()
    linked = attach(rows, marked, ["pair"], common)
    sums = linked.groupBy("row").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    out = found.drop("pairs").join(sums, "row", "left")
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256")


def _pieces(b: Path) -> int:
    """The size of a vocabulary of pieces."""
    return sentencepiece.SentencePieceProcessor(model_file=str(b)).get_piece_size()
