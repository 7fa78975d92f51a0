"""Counting quotient filters: compact, lossless counters of word sequences.

A sequence of up to three word numbers of ``bits`` bits each (32 at most) makes one key.  The
key is permuted, which spreads the keys evenly and can be undone, and split: its upper
third is the quotient, the rest the remainder.  A filter holds its keys in order of quotient
and remainder, each once, with how often it occurred.  As the remainder is kept in full, no
two sequences are ever taken for one, and filters of separate texts merge by adding up.

Packed for transport, a filter stores only the gap from one quotient to the next, and all
numbers byte by byte (first all lowest bytes, then the next), so the empty upper bytes
compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from yieldlake.llm import text as T

#: Odd numbers that tell the steps of the permutation apart.
STEPS = [np.uint64(T.BASE * (2 * k + 1) % (1 << 64)) for k in range(6)]


class Filter(NamedTuple):
    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray


EMPTY = Filter(*(np.zeros(0, np.uint64) for _ in range(3)))


def permuted(first: np.ndarray, second: np.ndarray, third: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders of word sequences; ``third`` is 0 for a pair."""
    quotient, remainder = first.astype(np.uint64), second.astype(np.uint64) << np.uint64(bits) | third.astype(np.uint64)
    for k in range(0, len(STEPS), 2):
        quotient = quotient ^ T.mix(remainder + STEPS[k]) >> np.uint64(64 - bits)
        remainder = remainder ^ T.mix(quotient + STEPS[k + 1]) >> np.uint64(64 - 2 * bits)
    return quotient, remainder


def restored(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word numbers of permuted sequences."""
    for k in reversed(range(0, len(STEPS), 2)):
        remainder = remainder ^ T.mix(quotient + STEPS[k + 1]) >> np.uint64(64 - 2 * bits)
        quotient = quotient ^ T.mix(remainder + STEPS[k]) >> np.uint64(64 - bits)
    return quotient, remainder >> np.uint64(bits), remainder & np.uint64((1 << bits) - 1)


def merged(filters: Sequence[Filter], bits: int) -> Filter:
    """One filter with the counts of all."""
    quotients, remainders, counts = (np.concatenate(part) for part in zip(*filters, strict=True))
    # The upper 64 bits of the key put it in order; should longer keys differ only below them, all bits are compared.
    upper = quotients << np.uint64(64 - bits) | remainders << np.uint64(64 - 2 * bits) >> np.uint64(bits)
    order = np.argsort(upper)
    upper, below = upper[order], remainders[order]
    if ((upper[1:] == upper[:-1]) & (below[1:] != below[:-1])).any():
        order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    first = np.flatnonzero(new)
    return Filter(quotients[first], remainders[first], np.add.reduceat(counts[order], first) if len(first) else counts)


def counted(ids: np.ndarray, bits: int) -> Filter:
    """All pairs and triples of neighbouring words of a text; no sequence holds an id of 0."""
    n = max(len(ids) - 1, 0)
    third = np.r_[ids[2:], ids[:1] * 0][:n]
    pairs = (ids[:n] > 0) & (ids[1:] > 0)
    triples = pairs & (third > 0)
    first, second = (np.r_[side[pairs], side[triples]] for side in (ids[:n], ids[1:]))
    quotients, remainders = permuted(first, second, np.r_[np.zeros(pairs.sum(), ids.dtype), third[triples]], bits)
    return merged([Filter(quotients, remainders, np.ones(len(quotients), np.uint64))], bits)


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(f: Filter) -> tuple[bytes, bytes, bytes]:
    gaps = np.diff(f.quotients, prepend=np.uint64(0)).astype(np.uint32)
    return _planes(gaps), f.remainders.tobytes(), _planes(f.counts)


def unpack(gaps: bytes, remainders: bytes, counts: bytes) -> Filter:
    quotients = np.cumsum(_values(gaps, np.uint32), dtype=np.uint64)
    return Filter(quotients, np.frombuffer(remainders, np.uint64), _values(counts, np.uint64))


def parts(f: Filter, shards: int, bits: int) -> Iterator[tuple[int, Filter]]:
    """The filter cut into ``shards`` equal ranges of quotients; ranges without keys are left out."""
    shard = f.quotients * np.uint64(shards) >> np.uint64(bits)
    starts = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards)))
    for start, end in zip(starts, np.r_[starts[1:], len(shard)]):
        yield int(shard[start]), Filter(*(part[start:end] for part in f))
