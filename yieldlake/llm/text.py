"""Vectorised text primitives: words, spans and shingles as 64-bit hashes of UTF-8 bytes.

Texts arrive as Arrow string or binary columns.  ``chunks`` cuts a column into slices of bounded
bytes (a single longer text is a slice of its own), and every other function works on
one slice: ``data`` holds its bytes, ``offsets`` the start of each text in them.  Hashes
are polynomials modulo 2^64 over the bytes, so the hash of any span comes from two
prefix values, and ``mix`` spreads their bits before they are compared or sorted.

A null text counts as an empty one.  Words are maximal runs of bytes other than ASCII
white space, which never splits a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
GRAM = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS_ONLY = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def chunks(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, end row, bytes, offsets)`` of at most ``limit`` bytes each."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, starts, body = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def scrambled(values: np.ndarray, seed: np.uint32) -> np.ndarray:
    """One of many orders of 32-bit values, told apart by an odd ``seed``."""
    h = (values ^ (seed >> np.uint32(7))) * seed
    return h ^ (h >> np.uint32(15))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next slice of like size."""
    return _powers(1 << max(21, int(n).bit_length()), base)[:n]


def prefixes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the byte polynomial; ``spans`` turns two of them into a hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=out[1:])
    return out


def spans(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[starts, ends)``, equal for equal bytes wherever they stand."""
    return (prefix[ends] - prefix[starts]) * powers(len(prefix), INVERSE)[starts]


def words(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words; no word crosses from one text to the next.

    ``breaks`` tells for each byte value whether it parts words.
    """
    inside = ~breaks[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before.copy()
    after[:-1], after[-1] = inside, False
    edges = offsets[offsets < len(data)]
    opens = inside.copy()
    opens &= ~before[:-1]
    opens[edges] = inside[edges]
    closes = inside & ~after[1:]
    last = offsets[offsets > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """One mixed hash and the text number for each word."""
    starts, ends, owner = words(data, offsets, breaks)
    return mix(spans(prefixes(data), starts, ends) + (ends - starts).astype(np.uint64)), owner


def shingles(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with their text numbers.

    A text with fewer words gives its whole sequence as one shingle; one without words
    gives none.
    """
    if not len(hashes):
        return hashes, owner
    count = np.bincount(owner)
    first = np.cumsum(count) - count
    n = len(hashes) - width + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        rolled = rolled * GRAM + hashes[k : k + n]
    whole = owner[: max(n, 0)] == owner[width - 1 :] if n > 0 else np.zeros(0, bool)
    short = np.flatnonzero((count > 0) & (count < width))
    joined = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        more = count[short] > k
        joined[more] = joined[more] * GRAM + hashes[first[short[more]] + k]
    values = np.concatenate([mix(rolled[whole] + np.uint64(width)), mix(joined + count[short].astype(np.uint64))])
    owners = np.concatenate([owner[: max(n, 0)][whole], short])
    order = np.argsort(owners, kind="stable") if len(short) else slice(None)
    return values[order], owners[order]
