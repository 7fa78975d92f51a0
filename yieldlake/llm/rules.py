"""Quality rules: counts over a text's words and lines, and bands for how far it compresses.

Prose compresses by about as much everywhere, and longer prose by more.  Text that shrinks
far further repeats itself; text that hardly shrinks is noise, encoded data or keys.  So
each text is compressed with zstandard, as a whole and in chunks of 4 KiB, and the ratio of
compressed to plain bytes must lie in the band for its length.  Chunks find what a long
text hides: one stretch of noise or of one repeated page hardly moves the whole ratio.

Every text is read whole, where it lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from yieldlake.llm import text as T

MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 50, 50, 3
SYMBOLS = b"#*$%&|<>"
CHUNK, MAX_ODD_PERCENT, LEVEL = 4096, 25, 3


class Band(NamedTuple):
    """Ratios of compressed to plain size that texts shorter than ``below`` bytes may have."""

    below: float
    least: float
    most: float


#: Prose in alphabetic scripts takes about 0.7 of its size at 300 bytes, 0.5 at 2 KB and 0.4 at 100 KB;
#: base64 takes 0.76 or more at any length, and a paragraph pasted three times under half of what it took alone.
BANDS = (
    Band(512, 0.35, 0.95),
    Band(2048, 0.30, 0.85),
    Band(8192, 0.25, 0.75),
    Band(65536, 0.22, 0.70),
    Band(float("inf"), 0.18, 0.70),
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the bytes of each text are flagged."""
    return np.diff(np.r_[0, np.cumsum(flags)][offsets])


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of those aren't the first there."""
    keys = T.mix(values + T.mix(owner.astype(np.uint64) + T.GRAM))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return any_, later


def counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text of a slice."""
    n = len(offsets) - 1
    starts, ends, owner = T.words(data, offsets)
    prefix = T.prefixes(data)
    hashes = T.mix(T.spans(prefix, starts, ends) + (ends - starts).astype(np.uint64))

    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    first = np.ones(len(starts), bool)
    first[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
    line, of = line[first], owner[first]
    edges = np.r_[-1, breaks, len(data)]
    opens, closes = np.maximum(edges[line] + 1, offsets[of]), np.minimum(edges[line + 1], offsets[of + 1])
    _, copies = _repeated(T.spans(prefix, opens, closes) + (closes - opens).astype(np.uint64), of)

    windows = max(len(starts) - WINDOW + 1, 0)
    rolled = np.zeros(windows, np.uint64)
    for k in range(WINDOW):
        rolled = rolled * T.GRAM + hashes[k : k + windows]
    whole = np.flatnonzero(owner[:windows] == owner[len(owner) - windows :])
    again = whole[_repeated(rolled[whole], owner[whole])[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(WINDOW):
        covered[again + k] = True

    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": _per_text(~T.SPACE[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": np.bincount(of[copies], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }


def _fits(size: int, ratio: float, bands: Sequence[Band]) -> bool:
    band = next(b for b in bands if size < b.below)
    return band.least <= ratio <= band.most


def compression(text: memoryview, compressor: zstandard.ZstdCompressor, bands: Sequence[Band]) -> tuple[float | None, int, bool]:
    """The whole text's ratio, the percentage of chunks outside their band, and whether all limits hold.

    The last chunk ends where the text ends, so chunks cover every byte.  An empty text has no ratio and fails.
    """
    size = len(text)
    if not size:
        return None, 0, False
    ratio = len(compressor.compress(text)) / size
    odd = chunks = 0
    if size > CHUNK:
        for at in range(0, size, CHUNK):
            at = min(at, size - CHUNK)
            chunks += 1
            odd += not _fits(CHUNK, len(compressor.compress(text[at : at + CHUNK])) / CHUNK, bands)
    percent = 100 * odd // max(chunks, 1)
    return ratio, percent, _fits(size, ratio, bands) and percent <= MAX_ODD_PERCENT


def judge(docs: DataFrame, bands: Sequence[Band] = BANDS) -> DataFrame:
    """The counts of every document, its compression, and whether it is ``kept``.

    ``base_failed`` marks texts with fewer than 50 words, or with over half of their words
    in three-word windows that the text repeats.  ``ratio`` is compressed over plain size,
    ``odd_chunks`` the percentage of its chunks outside their band.  Null texts count as
    empty: no words, no ratio, not kept.  Rows with repeated or null ids are judged one by one.
    """
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["doc_id", *numbers, "base_failed", "kept", "ratio", "odd_chunks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            for first, end, data, offsets in T.chunks(batch.column(1)):
                found = counts(data, offsets)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
                view = memoryview(np.ascontiguousarray(data))
                ratio, odd, fits = zip(*(compression(view[a:b], compressor, bands) for a, b in zip(offsets, offsets[1:])), strict=True)
                columns = [pa.array(found[name].astype(np.int64)) for name in numbers]
                columns += [pa.array(failed), pa.array(np.array(fits) & ~failed), pa.array(ratio, pa.float64()), pa.array(odd, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *columns], names)

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in numbers) + ", base_failed boolean, kept boolean, ratio double, odd_chunks long"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, schema)
