"""Content-defined anchors: positions that equal stretches of text agree on.

Among the grams that a window of ``width`` bytes holds, the one with the smallest hash is
the window's anchor.  Equal windows have equal anchors at equal offsets wherever they
stand, so comparing windows that share an anchor finds every repeated window.
Neighbouring windows mostly share theirs, which leaves one anchor for every stretch.
"""

from __future__ import annotations

import numpy as np

from yieldlake.llm import text as T

GRAM_BYTES = 40


def stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The stretches of neighbouring windows with one anchor, in text order.

    ``owner`` is the text; windows start at ``first`` to ``last`` (in ``data``).  ``anchor``
    is the hash of the anchor gram, and ``same`` that of all bytes the windows cover
    together with the anchor's place among them.  No window crosses from one text to the next.
    """
    grams, span = len(data) - GRAM_BYTES + 1, width - GRAM_BYTES + 1
    starts = len(data) - width + 1
    if starts < 1:
        none = np.zeros(0, np.int64)
        return {"owner": none, "first": none, "last": none, "anchor": none.view(np.uint64), "same": none.view(np.uint64)}
    prefix = T.prefixes(data)
    hashes = T.mix((prefix[GRAM_BYTES:] - prefix[:grams]) * T.powers(len(prefix), T.INVERSE)[:grams])
    # The position in the low bits makes the leftmost of equal grams the smallest.
    keys = (hashes & ~np.uint64((1 << 26) - 1)) | (np.arange(grams, dtype=np.uint64) & np.uint64((1 << 26) - 1))
    # Sliding minimum: of each block's tail up to its end, and of the next block's head.
    padded = np.full(-(-grams // span) * span + span, np.iinfo(np.uint64).max, np.uint64)
    padded[:grams] = keys
    blocks = padded.reshape(-1, span)
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(tails[:starts], heads[span - 1 : span - 1 + starts])
    owner = np.searchsorted(offsets, np.arange(starts), "right") - 1 if len(offsets) > 2 else np.zeros(starts, np.int64)
    inside = np.arange(starts) + width <= offsets[owner + 1]
    new = np.ones(starts, bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    at = (least[first] & np.uint64((1 << 26) - 1)).astype(np.int64)
    at += (first - at + (1 << 25)) >> 26 << 26  # restore the high bits of the position
    covered = T.spans(prefix, first, ends + width)
    same = T.mix(covered * T.GRAM + (at - first).astype(np.uint64) * np.uint64(1 << 20) + (ends - first).astype(np.uint64))
    return {"owner": owner[first], "first": first, "last": ends, "anchor": hashes[at], "same": same}
