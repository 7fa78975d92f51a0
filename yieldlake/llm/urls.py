"""URL filtering against a sorted array of rule digests.

Rules are sorted by the 64-bit xxhash of their text in one file, which every executor
receives once and maps into memory, so all its Python workers share the pages.  Each
host suffix and path start that a rule could have is hashed, found by vectorised binary
search, and compared with the stored rule text, so a hash collision never decides.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a host with its subdomains, and a path start."""

    verdict: str
    host: str
    path: str


class Digests:
    """The rule file: a header of counts, then digests, text ends, verdicts, path lengths and texts."""

    def __init__(self, path: str):
        n, lengths = np.fromfile(path, np.int64, 2)
        at = 16

        def part(count: int, kind: type) -> np.ndarray:
            nonlocal at
            found = np.memmap(path, kind, "r", at, count) if count else np.zeros(0, kind)
            at += found.nbytes
            return found

        self.keys, self.ends = part(n, np.uint64), part(n + 1, np.int64)
        self.lengths, self.blocks = part(lengths, np.int64), part(n, np.uint8)
        self.texts = part(int(self.ends[-1]), np.uint8)

    @staticmethod
    def write(rules: Iterable[Rule], path: str) -> None:
        """Later rules for the same host and path replace earlier ones."""
        texts = {f"{r.host}\0{r.path}".encode(): r.verdict == "block" for r in rules}
        rows = sorted((xxh64_intdigest(t), t, blocks) for t, blocks in texts.items())
        lengths = sorted({len(t.split(b"\0", 1)[1].decode()) for t in texts})
        with open(path, "wb") as out:
            for values, kind in (
                ([len(rows), len(lengths)], np.int64),
                ([r[0] for r in rows], np.uint64),
                (np.cumsum([0, *(len(r[1]) for r in rows)]), np.int64),
                (lengths, np.int64),
                ([r[2] for r in rows], np.uint8),
            ):
                out.write(np.array(values, kind).tobytes())
            out.write(b"".join(r[1] for r in rows))

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The rule number of each text, -1 for none."""
        wanted = np.array([xxh64_intdigest(t) for t in texts], np.uint64)
        found = np.full(len(texts), -1, np.int64)
        at = np.searchsorted(self.keys, wanted)
        open_ = np.flatnonzero(at < len(self.keys))
        while len(open_):
            open_ = open_[self.keys[at[open_]] == wanted[open_]]
            for i in open_:
                if self.texts[self.ends[at[i]] : self.ends[at[i] + 1]].tobytes() == texts[i]:
                    found[i] = at[i]
            at[open_] += 1
            open_ = open_[(found[open_] < 0) & (at[open_] < len(self.keys))]
        return found


def judge(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page's url.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, lower-cased; the
    path runs on to ``?``, ``#`` or the end.  Both are empty for a null url or one without
    ``://``.  Of the rules that fit, the one with the longest host and path together
    decides, and the longer host among equals; a url that none fits gets ``otherwise``.
    The list is given whole by the caller, whose memory bounds it.
    """
    # The driver's copy only feeds addFile, which hands every executor its own.
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = f"{os.path.basename(folder)}.bin"
    Digests.write(rules, os.path.join(folder, name))
    pages.sparkSession.sparkContext.addFile(os.path.join(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = Digests(SparkFiles.get(name))
        for batch in batches:
            probes, owner, size = [], [], []
            for i, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                labels = host.split(".")
                for k in range(len(labels)) if host else ():
                    suffix = ".".join(labels[k:])
                    for n in digests.lengths[digests.lengths <= len(path)]:
                        probes.append(f"{suffix}\0{path[:n]}".encode())
                        owner.append(i)
                        size.append((len(suffix) + int(n), len(suffix)))
            best: dict[int, tuple] = {}
            for i, length, text, rule in zip(owner, size, probes, digests.find(probes), strict=True):
                if rule >= 0:
                    best[i] = max(best.get(i, ((-1, -1),)), (length, text, rule))
            fits = [best.get(i) for i in range(batch.num_rows)]
            rule = pa.array([f and f[1].replace(b"\0", b"").decode() for f in fits], pa.string())
            verdict = pa.array([("allow", "block")[digests.blocks[f[2]]] if f else otherwise for f in fits], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    part = lambda n: F.coalesce(F.regexp_extract("url", "(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    parsed = pages.select("page_id", F.translate(part(1), UPPER, UPPER.lower()).alias("host"), part(2).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return parsed.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
