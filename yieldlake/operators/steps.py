"""Lasting shifts of a fund's payout level, told apart from single high or low payments.

A fund's payments are cut into stretches of six or more, each with its own mean.  A cut
must lower the squared distances from the means by more than its price, three times the usual squared
jump between neighbours times the logarithm of the series' length.  The cheapest cutting of all is found
by working backwards: the best way to cut the payments from each one on, given the best ways for later ones.

A series has one payment per date, so it is bounded by the calendar and fits one row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors get this module's code with each task, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST, PRICE = 6, 3.0
#: Costs closer than this share of the series' spread are equal; binary rounding stays far below it.
EQUAL = 1e-10


def cutting(amounts: np.ndarray) -> list[int]:
    """Where the cheapest cutting's stretches start, 0 first; of equal ones the fewest stretches, then the earliest cuts."""
    n = len(amounts)
    jumps = (np.diff(amounts) ** 2).sum() / (2 * max(n - 1, 1))
    if n < 2 * SHORTEST or jumps == 0:
        return [0]
    price = PRICE * jumps * np.log(n)
    centred = amounts - amounts.mean()
    sums, squares = (np.r_[0, np.cumsum(c)] for c in (centred, centred**2))
    cost, stretches, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - SHORTEST, -1, -1):
        ends = np.r_[i + SHORTEST : n - SHORTEST + 1, n].astype(int)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + cost[ends] + price * (ends < n)
        equal = ends[total <= total.min() + EQUAL * squares[n]]
        end = equal[np.argmin(stretches[equal])]
        cost[i], stretches[i], following[i] = total[ends == end][0], stretches[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def payout_steps(events: DataFrame) -> DataFrame:
    """One row per lasting shift: its first payment's date, the mean amount before and after, and how many payments it lasted.

    ``events`` has one row per ``ticker`` and ``paid_on``; amounts of 0 are left out, and funds with fewer than twelve others.
    """
    paid = events.where("amount > 0").select("ticker", F.struct("paid_on", F.col("amount").cast("double").alias("amount")).alias("payment"))
    series = paid.groupBy("ticker").agg(F.array_sort(F.collect_list("payment")).alias("payments")).where(F.size("payments") >= 2 * SHORTEST)
    names = ["ticker", "shifted_on", "level_before", "level_after", "payments"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, ticker in enumerate(batch.column(0).to_pylist()):
                payments = batch.column(1).slice(i, 1).flatten()
                dates, amounts = payments.field(0), payments.field(1).to_numpy()
                starts = cutting(amounts)
                levels = [part.mean() for part in np.split(amounts, starts[1:])]
                lengths = np.diff([*starts, len(amounts)])
                rows += [(ticker, dates[s].as_py(), levels[k], levels[k + 1], int(lengths[k + 1])) for k, s in enumerate(starts[1:])]
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            types = (pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return series.mapInArrow(run, "ticker string, shifted_on date, level_before double, level_after double, payments long")
