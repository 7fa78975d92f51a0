"""Row numbering over a total order without pulling the rows into one task.

``Window.orderBy`` with no partition key moves every row to a single task, and a window
partitioned by a hot key (one sector holding a third of all funds) does the same for
that key.  ``row_numbers`` instead range-partitions the rows on the full sort key, so
a large group is split across many tasks, then numbers each partition locally and adds
the counts of the partitions before it.  Only one small row per (partition, group)
is aggregated to compute those offsets.

The partition id and the index within the partition are computed once and written,
with the rows, to a table under the session's checkpoint folder; the counting pass
and the numbering pass both read those stored values, so the numbers cannot shift
if a stage is recomputed, and a lost executor resumes from the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.sources.store import materialize

_PID = "__pid"
_IDX = "__idx"


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within ``partition_by``.

    ``order`` must be a total order (end it with a unique column) so the numbers are
    deterministic.  Works for any group size: no group is gathered into one task.
    """
    parts = [F.col(c) for c in partition_by]
    key = parts + _as_columns(order)
    # No explicit partition count: adaptive execution sizes the range partitions, and it
    # only merges neighbouring ones, so partition ids stay in sort order.
    ranged = (
        df.repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id is (partition id << 33) + index within partition.
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    ranged = materialize(ranged, "numbered")
    stats = ranged.groupBy(_PID, *partition_by).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_IDX).alias("__first")
    )
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per (partition, group): at most shuffle-partitions x groups rows.
    o = offsets.select(
        F.col(_PID).alias("__o_pid"),
        *[F.col(c).alias(f"__o_{i}") for i, c in enumerate(partition_by)],
        "__off",
        "__first",
    )
    cond = F.col(_PID) == F.col("__o_pid")
    for i, c in enumerate(partition_by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{i}"))
    out = ranged.join(o, cond, "inner")
    out = out.withColumn(name, (F.col("__off") + F.col(_IDX) - F.col("__first") + 1).cast("int"))
    return out.drop(_PID, _IDX, "__off", "__first", "__o_pid", *[f"__o_{i}" for i in range(len(partition_by))])
