"""Joining many rows with a table of counts when some keys are far commoner than others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(rows: DataFrame, table: DataFrame, keys: list[str], common: Column) -> DataFrame:
    """``rows`` inner-joined with ``table``, whose ``keys`` are unique.

    Rows of ``common`` keys stay where they are and the table's few common rows are sent to
    them, so no task gathers such a key; all others meet by shuffle.  The caller bounds the
    common rows: say, keys that make up a thousandth of all rows, of which there can be a
    thousand at most.
    """
    few = F.broadcast(table.where(common))
    near = rows.join(few, keys)
    far = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti").join(table.where(~common), keys)
    return near.unionByName(far)
