"""One master table of fund data in place of a copy per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.operators.history import first_row_per_ticker

MASTER = ["url", "name", "fund_type", "sector", "registered_on", "shares", "notes", "fees"]


def fund_versions(snapshots: DataFrame) -> DataFrame:
    """Each fund's successive versions of its master data, with the first and last run that stored them.

    Neighbouring runs of the fund with equal data, nulls included, make one version; data that
    return after a change open another.  A fund listed twice in a run counts with its first
    row.  Any run's data can be read back: its version is the one with ``first_run <= run_id <= last_run``.
    """
    rows = first_row_per_ticker(snapshots, ["snapshot_id", *MASTER])
    by_run = Window.partitionBy("ticker").orderBy("run_id")
    data = F.struct(*MASTER)
    changed = ~data.eqNullSafe(F.lag(data).over(by_run))
    numbered = rows.withColumn("changed", changed.cast("int"))
    numbered = numbered.withColumn("version", F.sum("changed").over(by_run.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    latest = F.max("run_id").over(Window.partitionBy("ticker"))
    versions = numbered.withColumn("latest", latest).groupBy("ticker", "version").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count("*").alias("runs"),
        (F.max("run_id") == F.max("latest")).alias("is_current"),
        F.any_value(data).alias("data"),
    )
    return versions.select("ticker", "version", "first_run", "last_run", "runs", "is_current", "data.*")
