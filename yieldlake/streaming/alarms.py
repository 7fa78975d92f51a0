"""Alarms for funds whose pages fail run after run, kept up to date while runs stream in.

Spark's state store holds, per fund, the runs that listed it and whether each could be
read.  When rows of a fund arrive, its alarms are worked out anew from all its runs, so a
late row corrects an alarm raised or cleared before, whatever the order of arrival.

Each batch writes the alarms of the funds it touched under its own number.  A batch that is
repeated after a stop replaces its folder, and the newest batch of a fund is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LIMIT = 2
WRITTEN = "ticker string, alarms array<struct<first_failed_run: string, raised_run: string, failed_runs: long, cleared_run: string>>, batch long"


def readings(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per stored snapshot (``read``) and error, of a batch or a stream."""
    seen = lambda rows, read: rows.select("ticker", "run_id", F.lit(read).alias("read"))
    return seen(snapshots, True).unionByName(seen(errors, False))


def fund_runs(rows: DataFrame) -> DataFrame:
    """Per fund, the distinct runs that read it and those that failed."""
    return rows.groupBy("ticker").agg(F.collect_set(F.struct("run_id", "read")).alias("runs"))


def failed_series(funds: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Per fund, every unbroken series of at least ``limit`` failed runs and the run that ended it.

    A run counts as read if any of its rows for the fund was.  A fund has one row per run.
    """
    runs = funds.select("ticker", F.inline("runs")).groupBy("ticker", "run_id").agg(F.max("read").alias("read"))
    order = Window.partitionBy("ticker").orderBy("run_id")
    read_run = F.when(F.col("read"), F.col("run_id"))
    marked = runs.withColumns(
        {
            "series": F.count(read_run).over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "cleared_run": F.first(read_run, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    series = marked.where("not read").groupBy("ticker", "series").agg(F.array_sort(F.collect_list("run_id")).alias("failed"), F.first("cleared_run").alias("cleared_run"))
    return series.where(F.size("failed") >= limit).select(
        "ticker",
        F.get("failed", F.lit(0)).alias("first_failed_run"),
        F.get("failed", F.lit(limit - 1)).alias("raised_run"),
        F.size("failed").cast("long").alias("failed_runs"),
        "cleared_run",
    )


def start(rows: DataFrame, target: str, checkpoint: str, trigger: dict, limit: int = LIMIT) -> StreamingQuery:
    """Keep the alarms under ``target`` up to date with the streamed ``readings``."""

    def write(funds: DataFrame, batch: int) -> None:
        # A fund without alarms is written too, as it may have had some before.
        alarms = failed_series(funds, limit).groupBy("ticker").agg(F.collect_list(F.struct("first_failed_run", "raised_run", "failed_runs", "cleared_run")).alias("alarms"))
        funds.select("ticker").join(alarms, "ticker", "left").write.mode("overwrite").parquet(f"{target}/batch={batch}")

    return fund_runs(rows).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def current(spark: SparkSession, target: str) -> DataFrame:
    """The alarms as of the newest batch of every fund."""
    written = spark.read.schema(WRITTEN).parquet(target)
    return written.groupBy("ticker").agg(F.max_by("alarms", "batch").alias("alarms")).select("ticker", F.inline("alarms"))
