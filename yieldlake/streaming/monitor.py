"""Running counts kept up to date while captures and error rows stream in.

Both monitors keep their state in Spark's checkpointed state store, so a restarted
query resumes from the last committed batch and never counts a row twice.  Each
micro-batch rewrites the small per-run result table in full (complete output mode),
so the table always holds the counts of every row seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def capture_counts(captures: DataFrame) -> DataFrame:
    """Per run: listing pages, detail pages, failed fetches and HTML bytes, repeats once.

    Exact repeats share (run_id, url), so the stateful de-duplication keeps one key per
    page; the per-run aggregate that follows holds one row per run.  Page sizes are taken
    first, so no markup is shuffled.
    """
    sizes = captures.select("run_id", "url", "kind", F.octet_length("html").alias("bytes"))
    pages = sizes.dropDuplicates(["run_id", "url"])
    detail = F.col("kind") == "detail"
    return pages.groupBy("run_id").agg(
        F.sum(F.when(F.col("kind") == "listing", 1).otherwise(0)).cast("long").alias("listing_pages"),
        F.sum(F.when(detail, 1).otherwise(0)).cast("long").alias("detail_pages"),
        F.sum(F.when(detail & F.col("bytes").isNull(), 1).otherwise(0)).cast("long").alias("failed_fetches"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("html_bytes"),
    )


def error_groups(errors: DataFrame) -> DataFrame:
    """Rows per (run, message, ticker); the per-message roll-up happens per batch."""
    return errors.groupBy("run_id", "message", "ticker").agg(F.count(F.lit(1)).alias("rows"))


def roll_up_errors(groups: DataFrame) -> DataFrame:
    return groups.groupBy("run_id", "message").agg(
        F.sum("rows").cast("long").alias("funds"),
        F.count(F.col("ticker")).cast("long").alias("tickers"),
    )


def _overwrite_with(target: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(target)

    return write


def start_capture_monitor(captures: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        capture_counts(captures)
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_with(target))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_error_summary(errors: DataFrame, target: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        error_groups(errors)
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_with(target, roll_up_errors))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
