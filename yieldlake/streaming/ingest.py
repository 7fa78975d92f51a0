"""Ingesting captured pages continuously, with the same stored result as the batch job.

Each micro-batch is first landed, partitioned by run, under a folder named by its batch
id, so a replayed batch overwrites its own landing instead of adding copies.  A run
is then ingested as soon as its listing has arrived and every listed fund's page (or
its failed fetch) has arrived too; ingesting replaces the run's stored rows as a
whole, so a run touched again by a later batch is simply ingested again.  A small table
beside the store says which runs still wait for pages.  When the source is exhausted,
``flush`` reads and ingests only those: their missing pages never came and are reported
as missing.  A run whose listing turns out unreadable after
it was stored loses its stored rows, since a batch ingest would have given it none.

A read that fails stops the batch, which the next start repeats.

Progress lives in the query's checkpoint; landed files, the store and the outcome
table are all written idempotently, so stopping and restarting at any point yields
the same final tables with no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from yieldlake import schemas
from yieldlake.operators import extract as X
from yieldlake.plans import ingest as I
from yieldlake.sources import store as ST

OUTCOMES = "ingest_outcomes"
OUTCOME_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("position", IntegerType()),
        StructField("ticker", StringType()),
        StructField("outcome", StringType()),
        StructField("message", StringType()),
        StructField("payouts", IntegerType()),
    ]
)


#: One row per landed run: whether it still waits for pages.
PROGRESS = "ingest_progress"
PROGRESS_SCHEMA = StructType([StructField("waiting", BooleanType()), StructField("run_id", StringType())])


def landed(spark: SparkSession, landing: str) -> DataFrame:
    if not ST.exists(spark, landing):
        return spark.createDataFrame([], schemas.CAPTURES)
    return spark.read.schema(schemas.CAPTURES).parquet(landing)


def ready_runs(captures: DataFrame) -> DataFrame:
    """Runs whose listing arrived and whose every listed page has a capture row."""
    with_listing = captures.where(F.col("kind") == "listing").select("run_id").distinct()
    entries = X.listing_extract(captures).select("run_id", "url")
    fetched = captures.where(F.col("kind") == "detail").select("run_id", "url").distinct()
    waiting = entries.join(fetched, ["run_id", "url"], "left_anti").select("run_id").distinct()
    return with_listing.join(waiting, "run_id", "left_anti")


def _publish_outcomes(outcomes: DataFrame, store: str) -> None:
    ST.write_runs(outcomes, store, OUTCOMES)


def ingest_runs(spark: SparkSession, captures: DataFrame, store: str) -> None:
    """Ingest the given captures into the store and record their outcomes.

    Stored runs among them that no longer have a listing entry are emptied.
    """
    result = I.ingest_into(spark, captures, store)
    listed = result.outcomes.select("run_id").distinct()
    stored = outcomes(spark, store).select("run_id").distinct()
    gone = captures.select("run_id").distinct().join(listed, "run_id", "left_anti").join(stored, "run_id", "left_semi")
    gone = [r.run_id for r in gone.collect()]
    for table in (ST.SNAPSHOTS, ST.PAYOUTS, ST.ERRORS):
        ST.clear_runs(spark, store, table, gone)
    ST.clear_runs(spark, store, OUTCOMES, gone, OUTCOME_SCHEMA)
    _publish_outcomes(result.outcomes, store)


def _of_runs(captures: DataFrame, runs: set[str | None]) -> DataFrame:
    """Captures of the given runs; a filter on the landing's partitions, so no other run is read."""
    named = F.col("run_id").isin(sorted(r for r in runs if r is not None))
    return captures.where(named | F.col("run_id").isNull() if None in runs else named)


def _note(spark: SparkSession, store: str, runs: set[str | None], waiting: set[str | None]) -> None:
    rows = [(r in waiting, r) for r in runs]
    if rows:
        ST.write_runs(spark.createDataFrame(rows, PROGRESS_SCHEMA), store, PROGRESS)


def waiting_runs(spark: SparkSession, store: str) -> set[str | None]:
    """Landed runs that still wait for pages."""
    path = f"{store}/{PROGRESS}.parquet"
    if not ST.exists(spark, path):
        return set()
    return {r.run_id for r in spark.read.schema(PROGRESS_SCHEMA).parquet(path).where("waiting").collect()}


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str, store: str) -> None:
    batch.write.mode("overwrite").partitionBy("run_id").parquet(f"{landing}/batch_id={batch_id}")
    touched = {r.run_id for r in landed(spark, f"{landing}/batch_id={batch_id}").select("run_id").distinct().collect()}
    pages = _of_runs(landed(spark, landing), touched)
    ready = {r.run_id for r in ready_runs(pages).where("run_id is not null").collect()}
    # Noted as waiting until they are stored, so a flush after a stop in between misses none.
    _note(spark, store, touched, touched)
    ingest_runs(spark, _of_runs(pages, ready), store)
    _note(spark, store, ready, set())


def flush(spark: SparkSession, landing: str, store: str) -> None:
    """Ingest every landed run that still waits for pages: they never came.

    That includes runs stored earlier whose listing has grown since.  A run flushed once
    is read again only when more of its pages arrive.
    """
    waiting = waiting_runs(spark, store)
    if waiting:
        ingest_runs(spark, _of_runs(landed(spark, landing), waiting), store)
        _note(spark, store, waiting, set())


def outcomes(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/{OUTCOMES}.parquet"
    if not ST.exists(spark, path):
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path).select(*OUTCOME_SCHEMA.fieldNames())


def start(
    spark: SparkSession, captures: DataFrame, landing: str, store: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, landing, store)

    return (
        captures.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
