"""The fund store: snapshots, payouts and errors as Parquet folders partitioned by run.

Each table lives at ``<store>/<table>.parquet/run_id=<run>/``.  Payout rows carry the
run of their snapshot as the partition value, so a crawl run is a set of three
partitions.  Writes use dynamic partition overwrite: the partitions of the runs being
written are replaced as a whole and every other run is left byte-for-byte untouched.
Readers use ``sources.tables`` with the declared schemas.

A run being replaced that has no new rows in one of the tables (every fund of a
re-ingested run now fails, say) is emptied in that table with Spark's static-partition
``INSERT OVERWRITE``, so no stale rows of the old run survive there.

Publishing order matters because the latest run is defined by the snapshot table:
payouts and errors are written first and snapshots last, so a reader never sees a new
run's snapshots before their payouts.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldlake import schemas
from yieldlake.sources import tables as T

SNAPSHOTS, PAYOUTS, ERRORS = "fund_snapshots", "fund_payouts", "fund_errors"

#: Bytes of rows handed to a Python worker at once, where whole texts go there.
BATCH = 1 << 22
#: The folder of the tables that ``settled`` deletes, while it runs.
_STEPS: ContextVar[str | None] = ContextVar("steps", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session checkpoints to; required for writing scratch tables.

    A session on one machine (``local`` master) that names none gets a new temporary folder.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="yieldlake-checkpoints-"))
        found = context.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that holds all tables this application writes for itself.

    The folder is ``<checkpoint folder>/yieldlake/<application id>``; results may still be
    read from it, so it is for the user to delete, once they are saved elsewhere.
    """
    folder = _STEPS.get() or f"{checkpoint_root(spark)}/yieldlake/{spark.sparkContext.applicationId}"
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def new_store(spark: SparkSession) -> str:
    """A fresh, empty store folder under the session's checkpoint folder."""
    return scratch_path(spark, "store")


def materialize(df: DataFrame, name: str = "frame") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, but computes the frame a single time
    (an eager ``checkpoint`` runs it twice: once to count, once to save) and keeps it
    columnar and compressed.  Later stages read only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns, as ``materialize`` does, and delete the tables it wrote on the way.

    For jobs whose steps take far more room than their result.  ``make`` must not hand out
    frames that read its own steps, save through its result.
    """
    path, steps = scratch_path(spark, name), scratch_path(spark, f"{name}-steps")
    outer = _STEPS.set(steps)
    try:
        df = make()
        df.write.parquet(path)
    finally:
        _STEPS.reset(outer)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(steps)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def in_small_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile hand rows to Python by ``BATCH`` bytes, not by thousands of rows of any length.

    A batch stands in memory several times over: in Spark's buffers, in the worker's, and as the worker's copies.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(BATCH))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_runs(df: DataFrame, store: str, name: str) -> None:
    """Replace the partitions of the runs present in ``df``; keep every other run.

    Rows are grouped by run first, so that the number of files follows the size of each run;
    adaptive execution splits large runs and joins small ones.
    """
    (
        df.hint("rebalance", F.col("run_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(T.table_path(store, name))
    )


def _sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists in whatever store holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def clear_runs(
    spark: SparkSession, store: str, name: str, run_ids: list[str], schema: StructType | None = None
) -> None:
    """Empty the partitions of ``run_ids`` in one store table; other runs are untouched.

    Uses a static-partition ``INSERT OVERWRITE`` of no rows through a table definition
    over the folder that exists only for this call (dropping it leaves the data).  Runs
    that the table doesn't hold need no work.
    """
    schema, path = schema or schemas.TABLES[name], T.table_path(store, name)
    if not run_ids or not exists(spark, path):
        return
    run_ids = sorted(_runs_of(spark.read.schema(schema).parquet(path).where(F.col("run_id").isin(run_ids))))
    if not run_ids:
        return
    data = [f for f in schema.fields if f.name != "run_id"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
    tag = uuid.uuid4().hex
    view, table = f"yieldlake_no_rows_{tag}", f"yieldlake_runs_{tag}"
    spark.createDataFrame([], schema).select(*[f.name for f in data]).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE TABLE {table} ({columns}, run_id string) USING parquet PARTITIONED BY (run_id) "
        f"LOCATION {_sql_text(path)}"
    )
    try:
        for run_id in run_ids:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run_id = {_sql_text(run_id)}) SELECT * FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)


def _runs_of(df: DataFrame) -> set[str]:
    """The distinct run ids of a batch of new rows (one small row per run)."""
    return {r[0] for r in df.select("run_id").distinct().collect() if r[0] is not None}


def payouts_with_run(payouts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Payout rows with the run of their snapshot; NULL run for orphans (kept as they are)."""
    runs = snapshots.select(F.col("snapshot_id").alias("__sid"), F.col("run_id"))
    joined = payouts.join(runs, payouts["snapshot_id"] == runs["__sid"], "left")
    return joined.select(*schemas.PAYOUTS.fieldNames(), "run_id")


def publish(
    store: str,
    snapshots: DataFrame,
    payouts_by_run: DataFrame,
    errors: DataFrame,
    runs: set[str] | None = None,
    present: dict[str, set[str]] | None = None,
) -> None:
    """Write one batch of runs whole: payouts, then errors, then snapshots.

    ``runs`` names every run the batch replaces; a run with no new rows in a table is
    emptied there, so the three tables always hold the same version of each run.
    ``present`` may give, per table, the runs that do have new rows, when the caller
    already knows them; otherwise they are read from the new rows.
    """
    spark = snapshots.sparkSession
    tables = [
        (PAYOUTS, payouts_by_run),
        (ERRORS, errors.select(*schemas.ERRORS.fieldNames())),
        (SNAPSHOTS, snapshots.select(*schemas.SNAPSHOTS.fieldNames())),
    ]
    for name, rows in tables:
        write_runs(rows, store, name)
        if runs:
            have = present[name] if present is not None else _runs_of(rows)
            clear_runs(spark, store, name, sorted(set(runs) - have))


def import_history(
    spark: SparkSession, source_root: str, store: str, names: tuple[str, ...] = (SNAPSHOTS, PAYOUTS, ERRORS)
) -> None:
    """Copy the ``names`` tables kept as plain Parquet into a run-partitioned store; others start empty."""
    snaps, pays, errs = T.history(spark, source_root)
    copied = {SNAPSHOTS: snaps, PAYOUTS: payouts_with_run(pays, snaps), ERRORS: errs}
    publish(store, *(rows.where(F.lit(name in names)) for name, rows in copied.items()))


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return T.history(spark, store)
