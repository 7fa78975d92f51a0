"""Reading the stored history and the captured pages.

A table lives at ``<root>/<name>.parquet``: either one Parquet file or a folder of
files, possibly partitioned by ``run_id`` (the layout the writers in
``sources.store`` produce).  Either way it is read with its declared schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    # A run-partitioned folder yields run_id last; keep the declared column order.
    return df.select(*schema.fieldNames())


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_snapshots")


def payouts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_payouts")


def errors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_errors")


def fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee texts of runs older than the stored snapshots."""
    return read_table(spark, root, "fund_fees")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored tables: snapshots, payouts and errors."""
    return snapshots(spark, root), payouts(spark, root), errors(spark, root)
