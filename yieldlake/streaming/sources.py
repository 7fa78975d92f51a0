"""Reading stored tables as streams of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake import schemas
from yieldlake.sources import tables as T


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with the declared schema.

    A folder is watched for new files.  A table kept as one file is read through a
    one-file glob, since the file source watches folders.
    """
    path = T.table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        parent = path.rsplit("/", 1)[0]
        reader = reader.option("basePath", parent)
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
