"""Session settings the jobs are designed for at large scale.

The library never changes a running session's settings; a deployment applies these
when it builds its session, and adjusts the sizes to its cluster:

    SparkSession.builder.config(map=scale_conf()).getOrCreate()
"""

from __future__ import annotations

SCALE_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (one snapshot carries a large share of all payouts), and turn a
    # sort-merge join into a broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Plan-time broadcasts follow the same measured bound.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Read Parquet in splits that fit comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Upper bound for shuffles; adaptive execution coalesces down from it.
    "spark.sql.shuffle.partitions": "8000",
    # Keep run partitions of the store intact when a run is re-ingested.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen pages, error groups) lives in RocksDB, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def scale_conf(**overrides: str) -> dict[str, str]:
    """The settings above, with any given overrides."""
    conf = dict(SCALE_CONF)
    conf.update(overrides)
    return conf
