"""Recommended Spark configuration for the jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ball-by-ball Parquet compresses about 30x, so even a small split is expensive to process.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Let a task write accepted and rejected rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # A file stream would otherwise start one task for each new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The live tables retain state indefinitely, so keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh compiles more classes than the default cache holds, and later refreshes reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("stumpline").config(map=conf).getOrCreate()
