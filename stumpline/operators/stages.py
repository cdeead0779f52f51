"""Execution helpers for checkpointing, partition sizing and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A task can sort or aggregate this many delivery rows in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
# Parquet size of ``ROWS_PER_TASK`` delivery rows.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
# Spark's defaults assume modest compression and would put tens of millions of deliveries in a task.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# The initial partition count last set by ``ensure_shuffle_partitions``. Any other value is user-set.
_ALLOWED_TASKS_SETTING = "spark.stumpline.allowedTasks"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stumpline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before costly per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def task_count_for_rows(row_count: int) -> int:
    """Return the number of tasks needed for each task's rows to fit in memory."""
    return max(1, math.ceil(row_count / ROWS_PER_TASK))


def task_count_for_files(df: DataFrame) -> int:
    """Estimate the task count for delivery data from its file sizes, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    file_sources = (
        source for source in sources if source.nodeName() == "LogicalRelation"
    )
    source_bytes = sum(
        int(str(source.stats().sizeInBytes())) for source in file_sources
    )
    return math.ceil(source_bytes / STORED_BYTES_PER_TASK)


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of delivery data from its file sizes, without running a job."""
    return task_count_for_files(df) * ROWS_PER_TASK


def set_default_conf(spark: SparkSession, setting: str, value: str | int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def use_small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Limit the session's Arrow batches to about ``size`` bytes, unless already configured.

    Spark's default lets a batch of documents grow to tens of megabytes. Each task
    holds several copies off-heap, and the allocators of the JVM and of reused Python
    workers retain that memory afterwards. The batch size does not affect results.
    """
    set_default_conf(spark, BATCH_BYTES_SETTING, size)


def use_small_tasks(spark: SparkSession) -> None:
    """Reduce the session's scan and shuffle partition sizes, unless already configured."""
    for setting, size in _SMALL_TASK_SETTINGS.items():
        set_default_conf(spark, setting, size)


def use_small_tasks_if_large(df: DataFrame) -> DataFrame:
    """Call ``use_small_tasks`` if the scan needs more than one task per core; return ``df``."""
    if task_count_for_files(df) > df.sparkSession.sparkContext.defaultParallelism:
        use_small_tasks(df.sparkSession)
    return df


def ensure_shuffle_partitions(spark: SparkSession, tasks: int) -> int:
    """Raise the initial shuffle partition count to at least ``tasks``; return the effective count.

    Adaptive query execution coalesces an aggregation's small partitions but never splits
    its large ones, so with a fixed count each task would grow with the table. A
    user-configured initial partition count is not overridden.
    """
    # This module is pickled by value for tasks, so it cannot define a lock of its own.
    with spark.sparkContext._lock:
        default_count = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        initial_count = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        current_count = max(default_count, int(initial_count or 0))
        if initial_count != spark.conf.get(_ALLOWED_TASKS_SETTING, None) or (
            not initial_count and tasks <= default_count
        ):
            return current_count
        for setting in (_INITIAL_PARTITIONS_SETTING, _ALLOWED_TASKS_SETTING):
            spark.conf.set(setting, max(tasks, current_count))
        return max(tasks, current_count)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from the row count.

    Later joins on the keys, and aggregations that include them, need no further shuffle.
    A match's deliveries stay adjacent in this shuffle, so it compresses very well.
    If a single key exceeds ``ROWS_PER_TASK``, ``df`` is returned unchanged: map-side
    aggregation and adaptive skew joins then handle the skewed key.
    """
    row_count, max_rows_per_key = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not row_count or max_rows_per_key > ROWS_PER_TASK:
        return df
    return repartition_evenly(df, row_count, *keys)


def repartition_evenly(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Shuffle ``row_count`` rows into evenly sized partitions. No key may be too large for a task."""
    spark = df.sparkSession
    tasks = task_count_for_rows(row_count)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than a join's other side has, Spark would shuffle the rows again.
    shuffle_partitions = ensure_shuffle_partitions(
        spark, max(tasks, task_count_for_files(df))
    )
    return df.repartition(max(tasks, shuffle_partitions), *keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, waiting for all of them before raising any failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, job: Callable[[], Any]) -> Iterator[Future]:
    """Run a job in a background thread; on exit, wait for it and raise any failure."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield future
    future.result()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
