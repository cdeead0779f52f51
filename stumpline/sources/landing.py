"""List and read the landing folder, which receives one small JSON file per match.

A large archive has too many files to list on one machine, so batch jobs list the
folder on the executors and treat the listing as a DataFrame. They can then join it
against the files already loaded and read only the new ones. Spark's built-in file
sources support neither step, and do not report empty files.

Every file is treated as data, regardless of its name. If in-progress uploads use a
temporary name, pass a matching pattern to the load jobs as ``unfinished``.
"""

from __future__ import annotations

import math
import os
import posixpath
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stumpline.functions.dates import utc_from_micros
from stumpline.operators.stages import checkpoint, union_all
from stumpline.sources.folders import Folder

_BYTES_PER_TASK = 512 * 1024 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024


def _arrow_uri(spark: SparkSession, landing: str) -> str:
    scheme, _, rest = Folder(spark, landing).uri().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _scan_folders(folders_df: DataFrame, uri: str, entries_per_task: int) -> DataFrame:
    """List files under the given folders, descending until ``entries_per_task`` is reached.

    Subfolders that were not scanned are returned with a null ``size_bytes``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)

        def list_entries(name: str) -> Iterator[arrow_fs.FileInfo]:
            info = file_system.get_file_info(posixpath.join(root, name).rstrip("/"))
            if info.type != arrow_fs.FileType.Directory:
                yield info
            elif isinstance(file_system, arrow_fs.LocalFileSystem):
                # Unlike Arrow's listing, scandir does not load all entries into memory at once.
                with os.scandir(info.path) as dir_entries:
                    yield from (
                        file_system.get_file_info(entry.path) for entry in dir_entries
                    )
            else:
                yield from file_system.get_file_info(arrow_fs.FileSelector(info.path))

        def walk(name: str) -> Iterator[dict]:
            pending, count = [name], 0
            while pending and count < entries_per_task:
                for count, entry in enumerate(
                    list_entries(pending.pop()), start=count + 1
                ):
                    rel_path = entry.path[len(root) :].lstrip("/")
                    if entry.is_file:
                        micros = entry.mtime_ns // 1000
                        yield {
                            "file_name": rel_path,
                            "size_bytes": entry.size,
                            "micros": micros,
                        }
                    elif (
                        entry.type == arrow_fs.FileType.Directory
                        and count < entries_per_task
                    ):
                        pending.append(rel_path)
                    elif entry.type == arrow_fs.FileType.Directory:
                        yield {"file_name": rel_path}
            yield from ({"file_name": subfolder} for subfolder in pending)

        for batch in batches:
            records = chain.from_iterable(map(walk, batch["file_name"].to_pylist()))
            while chunk := list(islice(records, entries_per_task)):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return folders_df.mapInArrow(
        scan_partition, "file_name string, size_bytes bigint, micros bigint"
    )


def list_files(
    spark: SparkSession, landing: str, prefix: str = "", entries_per_task: int = 10_000
) -> DataFrame:
    """Return a snapshot of ``file_name``, ``size_bytes`` and ``modified_ts`` for all landed files.

    ``prefix`` restricts the listing to one subfolder or one file. Names are always
    relative to ``landing``. A task descends into subfolders only for its first
    ``entries_per_task`` entries. Remaining subfolders, at any depth, are
    repartitioned and scanned in the next pass.
    """
    if not Folder(spark, landing).exists():
        raise FileNotFoundError(f"landing folder {landing} does not exist")
    uri, file_dfs = _arrow_uri(spark, landing), []
    null_bigint = lit(None).cast("bigint")
    folders_df = spark.range(1, numPartitions=1).select(
        lit(prefix.strip("/")).alias("file_name"),
        null_bigint.alias("size_bytes"),
        null_bigint.alias("micros"),
    )
    while not file_dfs or not folders_df.isEmpty():
        if file_dfs:
            folders_df = folders_df.repartition(
                spark.sparkContext.defaultParallelism, "file_name"
            )
        entries_df = checkpoint(_scan_folders(folders_df, uri, entries_per_task))
        file_dfs.append(entries_df.where("size_bytes IS NOT NULL"))
        folders_df = entries_df.where("size_bytes IS NULL")
    modified_ts = utc_from_micros(col("micros")).alias("modified_ts")
    return union_all(file_dfs).select("file_name", "size_bytes", modified_ts)


def is_unfinished(pattern: str) -> Column:
    """Check whether ``file_name`` contains a regex match. An empty pattern never matches."""
    return col("file_name").rlike(pattern) if pattern else lit(False)


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing, choosing the partition count from the total file size.

    This triggers a pass over the listing, so checkpoint it first. Checkpointing
    also ensures that a retried task reads the same files.
    """
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(parallelism, math.ceil(total_bytes / _BYTES_PER_TASK))
    return listing_df.select("file_name", "size_bytes", "modified_ts").repartition(
        num_partitions, "file_name"
    )


def file_reader(spark: SparkSession, landing: str) -> Callable:
    """Return a ``mapInArrow`` function that adds a binary ``file_text`` column to a listing.

    It yields a few megabytes at a time, regardless of the input batch size.
    """
    uri = _arrow_uri(spark, landing)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
                with file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    metadata = batch.slice(end - len(contents), len(contents))
                    yield metadata.append_column(
                        "file_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return read_partition


def read_files(listing_df: DataFrame, landing: str) -> DataFrame:
    """Add each listed file's content as ``file_text``, partitioned with ``repartition_by_size``."""
    schema = "file_name string, size_bytes bigint, modified_ts timestamp_ntz, file_text binary"
    files_df = repartition_by_size(listing_df).mapInArrow(
        file_reader(listing_df.sparkSession, landing), schema
    )
    return files_df.withColumn("file_text", col("file_text").cast("string"))
