"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from stumpline.llm import arrays
from stumpline.operators import stages

ROW_KEY = ["id_key", "text_key"]

# A task needs about 200 MB to sort a bucket holding the words of this much text.
_TEXT_BYTES_PER_BUCKET = 16 << 20
BATCH_BYTES_SETTING = stages.BATCH_BYTES_SETTING
use_small_batches = stages.use_small_batches


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, then clean up its upstream shuffle files.

    Shuffle files otherwise remain until the next garbage collection, so a job's
    disk usage would be the sum of its steps instead of its largest step. Materializing
    an aggregate before a join on its key also lets adaptive execution split skewed keys.
    """
    checkpointed_df = stages.checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def row_key() -> list[Column]:
    """Return a document's ``ROW_KEY`` columns: never null, and equal only for equal texts.

    Duplicate texts with different ids get different keys, so they do not skew one task.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(-1))
    return [doc_id.alias("id_key"), xxhash64("text").alias("text_key")]


def nest_input_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select the working columns, nesting the input columns in a struct to avoid name clashes."""
    return df.select(struct("*").alias("stowed"), *working_cols)


def restore_input_columns(df: DataFrame, **added: Column) -> DataFrame:
    """Unnest the input columns and append ``added``, replacing any columns of the same name."""
    input_names = df.schema["stowed"].dataType.names
    output_cols = {
        name.lower(): col("stowed")[name].alias(name) for name in input_names
    }
    output_cols.update({name: column.alias(name) for name, column in added.items()})
    return df.select(*output_cols.values())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(docs: DataFrame) -> int:
    """Return the number of buckets needed for each to fit in a task, at one entry per word."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(docs)
    return num_partitions * max(
        1, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions - 0.5)
    )


def pack_into_buckets(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries into one row per ``bucket``, with one binary value per column.

    Shuffle cost depends far more on row count than on bytes, so entries are shuffled in bulk.
    """
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = arrays.run_offsets(bucket_ids[order])
    packed = {
        name: arrays.to_binary(values[order], bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def reduce_buckets(
    packed_df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``reduce_fn`` to each bucket of the rows produced by ``pack_into_buckets``."""

    def reduce_and_release(bucket: pa.Table) -> pa.Table:
        reduced = reduce_fn(bucket)
        arrays.release_memory()
        return reduced

    partitioned_df = packed_df.repartitionById(shuffle_partitions(packed_df), "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(reduce_and_release, schema)


def unpack(packed: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return all entries of one column packed by ``pack_into_buckets``."""
    chunks = [arrays.from_binary(chunk)[0] for chunk in packed[column].chunks]
    return np.concatenate(chunks).view(dtype)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches up to ``max_bytes``. Batches are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield _drain_batches(buffer)
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so the rows are not kept in memory twice."""
    merged = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    batches.clear()
    return merged


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key change after ``min_rows`` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        start = 0
        for boundary in arrays.run_offsets(pending[key].to_numpy())[:-1].tolist():
            if boundary - start >= min_rows:
                yield pending[start:boundary]
                start = boundary
        pending = pending[start:]
    if pending is not None and len(pending):
        yield pending
