"""Streaming ingestion from landed files to the raw table, and from raw to the curated tables.

These streams write the same tables in the same way as the batch jobs, so a warehouse
can be backfilled with one and kept up to date with the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from stumpline.operators.stages import scratch_folder, use_small_tasks
from stumpline.plans.curated import store_curated
from stumpline.plans.raw import load_new_files
from stumpline.sources.tables import Load, Table
from stumpline.streaming.runs import (
    EVERY_THREE_MINUTES,
    start_table_stream,
    start_foreach_batch,
)
from stumpline.warehouse import Warehouse


def start_file_ingest(
    warehouse: Warehouse,
    landing: str,
    every: str | None = EVERY_THREE_MINUTES,
    then: Callable[[Warehouse], object] | None = None,
    prefix: str = "",
    unfinished: str = "",
) -> StreamingQuery:
    """Append files to the raw table as they land, regardless of their modification time.

    Spark's file source tracks every file name on the driver, skips certain names and
    empty files, and reads a file before we can check whether it is already loaded. So a
    rate stream only provides the triggers, and each one runs ``load_new_files``. Loaded
    files are tracked in the warehouse, so ingestion is idempotent if a trigger is replayed.
    ``then`` is called after each trigger, for example to refresh the star schema.
    """

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        load_new_files(warehouse, landing, prefix, unfinished)
        if then:
            then(warehouse)

    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        rate_df, process_batch, scratch_folder(warehouse.spark, "ingest"), every
    )


def start_curated_consumer(
    warehouse: Warehouse, table: Table, every: str | None = EVERY_THREE_MINUTES
) -> StreamingQuery:
    """Stream the raw table into one curated table, tracking its offset independently."""
    raw_table = warehouse.match_raw

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pending_df = batch_df.where(col("load").isin(table.pending_from(raw_table)))
        loads = sorted(pending_df.agg(collect_set("load")).first()[0])
        if loads:
            store_curated(table, pending_df, [*map(Load, loads)])

    # Keep splits small: a task with more loads than concurrent writers sorts all its expanded rows.
    use_small_tasks(warehouse.spark)
    # Micro-batches read every column of the stream, and only deliveries need ``innings``.
    unused_cols = ["meta"] if table == warehouse.deliveries else ["meta", "innings"]
    return start_table_stream(
        table, raw_table.read_stream().drop(*unused_cols), process_batch, every
    )


def start_curated_consumers(
    warehouse: Warehouse, every: str | None = EVERY_THREE_MINUTES
) -> list[StreamingQuery]:
    """Start the three independent consumers of the raw table."""
    return [
        start_curated_consumer(warehouse, table, every)
        for table in warehouse.curated_tables
    ]
