"""Start and await the streaming queries that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stumpline.sources.tables import Load, Table

EVERY_THREE_MINUTES = "3 minutes"


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch. Without an interval, use the ``availableNow`` trigger."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def start_table_stream(
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state next to ``table`` so it can resume."""
    checkpoint_dir = table.layer / "_checkpoints" / table.spec.name
    return start_foreach_batch(
        stream_df, write_batch, checkpoint_dir.path, trigger_interval, output_mode
    )


def start_upsert_stream(
    table: Table,
    changes_df: DataFrame,
    upsert: Callable[[DataFrame, Load], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation, exactly once per micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = Load(batch_id + 1)
        if load.number > table.last_load():
            upsert(batch_df, load)
        else:
            # Spark replays a batch that was written but not committed. Consume it to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return start_table_stream(
        table, changes_df, write_batch, trigger_interval, "update"
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for each query to terminate. If an error is raised, stop all of them."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
