"""Skew-resistant ordered calculations over groups of any size.

A window function moves a whole group into one task, and a single team can play a
third of all matches. These operators range-partition the ordered rows instead and
pass only small aggregates between partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    get,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from stumpline.functions.scoring import null_to_zero
from stumpline.operators.lookups import join_null_safe
from stumpline.operators.stages import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_COUNTER_BITS = 33
_BLOCK_ROWS = 4096


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``after + 1`` in sort order; also return the row count.

    Only one count per partition is collected to the driver. Range boundaries are
    sampled, so the partitioned data is checkpointed before anything depends on them.
    """
    local_index = monotonically_increasing_id().bitwiseAND((1 << _COUNTER_BITS) - 1)
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"range_no": spark_partition_id(), output_col: local_index})
    )
    partition_sizes = dict(partitioned_df.groupBy("range_no").count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=after + 1)
    )
    row_number = get(expr(f"array({offsets})"), "range_no") + col(output_col)
    return partitioned_df.withColumn(output_col, row_number).drop("range_no"), sum(
        partition_sizes.values()
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each value within its group, including the current row.

    ``order_by`` must not have ties within a group, and the values must not be null.
    """
    partitioned_df = df.withColumns(dict(values)).repartitionByRange(
        *group_cols, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range_no", spark_partition_id())
    )
    range_keys = [*group_cols, "range_no"]

    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_ranges).alias(f"{name}_in")
                for name in values
            ),
        )
        .dropna(subset=[f"{name}_in" for name in values])
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # At most one group crosses each range boundary, so there are fewer offsets than partitions.
    joined_df = join_null_safe(
        partitioned_df, broadcast(offsets_df), range_keys, "left"
    )
    totals = {
        name: F.sum(name).over(running_window) + null_to_zero(f"{name}_in")
        for name in values
    }
    return joined_df.withColumns(totals).drop(
        "range_no", *(f"{name}_in" for name in values)
    )


def with_lookback_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` rows within a group.

    ``position_col`` must number each group's rows consecutively. The window is
    partitioned into fixed-size blocks, each overlapping the end of the previous block.
    """
    block_size = max(block_rows, max_lookback)
    primary_block = floor(col(position_col) / block_size)
    blocks = sequence(
        primary_block, floor((col(position_col) + max_lookback) / block_size)
    )
    window = Window.partitionBy(*group_cols, "block").orderBy(position_col)
    return (
        df.withColumn("block", explode(blocks))
        .withColumns(dict(build_columns(window)))
        .where(col("block") == primary_block)
        .drop("block")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows, including ties, with their rank in ``place``.

    Spark pushes the rank limit below the shuffle, so only each task's local
    top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def calendar_days(dates_df: DataFrame) -> DataFrame:
    """Return one ``full_dt`` row per day from the min to the max of a single-column DataFrame.

    The result size depends on the date range, not on the number of input rows.
    """
    (date_col,) = dates_df.columns
    date_range_df = dates_df.agg(
        sequence(F.min(date_col), F.max(date_col)).alias("days")
    )
    return date_range_df.select(explode("days").alias("full_dt"))
