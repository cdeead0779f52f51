"""Joins between facts and dimensions.

Dimensions grow with the data, so none is broadcast unless Spark or
``can_broadcast`` has checked its size. Otherwise the join shuffles, and adaptive
query execution splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stumpline.operators.stages import union_all

# Per-row overhead in a hash table, excluding string data.
_BYTES_PER_ROW = 64
# Parquet can compress 30x, so this much on disk yields a hash table of up to 240 MB.
_STORED_BYTES_PER_HASH = 8 * 1024 * 1024
# With fewer bits per key, the bitmap's false positive rate is too high to be useful.
_BITS_PER_KEY = 4


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(*dfs: DataFrame) -> bool:
    """Return whether the combined size of narrow DataFrames is within the broadcast threshold.

    The size is computed from the data. Spark's own estimate is based on compressed file
    sizes and, after a join or a checkpoint, can be off by orders of magnitude.
    """

    def estimate_row_sizes(df: DataFrame) -> DataFrame:
        text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
        return df.select((octet_length(text) + _BYTES_PER_ROW).alias("bytes"))

    threshold = _get_broadcast_threshold(dfs[0])
    return (
        union_all(map(estimate_row_sizes, dfs)).agg(F.sum("bytes")).first()[0] or 0
    ) <= threshold


def shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the smaller side's partitions fit in memory, else sort-merge.

    A hash table cannot spill. ``df`` must be no larger than its sources, whose size
    comes from plan statistics without running a job. If that size is unknown,
    sort-merge is used.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if source_bytes <= num_partitions * _STORED_BYTES_PER_HASH
        else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the smaller side fits the threshold, else a shuffle join."""
    return df.hint("broadcast") if can_broadcast(df) else shuffle_hash_if_small(df)


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches of ``keys_df`` and non-matches.

    A bitmap of the key hashes can fit the broadcast threshold when the keys themselves
    do not. Only the possible matches need the exact join. If there are too many keys,
    every row is returned as a possible match.
    """
    num_bits = _get_broadcast_threshold(df) // _BYTES_PER_ROW * 64
    key_types_match = keys_df.dtypes == df.select(keys_df.columns).dtypes
    if (
        num_bits <= 0
        or not key_types_match
        or keys_df.count() * _BITS_PER_KEY > num_bits
    ):
        return df, df.limit(0)
    bit_index = pmod(xxhash64(*keys_df.columns), lit(num_bits))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("key_word")).agg(
            bit_or(bit_mask).alias("key_bits")
        )
    )
    is_set = (word_index == col("key_word")) & (
        bit_mask.bitwiseAND(col("key_bits")) != 0
    )
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, shuffling only the possible matches."""
    if can_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    candidates_df, unmatched_df = split_by_key_bitmap(df, keys_df)
    return candidates_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        unmatched_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    join_keys: Mapping[str, str],
    attributes: Mapping[str, str],
) -> DataFrame:
    """Left join a dimension to add its ``attributes``; unmatched rows get nulls.

    Both mappings go from output column to dimension column, which supports
    role-playing dimensions. Composite keys are compared null-safely, since a part
    such as a venue's city may be null.
    """
    columns = {**join_keys, **attributes}
    lookup_df = dim_df.selectExpr(
        *(f"`{source}` AS `{target}`" for target, source in columns.items())
    )
    if len(join_keys) == 1:
        return df.join(lookup_df, list(join_keys), "left")
    return join_null_safe(df, lookup_df, list(join_keys), "left")


def collect_map(key: str, value: str, condition: Column | None = None) -> Column:
    """Aggregate a group's unique keys into a map. Use only for groups bounded by one document.

    A match's deliveries reference about twenty players. With those in a per-match map,
    the deliveries need one join on the match instead of one join per player role.
    """
    entry = struct(key, value)
    return map_from_entries(
        collect_list(entry if condition is None else when(condition, entry))
    )
