"""Deduplicate and count delivery rows without shuffling every row.

Loading a file twice duplicates its rows, and only position distinguishes a
duplicate from another ball with the same values. ``distinct`` would shuffle every
row. Instead, rows that differ only in their position in the innings are packed
into one row with a position bitmap. Setting a bit is idempotent, so one map-side
aggregation drops all duplicates and reduces the remaining rows by 3x to 7x.
Joins then run on packed rows, which are unpacked last, if at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, stack

from stumpline.operators.documents import DOCUMENT_KEY, with_match_id
from stumpline.operators.stages import (
    ensure_shuffle_partitions,
    repartition_by_keys,
    task_count_for_files,
)

# Each 64-bit bitmap word covers 8 overs of 8 balls, with one bit per ball.
_BITMAP_WORD_EXPRS = (
    "shiftright(over_pos, 3) AS over_word",
    "shiftright(ball_pos, 3) AS ball_word",
)
POSITION_BIT_EXPR = "shiftleft(1L, (over_pos & 7) * 8 + (ball_pos & 7))"
_POSITION_BITMAP_EXPR = f"bit_or({POSITION_BIT_EXPR})"


def tally(
    deliveries: DataFrame, *group_cols: Column | str, extremes: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate and pack delivery rows. Each packed row represents ``n`` distinct rows.

    The result has the document key, ``innings_pos``, ``extra_pos``, ``wicket_pos`` and
    ``group_cols``. A group may span several rows, so sum ``n`` and use it as a weight.
    ``extremes`` are additional duplicate-insensitive aggregates, such as ``max``.
    """
    ensure_shuffle_partitions(deliveries.sparkSession, task_count_for_files(deliveries))
    keys = [
        *DOCUMENT_KEY,
        "innings_pos",
        "extra_pos",
        "wicket_pos",
        *group_cols,
        *map(expr, _BITMAP_WORD_EXPRS),
    ]
    bitmap_aggs = expr(f"{_POSITION_BITMAP_EXPR} AS places"), expr(
        f"bigint(bit_count({_POSITION_BITMAP_EXPR})) AS n"
    )
    return with_match_id(deliveries).groupBy(*keys).agg(*bitmap_aggs, *extremes)


def tally_wide_rows(deliveries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Run ``tally`` on a high-cardinality grouping, ahead of a join on the document key.

    Packing first would shuffle nearly every row twice: to aggregate and then to join.
    Instead, repartition by document key first, unless a document has too many duplicates.
    """
    return tally(
        repartition_by_keys(with_match_id(deliveries), *DOCUMENT_KEY), *group_cols
    )


def over_offset() -> Column:
    """Return a grouping column that lets ``unpack`` restore ``over_no``.

    Unlike ``over_no`` itself, the offset rarely changes, so rows still pack well.
    """
    return (col("over_no").cast("bigint") - col("over_pos")).alias("over_offset")


def unpack(packed_df: DataFrame) -> DataFrame:
    """Explode packed rows into individual rows, restoring ``over_pos`` and ``ball_pos``."""
    unpacked_df = (
        packed_df.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("bit_get(places, bit) = 1")
        .selectExpr(
            "* EXCEPT (over_word, ball_word, places, n, bit)",
            "over_word * 8 + shiftright(bit, 3) AS over_pos",
            "ball_word * 8 + (bit & 7) AS ball_pos",
        )
    )
    if "over_offset" in packed_df.columns:
        return unpacked_df.selectExpr(
            "* EXCEPT (over_offset)", "int(over_pos + over_offset) AS over_no"
        )
    return unpacked_df


def split_overs(packed_df: DataFrame) -> DataFrame:
    """Split each packed row into one row per ``over_pos``, with that over's ``places`` and ``n``."""
    over_bitmap_expr = "places & shiftleft(255L, nth * 8)"
    return (
        packed_df.selectExpr("*", "explode(sequence(0, 7)) AS nth")
        .where(f"({over_bitmap_expr}) != 0")
        .selectExpr(
            "* EXCEPT (places, n, nth)",
            f"{over_bitmap_expr} AS places",
            f"bigint(bit_count({over_bitmap_expr})) AS n",
            "over_word * 8 + nth AS over_pos",
        )
    )


def count_at_positions(mask: Column) -> Column:
    """Count a packed row's balls selected by ``mask``, which must refer to the same bitmap word."""
    return bit_count(col("places").bitwiseAND(mask))


def explode_roles(df: DataFrame, **roles: Column | str) -> DataFrame:
    """Explode each row into one row per ``role`` with a non-null ``player``.

    Unlike ``unpivot``, this preserves the input partitioning in the query plan.
    """
    stack_args = (
        arg for role, player_col in roles.items() for arg in (lit(role), player_col)
    )
    stacked_df = df.select(
        "*", stack(lit(len(roles)), *stack_args).alias("role", "player")
    )
    return stacked_df.where("player IS NOT NULL")
