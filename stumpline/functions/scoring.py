"""Scoring expressions for the delivery table.

The table's grain is one row per ball, extra type and wicket, with the ball's run
counts repeated on each row. These expressions select every ball, wicket and extra
exactly once to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10
PLAYER_ROLES = ("batter", "non_striker", "bowler")

# Recognised values of the header's ``match_result``. Other values pass through unchanged.
RESULT_DECLARED = "Result Declared"
TIE = "Tie"
NO_RESULT = "No Result"

# Dismissal types credited to the bowler under the Laws of Cricket.
BOWLER_WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column) -> Column:
    """Sum ``value`` over rows matching ``where``. Return 0 if there are no non-null values."""
    return null_to_zero(
        F.sum(when(where, col(value) if isinstance(value, str) else value))
    )


def is_ball() -> Column:
    """Match exactly one row per ball, including wides and no-balls."""
    return expr("extra_pos = 0 AND wicket_pos = 0")


def is_wicket() -> Column:
    """Match exactly one row per dismissal."""
    return expr("player_out IS NOT NULL AND extra_pos = 0")


def is_bowler_wicket() -> Column:
    """Match dismissals credited to the bowler."""
    return is_wicket() & col("player_out_kind").isin(*BOWLER_WICKET_KINDS)


def is_extra_entry() -> Column:
    """Match exactly one row per extra type on a ball."""
    return expr("extra_type IS NOT NULL AND wicket_pos = 0")


def is_boundary() -> Column:
    """Check whether the batter scored four or six. False if ``runs`` is null."""
    return expr("coalesce(runs, 0) IN (4, 6)")


def in_main_innings() -> Column:
    """Match the first two innings, excluding super overs played after a tie."""
    return expr("innings_pos IN (0, 1)")


def ball_score() -> Column:
    """Return the total runs from a ball: batter runs plus extras."""
    return null_to_zero("runs") + null_to_zero("extras")


def ball_sort_key() -> Column:
    """Return a numeric key that sorts the balls of an innings in playing order."""
    return expr("shiftleft(bigint(over_pos), 32) + ball_pos")


def fielding_team(
    first_col: str = "first_team", second_col: str = "second_team"
) -> Column:
    """Return the fielding team, or null if the batting ``country`` matches neither team.

    ``first_col`` and ``second_col`` name the columns to return, such as the team ids.
    """
    is_first_batting = expr("country = first_team")
    is_second_batting = expr("country = second_team")
    return when(is_first_batting, col(second_col)).when(
        is_second_batting, col(first_col)
    )
