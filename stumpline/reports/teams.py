"""Team reports: results, head-to-head records, toss impact, win streaks and standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    grouping,
    least,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from stumpline.functions.labels import first_matching_label
from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    NO_RESULT,
    TIE,
    ball_score,
    in_main_innings,
    is_ball,
    total,
)
from stumpline.operators.balls import tally
from stumpline.operators.documents import DOCUMENT_KEY
from stumpline.operators.lookups import join_null_safe
from stumpline.operators.sequences import running_totals
from stumpline.operators.stages import checkpoint
from stumpline.schemas import DELIVERIES
from stumpline.sources.matches import Matches
from stumpline.sources.tables import read_table

RESULT_COLUMNS = ("first_team", "second_team", "winner", "match_result", "event_date")
_POINTS_FOR_WIN, _POINTS_FOR_SHARED = 2, 1


def has_distinct_teams() -> Column:
    """Return whether a match header has two different teams."""
    return col("first_team") != col("second_team")


def explode_by_team(headers_df: DataFrame) -> DataFrame:
    """Unpivot each match between distinct teams into one row per ``team`` with its ``opponent``."""
    stack_expr = (
        "stack(2, first_team, second_team, second_team, first_team) AS (team, opponent)"
    )
    return headers_df.where(has_distinct_teams()).selectExpr("*", stack_expr)


def outcome() -> Column:
    """Return the result for the row's ``team``: ``won``, ``lost``, ``tied`` or ``undecided``."""
    conditions = {
        "won": col("winner") == col("team"),
        "lost": col("winner") == col("opponent"),
        "tied": col("match_result") == TIE,
    }
    return coalesce(first_matching_label(conditions), lit("undecided"))


def team_results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results per team and year, with a subtotal per team and a grand total."""
    team_matches_df = explode_by_team(
        Matches.read(spark, data_dir, *RESULT_COLUMNS).headers
    )
    outcomes = ("won", "lost", "tied", "undecided")
    grain = when(grouping("team") == 1, "all").when(grouping("year") == 1, "team")
    return (
        team_matches_df.select(
            "team", year("event_date").alias("year"), outcome().alias("outcome")
        )
        .rollup("team", "year")
        .agg(
            grain.otherwise("team_year").alias("grain"),
            count("*").alias("played"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .select("grain", "team", "year", "played", *outcomes)
        .withColumn("win_rate", col("won") / col("played"))
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record and latest match for each pair of teams that have played."""
    matches_df = Matches.read(spark, data_dir, *RESULT_COLUMNS).headers.where(
        has_distinct_teams()
    )
    team_cols = ("first_team", "second_team")
    pair_results_df = (
        matches_df.withColumns(
            {"team_1": least(*team_cols), "team_2": greatest(*team_cols)}
        )
        .groupBy("team_1", "team_2")
        .agg(
            count("*").alias("matches"),
            count_if(col("winner") == col("team_1")).alias("wins_1"),
            count_if(col("winner") == col("team_2")).alias("wins_2"),
            F.max(struct("event_date", "match_id", "winner")).alias("last"),
        )
    )
    return pair_results_df.withColumns(
        {
            "other_results": col("matches") - col("wins_1") - col("wins_2"),
            "last_match_id": col("last.match_id"),
            "last_date": col("last.event_date"),
            "last_winner": col("last.winner"),
        }
    ).drop("last")


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate in decided matches, by match type, year and decision."""
    toss_cols = ("match_type", "toss_winner", "toss_decision")
    headers_df = Matches.read(spark, data_dir, *RESULT_COLUMNS, *toss_cols).headers
    team_cols = col("first_team"), col("second_team")
    return (
        headers_df.where(
            col("toss_winner").isin(*team_cols) & col("winner").isin(*team_cols)
        )
        .groupBy("match_type", year("event_date").alias("year"), "toss_decision")
        .agg(
            count("*").alias("matches"),
            count_if(col("winner") == col("toss_winner")).alias("toss_winner_wins"),
        )
        .withColumn("win_rate", col("toss_winner_wins") / col("matches"))
    )


def team_win_streaks(
    spark: SparkSession, data_dir: str, shortest: int = 3
) -> DataFrame:
    """Return each streak of at least ``shortest`` consecutive wins and whether it is ongoing."""
    dated_matches = Matches.read(spark, data_dir, *RESULT_COLUMNS).having("event_date")
    order_cols = ["event_date", "match_id"]
    won = col("won")
    team_matches_df = explode_by_team(dated_matches.headers).select(
        "team", *order_cols, (outcome() == "won").alias("won")
    )
    # Gaps and islands: a running count of non-wins from the latest match backwards is
    # constant within a streak, and zero for the ongoing one.
    with_streak_id_df = running_totals(
        team_matches_df,
        ["team"],
        [*map(desc, order_cols)],
        {"later_setbacks": (~won).cast("int")},
    )
    streaks_df = (
        with_streak_id_df.where(won)
        .groupBy("team", "later_setbacks")
        .agg(
            F.min(struct(*order_cols)).alias("first"),
            F.max(struct(*order_cols)).alias("last"),
            count("*").alias("wins"),
        )
    )
    return streaks_df.where(col("wins") >= shortest).selectExpr(
        "team",
        "first.match_id AS first_match_id",
        "last.match_id AS last_match_id",
        "first.event_date AS start_date",
        "last.event_date AS end_date",
        "wins",
        "later_setbacks = 0 AS ongoing",
    )


def _net_run_rate() -> Column:
    """Return runs scored per over minus runs conceded per over.

    Uses a single division so that floating-point rounding cannot make equal rates differ.
    """
    runs_scored, balls_faced, runs_conceded, balls_bowled = (
        F.sum(name).cast("double") for name in ("scored", "faced", "conceded", "bowled")
    )
    return try_divide(
        BALLS_PER_OVER * (runs_scored * balls_bowled - runs_conceded * balls_faced),
        balls_faced * balls_bowled,
    )


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for each event and season, with net run rate as the tie-breaker."""
    event_keys = ["event_name", "season"]
    matches = Matches.read(spark, data_dir, *RESULT_COLUMNS, *event_keys).having(
        *event_keys
    )
    balls_df = read_table(spark, data_dir, DELIVERIES).where(
        is_ball() & in_main_innings()
    )
    batting_totals_df = (
        tally(balls_df, "country", ball_score().alias("score"))
        .groupBy(*DOCUMENT_KEY, "country")
        .agg(F.sum("n").alias("balls"), F.sum(col("n") * col("score")).alias("score"))
    )
    is_batting_team = col("country") == col("team")
    points = (
        when(col("winner") == col("team"), _POINTS_FOR_WIN)
        .when(col("match_result").isin(TIE, NO_RESULT), _POINTS_FOR_SHARED)
        .otherwise(0)
    )
    team_matches_df = (
        explode_by_team(matches.headers)
        .join(batting_totals_df, list(DOCUMENT_KEY), "left")
        .groupBy(*DOCUMENT_KEY, *event_keys, "team", points.alias("points"))
        .agg(
            total("score", is_batting_team).alias("scored"),
            total("balls", is_batting_team).alias("faced"),
            total("score", ~is_batting_team).alias("conceded"),
            total("balls", ~is_batting_team).alias("bowled"),
        )
    )
    team_totals_df = checkpoint(
        team_matches_df.groupBy(*event_keys, "team").agg(
            count("*").alias("played"),
            count_if(col("points") == _POINTS_FOR_WIN).alias("won"),
            F.sum("points").alias("points"),
            _net_run_rate().alias("net_run_rate"),
        )
    )

    rank_cols = ["points", "net_run_rate"]
    rank_groups_df = running_totals(
        team_totals_df.groupBy(*event_keys, *rank_cols).count(),
        event_keys,
        [*map(desc_nulls_last, rank_cols)],
        {"at_or_above": col("count")},
    )
    rank = (col("at_or_above") - col("count") + 1).cast("int").alias("place")
    return join_null_safe(
        team_totals_df,
        rank_groups_df.select(*event_keys, *rank_cols, rank),
        [*event_keys, *rank_cols],
    )
