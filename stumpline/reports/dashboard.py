"""Team measures and the daily time series for the overview dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    struct,
    try_divide,
    unix_date,
    year,
)

from stumpline.functions.scoring import BALLS_PER_OVER, NO_RESULT, TIE
from stumpline.operators.lookups import join_dimension
from stumpline.operators.sequences import calendar_days, with_lookback_columns
from stumpline.operators.stages import checkpoint
from stumpline.plans.star import get_or_build_star
from stumpline.schemas import SIDE_MEASURE_DIGITS, side_column
from stumpline.sources.matches import Matches
from stumpline.warehouse import Warehouse

_TRAILING_DAYS = 30


def team_measures(warehouse: Warehouse) -> DataFrame:
    """Aggregate results, scoring and tosses by team, match type and year from the star schema.

    Counts are additive across rows; rates are not and must be recomputed from the counts.
    """

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"team_{side}_id").alias("team_id"),
            col(f"team_{opponent_side}_id").alias("opponent_id"),
            *(
                col(side_column(measure, side)).alias(measure)
                for measure in SIDE_MEASURE_DIGITS
            ),
            col(side_column("total_score", opponent_side)).alias("conceded"),
            col(side_column("wicket_lost", opponent_side)).alias("taken"),
        )

    matches_df = warehouse.match_fact.read().where(col("team_a_id") != col("team_b_id"))
    matches_df = join_dimension(
        matches_df, warehouse.date_dim.read(), {"date_id": "date_id"}, {"year": "year"}
    )
    team_matches_df = matches_df.select(
        "*", inline(array(build_team_struct("a", "b"), build_team_struct("b", "a")))
    )

    won = col("winner_team_id") == col("team_id")
    won_toss = col("toss_winner_team_id") == col("team_id")
    total_runs = F.sum("total_score")
    total_balls = F.sum("bowls_played")
    measures = {
        "matches": count("*"),
        "won": count_if(won),
        "lost": count_if(col("winner_team_id") == col("opponent_id")),
        "tied": count_if(col("match_result") == TIE),
        "no_results": count_if(col("match_result") == NO_RESULT),
        "tosses_won": count_if(won_toss),
        "won_after_toss": count_if(won & won_toss),
        "runs_scored": total_runs,
        "runs_conceded": F.sum("conceded"),
        "balls_faced": total_balls,
        "wickets_lost": F.sum("wicket_lost"),
        "wickets_taken": F.sum("taken"),
        "fours": F.sum("fours"),
        "sixes": F.sum("sixes"),
        "extras_received": F.sum("extra_runs_scored"),
        "highest_score": F.max("total_score"),
        "win_rate": count_if(won) / count("*"),
        "run_rate": try_divide(BALLS_PER_OVER * total_runs, total_balls),
    }
    measures_df = team_matches_df.groupBy("team_id", "match_type_id", "year").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        measures_df.join(warehouse.team_dim.rows(), "team_id")
        .join(warehouse.match_type_dim.rows(), "match_type_id")
        .select(col("team_name").alias("team"), "match_type", "year", *measures)
    )


def dashboard_report_measures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return team measures from the star schema in ``root``, falling back to the curated tables."""
    return team_measures(get_or_build_star(spark, data_dir, root, balls=False))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily match and venue counts with rolling 30-day and year-to-date match totals.

    Days without matches are included with zero counts.
    """
    dated_matches = Matches.read(spark, data_dir, "event_date", "venue", "city").having(
        "event_date"
    )
    daily_counts_df = checkpoint(
        dated_matches.headers.groupBy(
            col("event_date").alias("full_dt"), "venue", "city"
        )
        .count()
        .groupBy("full_dt")
        .agg(F.sum("count").alias("matches"), count("venue").alias("venues"))
    )
    calendar_df = (
        calendar_days(daily_counts_df.select("full_dt"))
        .join(daily_counts_df, "full_dt", "left")
        .fillna(0)
    )
    lookback_days = _TRAILING_DAYS - 1

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "matches_30d": F.sum("matches").over(window.rowsBetween(-lookback_days, 0))
        }

    ytd_window = Window.partitionBy(year("full_dt")).orderBy("full_dt")
    return (
        with_lookback_columns(
            calendar_df.withColumn("day_no", unix_date("full_dt")),
            [],
            "day_no",
            lookback_days,
            build_rolling_columns,
        )
        .withColumn("matches_ytd", F.sum("matches").over(ytd_window))
        .drop("day_no")
    )
