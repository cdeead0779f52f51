"""Batting reports: scorecards, career statistics, rolling form and records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from stumpline.functions.scoring import ball_sort_key, is_ball, null_to_zero, total
from stumpline.operators.balls import explode_roles, unpack
from stumpline.operators.documents import DOCUMENT_KEY
from stumpline.operators.sequences import (
    top_n_per_group,
    with_lookback_columns,
    running_totals,
)
from stumpline.sources.matches import Matches

_FIFTY, _HUNDRED = 50, 100


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's order, balls, runs, boundaries and dismissal per innings."""
    counts_df = Matches.read(spark, data_dir).tally(
        col("country").alias("team"),
        "batter",
        "non_striker",
        "runs",
        "player_out",
        "player_out_kind",
        where=col("extra_pos") == 0,
        extremes=[
            F.min(ball_sort_key()).alias("first"),
            F.max(ball_sort_key()).alias("last"),
        ],
    )
    roles_df = explode_roles(
        counts_df,
        faces=when(is_ball(), col("batter")),
        backs_up=when(is_ball(), col("non_striker")),
        is_out=col("player_out"),
    )
    is_striker = col("role") == "faces"
    is_out = col("role") == "is_out"
    dismissal_kind = when(is_out, coalesce("player_out_kind", lit("unknown"))).alias(
        "kind"
    )
    innings_keys = [*DOCUMENT_KEY, "innings_pos", "team"]
    measures = {
        "balls": F.sum("n"),
        "runs": F.sum(col("n") * col("runs")),
        "fours": total("n", col("runs") == 4),
        "sixes": total("n", col("runs") == 6),
    }
    # Hash-aggregate the numeric columns first, so the struct min/max only has to sort a few rows.
    partial_agg_df = roles_df.groupBy(
        *innings_keys, "player", "role", "wicket_pos", dismissal_kind
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    scorecard_df = partial_agg_df.groupBy(*innings_keys, "player").agg(
        F.min(when(~is_out, struct("first", ~is_striker))).alias("entrance"),
        F.max(when(is_out, struct("last", "wicket_pos", "kind"))).alias("dismissal"),
        *(total(name, is_striker).alias(name) for name in measures),
    )
    return scorecard_df.dropna(subset="entrance").select(
        "match_id",
        "innings_pos",
        "team",
        "player",
        row_number()
        .over(Window.partitionBy(innings_keys).orderBy("entrance"))
        .alias("batting_order"),
        *measures,
        coalesce("dismissal.kind", lit("not out")).alias("how_out"),
    )


def batting_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career runs, milestones, average and strike rate per team and batter."""
    counts_df = Matches.read(spark, data_dir).tally(
        col("country").alias("team"),
        "batter",
        "runs",
        "player_out",
        where=col("extra_pos") == 0,
    )
    roles_df = explode_roles(
        counts_df, faces=when(is_ball(), col("batter")), is_out=col("player_out")
    )
    is_striker = col("role") == "faces"
    runs = col("runs")
    innings_df = roles_df.groupBy(
        "team", col("player").alias("batter"), *DOCUMENT_KEY, "innings_pos"
    ).agg(
        total("n", is_striker).alias("balls"),
        total(col("n") * runs, is_striker).alias("runs"),
        total("n", ~is_striker).alias("dismissals"),
    )
    has_batted = col("balls") > 0
    careers_df = innings_df.groupBy("team", "batter").agg(
        count_if(has_batted).alias("innings"),
        F.sum("balls").alias("balls"),
        F.sum(runs).alias("runs"),
        F.max(when(has_batted, runs)).alias("highest"),
        count_if(runs.between(_FIFTY, _HUNDRED - 1)).alias("fifties"),
        count_if(runs >= _HUNDRED).alias("hundreds"),
        F.sum("dismissals").alias("dismissals"),
    )
    return careers_df.where(has_batted).withColumns(
        {
            "average": try_divide(runs, "dismissals"),
            "strike_rate": 100 * runs / col("balls"),
        }
    )


def batter_rolling_form(
    spark: SparkSession, data_dir: str, recent: int = 10
) -> DataFrame:
    """Return each innings with prior career runs and the mean of the last ``recent`` innings.

    Both values exclude the current innings.
    """
    matches = Matches.read(spark, data_dir, "event_date").having("event_date")
    batter_keys = ["team", "batter"]
    order_cols = ["event_date", "match_id", "innings_pos"]
    innings_df = (
        matches.tally(col("country").alias("team"), "batter", "runs", where=is_ball())
        .groupBy(*batter_keys, *order_cols)
        .agg(F.sum(col("n") * null_to_zero("runs")).alias("runs"))
    )
    cumulative_df = running_totals(
        innings_df,
        batter_keys,
        order_cols,
        {"innings_no": lit(1), "career_runs": col("runs")},
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "form": avg("runs").over(window.rowsBetween(-recent, -1)),
            "days_since_last": datediff("event_date", lag("event_date").over(window)),
        }

    return with_lookback_columns(
        cumulative_df, batter_keys, "innings_no", recent, build_form_columns
    ).select(
        *batter_keys,
        "match_id",
        "innings_pos",
        "runs",
        "innings_no",
        (col("career_runs") - col("runs")).alias("career_runs_before"),
        "form",
        "days_since_last",
    )


def fastest_hundreds(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the hundreds reached in the fewest balls per match type. Ties share a rank."""
    matches = Matches.read(spark, data_dir, "match_type").having("match_type")
    counts_df = matches.tally(
        "batter", null_to_zero("runs").alias("runs"), where=is_ball()
    )
    batter_innings_keys = [*DOCUMENT_KEY, "innings_pos", "batter"]
    # Few batters reach a hundred, so filter first and sort only their deliveries.
    runs_upper_bound = F.sum(col("n") * greatest("runs", lit(0))).over(
        Window.partitionBy(batter_innings_keys)
    )
    balls_df = unpack(
        counts_df.withColumn("scored", runs_upper_bound).where(
            col("scored") >= _HUNDRED
        )
    )
    cumulative_window = (
        Window.partitionBy(batter_innings_keys)
        .orderBy("over_pos", "ball_pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reached_at = when(
        F.sum("runs").over(cumulative_window) >= _HUNDRED,
        count("*").over(cumulative_window),
    )
    hundreds_df = (
        balls_df.withColumn("reached_at", reached_at)
        .groupBy(*batter_innings_keys, "match_type")
        .agg(
            F.min("reached_at").alias("balls_to_hundred"),
            F.sum("runs").alias("final_runs"),
        )
        .dropna(subset="balls_to_hundred")
        .select(
            "match_id",
            "innings_pos",
            "batter",
            "match_type",
            "balls_to_hundred",
            "final_runs",
        )
    )
    return top_n_per_group(hundreds_df, ["match_type"], col("balls_to_hundred"), places)
