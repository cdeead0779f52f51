"""In-play forecasts, trained on earlier matches and returned with actuals for a later holdout set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    try_element_at,
    when,
)

from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    RESULT_DECLARED,
    TIE,
    WICKETS_PER_INNINGS,
    ball_score,
    in_main_innings,
    is_ball,
    is_boundary,
    null_to_zero,
    total,
)
from stumpline.models.regression import fit_linear_regression, fit_logistic_regression
from stumpline.operators.balls import explode_roles, unpack
from stumpline.operators.documents import DOCUMENT_KEY, RECORD_KEY
from stumpline.operators.lookups import collect_map, shuffle_hash_if_small
from stumpline.operators.stages import checkpoint
from stumpline.sources.matches import Matches

HOLDOUT_START_DATE = "2019-01-01"

# The observed run rate gets 50% weight after this many overs.
_PRIOR_OVERS = 10
# Player boundary rates are smoothed towards this prior, with a pseudocount of balls per role.
_PRIOR_BOUNDARY_RATE = 0.1
_PRIOR_BALLS = {"batter": 100, "bowler": 300}
_SHORT_FORMAT_OVERS = 20


def _is_training(held_out_from: str) -> Column:
    return col("event_date") < lit(held_out_from).cast("date")


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0))


def _get_state_per_over(matches: Matches, innings_filter: Column) -> DataFrame:
    """Return the match state after each over of the selected innings, with the final outcome."""
    counts = matches.tally(
        "country",
        "over_pos",
        ball_score().alias("score"),
        col("player_out").isNotNull().alias("falls"),
        where=is_ball() & innings_filter,
    )
    overs = counts.groupBy(
        *DOCUMENT_KEY, "event_date", "overs", "innings_pos", "over_pos"
    ).agg(
        F.sum(col("n") * col("score")).alias("score"),
        total("n", col("falls")).alias("wickets"),
        bool_or(col("country").eqNullSafe(col("winner"))).alias("won"),
    )
    innings_window = Window.partitionBy(*DOCUMENT_KEY, "innings_pos")
    running_window = innings_window.orderBy("over_pos")
    first_innings_score = when(col("innings_pos") == 0, col("score"))
    overs = overs.withColumn(
        "to_beat", F.sum(first_innings_score).over(Window.partitionBy(*DOCUMENT_KEY))
    )
    return overs.withColumns(
        {
            "score_so_far": F.sum("score").over(running_window),
            "in_hand": _clip_at_zero(
                WICKETS_PER_INNINGS - F.sum("wickets").over(running_window)
            ),
            "overs_left": _clip_at_zero(
                col("overs").cast("bigint") - col("over_pos") - 1
            ),
            "won": bool_or("won").over(innings_window),
        }
    )


def _load_limited_overs_matches(
    spark: SparkSession, data_dir: str, *results: str
) -> Matches:
    matches = Matches.read(
        spark, data_dir, "event_date", "overs", "match_result", "winner"
    )
    return matches.having("event_date", "overs").where(
        col("match_result").isin(*results)
    )


def chase_win_probability(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the chasing team's win probability after each over.

    The features are the runs needed and the balls and wickets remaining.
    """
    matches = _load_limited_overs_matches(spark, data_dir, RESULT_DECLARED)
    states = checkpoint(
        _get_state_per_over(matches, in_main_innings())
        .where((col("innings_pos") == 1) & col("to_beat").isNotNull())
        .withColumn("runs_needed", col("to_beat") + 1 - col("score_so_far"))
        .select(
            "match_id",
            "event_date",
            "over_pos",
            "runs_needed",
            "overs_left",
            "in_hand",
            "won",
        )
    )
    log_runs_needed = log1p(_clip_at_zero(col("runs_needed")))
    log_balls = log1p(BALLS_PER_OVER * col("overs_left"))
    log_wickets = log1p("in_hand")
    is_training = _is_training(held_out_from)
    probability = fit_logistic_regression(
        states.where(is_training),
        [log_runs_needed, log_balls, log_wickets, log_balls * log_wickets],
        col("won"),
    )
    return states.where(~is_training).select(
        "match_id",
        "over_pos",
        "runs_needed",
        "won",
        probability.alias("win_probability"),
    )


def first_innings_forecast(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast the first-innings total after each over.

    The model predicts the remaining runs from the overs left, wickets in hand
    and current run rate, and adds them to the current score.
    """
    matches = _load_limited_overs_matches(spark, data_dir, RESULT_DECLARED, TIE)
    states = checkpoint(
        _get_state_per_over(matches, col("innings_pos") == 0).select(
            "match_id",
            "event_date",
            "over_pos",
            "score_so_far",
            "overs_left",
            "in_hand",
            col("to_beat").alias("final_score"),
        )
    )
    score = col("score_so_far")
    overs_left = col("overs_left")
    overs_bowled = F.abs("over_pos") + 1
    resources = overs_left * col("in_hand")
    projection_factor = overs_left / (overs_bowled + _PRIOR_OVERS)
    features = [
        overs_left,
        resources,
        sqrt(resources),
        projection_factor * score,
        projection_factor * overs_bowled,
    ]
    is_training = _is_training(held_out_from)
    remaining_runs = fit_linear_regression(
        states.where(is_training), features, col("final_score") - score
    )
    return states.where(~is_training).select(
        "match_id",
        "over_pos",
        "score_so_far",
        "final_score",
        (score + _clip_at_zero(remaining_runs)).alias("forecast"),
    )


def _get_prior_player_stats(matches: Matches) -> DataFrame:
    """Return, per match and role, a map from player to ball and boundary counts on earlier dates."""
    roles = {role: role for role in _PRIOR_BALLS}
    match_stats = checkpoint(
        explode_roles(
            matches.tally(*roles, is_boundary().alias("hit"), where=is_ball()), **roles
        )
        .groupBy(*DOCUMENT_KEY, "role", "player", "event_date")
        .agg(F.sum("n").alias("balls"), total("n", col("hit")).alias("hits"))
        .drop(*RECORD_KEY)
    )
    # Aggregate to one row per day so window partitions stay bounded, however often a player appears.
    daily_key = ["role", "player", "event_date"]
    prior_days_window = (
        Window.partitionBy("role", "player")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        null_to_zero(F.sum(F.sum(name)).over(prior_days_window)).alias(name)
        for name in ("balls", "hits")
    )
    prior_stats = match_stats.groupBy(daily_key).agg(
        struct(*prior_totals).alias("record")
    )
    role_maps = (
        collect_map("player", "record", col("role") == role).alias(f"{role}_records")
        for role in roles
    )
    return (
        match_stats.join(shuffle_hash_if_small(prior_stats), daily_key)
        .groupBy("match_id")
        .agg(*role_maps)
    )


def _boundary_log_odds(role: str, balls: Column, boundaries: Column) -> Column:
    """Return a player's smoothed log odds of a boundary, rounded to one decimal place."""
    prior_balls = _PRIOR_BALLS[role]
    rate = (boundaries + _PRIOR_BOUNDARY_RATE * prior_balls) / (balls + prior_balls)
    return rint(10 * log(rate / (1 - rate))) / 10


def boundary_chance_model(
    spark: SparkSession, data_dir: str, held_out_from: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each ball is a boundary (four or six).

    Features use only information available before the ball is bowled: the format,
    the stage of the innings, the wickets lost, both players' stats on earlier dates
    and the batter's previous balls in this innings.
    """
    matches = Matches.read(spark, data_dir, "event_date", "overs")
    matches = matches.having("event_date").where(col("overs") > 0)
    packed_balls = matches.joined(checkpoint(_get_prior_player_stats(matches))).tally(
        *_PRIOR_BALLS,
        is_boundary().alias("is_boundary"),
        col("player_out").isNotNull().alias("falls"),
        where=is_ball(),
    )
    prior_stats_columns = {
        f"{role}_record": try_element_at(f"{role}_records", role)
        for role in _PRIOR_BALLS
    }
    balls = unpack(packed_balls.withColumns(prior_stats_columns))

    def prior_balls_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*DOCUMENT_KEY, "innings_pos", *partition_cols)
        return window.orderBy("over_pos", "ball_pos").rowsBetween(
            Window.unboundedPreceding, -1
        )

    balls_faced = col("batter_record.balls") + count("*").over(
        prior_balls_window("batter")
    )
    boundaries_hit = col("batter_record.hits") + count_if("is_boundary").over(
        prior_balls_window("batter")
    )
    balls_bowled = col("bowler_record.balls")
    boundaries_conceded = col("bowler_record.hits")
    # Checkpoint so that fitting and scoring do not each rescan and sort all the balls.
    balls = checkpoint(
        balls.select(
            "match_id",
            "event_date",
            "overs",
            "innings_pos",
            "over_pos",
            "ball_pos",
            "is_boundary",
            count_if("falls").over(prior_balls_window()).alias("wickets_down"),
            _boundary_log_odds("batter", balls_faced, boundaries_hit).alias(
                "batter_odds"
            ),
            _boundary_log_odds("bowler", balls_bowled, boundaries_conceded).alias(
                "bowler_odds"
            ),
        )
    )
    innings_decile = least(floor(10.0 * col("over_pos") / col("overs")), lit(9))
    features = [
        innings_decile,
        innings_decile < 2,
        innings_decile >= 8,
        col("overs") <= _SHORT_FORMAT_OVERS,
        ~in_main_innings(),
        least("wickets_down", lit(WICKETS_PER_INNINGS)),
        col("batter_odds"),
        col("bowler_odds"),
    ]
    is_training = _is_training(held_out_from)
    probability = fit_logistic_regression(
        balls.where(is_training), features, col("is_boundary")
    )
    return balls.where(~is_training).select(
        "match_id",
        "innings_pos",
        "over_pos",
        "ball_pos",
        "is_boundary",
        probability.alias("probability"),
    )
