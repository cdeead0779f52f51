"""Team and player ratings, adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    first,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from stumpline.functions.scoring import is_ball, null_to_zero
from stumpline.operators.lookups import shuffle_hash_if_small
from stumpline.operators.stages import checkpoint, union_all
from stumpline.reports.teams import RESULT_COLUMNS, outcome, explode_by_team
from stumpline.sources.matches import Matches

# Standard Elo parameters: initial rating, K-factor and scale.
_START_RATING = 1500.0
_POINTS_AT_STAKE = 32
_RATING_SCALE = 400
# The rating change for a year with more matches is scaled down to this match count.
_FULL_YEAR_MATCHES = 10
_YEARS_PER_CHECKPOINT = 4

# Shrinkage prior: each player is treated as having this many additional average balls.
_PRIOR_BALLS = 60


def _update_ratings_for_year(ratings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Apply one year's fixtures to the ratings and append the year to each team's ``history``.

    The opponent's rating comes from a window over the team pair, because a second
    join to the ratings would double the size of the query plan each year.
    """
    pair_window = Window.partitionBy(
        least("team", "opponent"), greatest("team", "opponent")
    )
    rating_diff = F.sum("rating").over(pair_window) - 2 * col("rating")
    expected_score = col("matches") / (1 + F.pow(10.0, rating_diff / _RATING_SCALE))
    rated_fixtures = ratings.join(fixtures, "team").withColumn(
        "history", when(col("year").isNull(), col("history"))
    )

    matches = F.sum("matches")
    damping = greatest(lit(1), matches / _FULL_YEAR_MATCHES)
    new_rating = (
        F.max("rating") + _POINTS_AT_STAKE * null_to_zero(F.sum("surprise")) / damping
    )
    entry = struct(
        F.max("year").alias("year"),
        matches.alias("matches"),
        new_rating.alias("rating"),
    )
    history = first("history", ignorenulls=True)
    return (
        rated_fixtures.withColumn("surprise", col("result") - expected_score)
        .groupBy("team")
        .agg(
            new_rating.alias("rating"),
            when(matches > 0, array_append(history, entry))
            .otherwise(history)
            .alias("history"),
        )
    )


def team_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's year-end Elo rating for every year in which it won, lost or tied.

    Expected scores for all matches in a year use the ratings at the start of that year.
    """
    dated_matches = Matches.read(spark, data_dir, *RESULT_COLUMNS).having("event_date")
    actual_score = (
        when(outcome() == "won", 1.0).when(outcome() == "tied", 0.5).otherwise(0.0)
    )
    yearly_results = (
        explode_by_team(dated_matches.headers)
        .where(outcome() != "undecided")
        .groupBy(F.year("event_date").alias("year"), "team", "opponent")
        .agg(count("*").alias("matches"), F.sum(actual_score).alias("result"))
    )
    # A placeholder self-fixture with a null year carries each rating through inactive years.
    placeholders = yearly_results.selectExpr("team", "team AS opponent").distinct()
    fixtures = checkpoint(union_all([yearly_results, placeholders]))
    is_placeholder = col("year").isNull()

    ratings = fixtures.where(is_placeholder).select(
        "team",
        lit(_START_RATING).alias("rating"),
        array()
        .cast("array<struct<year:int,matches:bigint,rating:double>>")
        .alias("history"),
    )
    years = sorted(fixtures.agg(collect_set("year")).first()[0])
    for years_processed, year in enumerate(years, start=1):
        ratings = _update_ratings_for_year(
            ratings, fixtures.where(is_placeholder | (col("year") == year))
        )
        if years_processed % _YEARS_PER_CHECKPOINT == 0:
            ratings = checkpoint(ratings)
    return ratings.select("team", inline("history"))


def _fit_effects(
    pairs: DataFrame, role: str, opponent_effects: DataFrame | None
) -> DataFrame:
    """Estimate each player's effect in ``role``, holding the opponents' effects fixed."""
    residual = col("surplus")
    if opponent_effects is not None:
        opponent_role = opponent_effects.columns[0]
        # A shuffle hash join avoids sorting the much larger pairs table in every iteration.
        pairs = pairs.join(
            shuffle_hash_if_small(opponent_effects.select(opponent_role, "effect")),
            opponent_role,
        )
        residual -= col("balls") * col("effect")
    return pairs.groupBy(role).agg(
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        (F.sum(residual) / (F.sum("balls") + _PRIOR_BALLS)).alias("effect"),
    )


def opponent_adjusted_scoring(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Return raw and opponent-adjusted runs per 100 balls for every batter and bowler.

    Runs per ball are modelled as the global mean plus a batter effect and a bowler
    effect, fitted by alternating least squares. Each sweep refits the batters and
    then the bowlers, using per-pair aggregates rather than individual balls.
    """
    pairs = checkpoint(
        Matches.read(spark, data_dir)
        .tally("batter", "bowler", "runs", where=is_ball() & col("runs").isNotNull())
        .groupBy("batter", "bowler")
        .agg(F.sum("n").alias("balls"), F.sum(col("n") * col("runs")).alias("runs"))
    )
    global_mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
    pairs = pairs.withColumn("surplus", col("runs") - global_mean * col("balls"))

    batter_effects = _fit_effects(pairs, "batter", None)
    for _ in range(sweeps - 1):
        batter_effects = _fit_effects(
            pairs, "batter", _fit_effects(pairs, "bowler", batter_effects)
        )
    batter_effects = checkpoint(batter_effects)
    bowler_effects = _fit_effects(pairs, "bowler", batter_effects)
    return union_all(
        effects.select(
            lit(role).alias("role"),
            col(role).alias("player"),
            "balls",
            (100 * col("runs") / col("balls")).alias("raw_rate"),
            (100 * (global_mean + col("effect"))).alias("adjusted_rate"),
        )
        for role, effects in (("batter", batter_effects), ("bowler", bowler_effects))
    )
