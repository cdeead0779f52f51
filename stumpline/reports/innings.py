"""Innings reports: over progression, partnerships, scoring breakdowns and extras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lag,
    last,
    lead,
    least,
    lit,
    median,
    row_number,
    struct,
    when,
    year,
)

from stumpline.functions.scoring import (
    ball_score,
    fielding_team,
    is_ball,
    is_extra_entry,
    is_wicket,
    null_to_zero,
    total,
)
from stumpline.operators.documents import DOCUMENT_KEY, RECORD_KEY
from stumpline.sources.matches import Matches

EXTRA_TYPES = ("wides", "noballs", "byes", "legbyes", "penalty")
_LAST_OPENING_OVER, _LAST_MIDDLE_OVER = 10, 40


def over_totals(
    matches: Matches, *group_cols: str, where: Column | None = None
) -> DataFrame:
    """Sum ``balls``, ``score`` and ``wickets`` by innings and delivery columns ``group_cols``."""
    counts_df = matches.tally(
        *group_cols,
        ball_score().alias("score"),
        is_wicket().alias("is_wicket"),
        where=where,
    )
    header_cols = [
        name for name in matches.headers.columns if name in counts_df.columns
    ]
    return counts_df.groupBy(*header_cols, "innings_pos", *group_cols).agg(
        total("n", is_ball()).alias("balls"),
        total(col("n") * col("score"), is_ball()).alias("score"),
        total("n", col("is_wicket")).alias("wickets"),
    )


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per innings and over, with running totals and the runs needed in a chase."""
    match_window = Window.partitionBy(*DOCUMENT_KEY)
    cumulative_window = (
        Window.partitionBy(*DOCUMENT_KEY, "innings_pos")
        .orderBy("over_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    target = F.sum(when(col("innings_pos") == 0, col("score"))).over(match_window) + 1
    cumulative_runs = F.sum("score").over(cumulative_window)
    is_chase = (col("innings_pos") == 1) & col("target").isNotNull()
    return (
        over_totals(Matches.read(spark, data_dir), "over_no")
        .withColumn("target", target)
        .select(
            "match_id",
            "innings_pos",
            "over_no",
            "score",
            "wickets",
            cumulative_runs.alias("total_runs"),
            F.sum("wickets").over(cumulative_window).alias("total_wickets"),
            (cumulative_runs / count("*").over(cumulative_window)).alias("run_rate"),
            when(is_chase, greatest(col("target") - cumulative_runs, lit(0))).alias(
                "runs_needed"
            ),
        )
    )


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings at its wickets and return each partnership's runs and closing score."""
    balls_df = Matches.read(spark, data_dir).delivery_rows(
        least("batter", "non_striker").alias("player_1"),
        greatest("batter", "non_striker").alias("player_2"),
        ball_score().alias("score"),
        col("player_out").isNotNull().alias("falls"),
        where=is_ball(),
    )
    innings_window = Window.partitionBy(*DOCUMENT_KEY, "innings_pos").orderBy(
        "over_pos", "ball_pos"
    )
    cumulative_window = innings_window.rowsBetween(Window.unboundedPreceding, 0)
    # Once running totals are computed, only a partnership's first and last balls are needed.
    endpoints_df = balls_df.withColumns(
        {
            "opens": lag("falls", default=True).over(innings_window),
            "closes": col("falls") | lead("falls").over(innings_window).isNull(),
            "balls_at_end": count("*").over(cumulative_window),
            "score_at_end": F.sum("score").over(cumulative_window),
        }
    ).where(col("opens") | col("closes"))
    batting_pair = when(col("opens"), struct("player_1", "player_2"))
    last_balls_df = endpoints_df.withColumn(
        "pair", last(batting_pair, ignorenulls=True).over(cumulative_window)
    ).where("closes")

    def diff_from_previous(cumulative_col: str) -> Column:
        return col(cumulative_col) - lag(cumulative_col, default=0).over(innings_window)

    return last_balls_df.select(
        "match_id",
        "innings_pos",
        row_number().over(innings_window).alias("partnership_no"),
        "pair.*",
        diff_from_previous("balls_at_end").alias("balls"),
        diff_from_previous("score_at_end").alias("score"),
        "score_at_end",
        (~col("falls")).alias("unbroken"),
    )


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-innings score statistics and batting-first wins per venue and match type."""
    group_keys = ["venue", "city", "match_type"]
    matches = Matches.read(spark, data_dir, *group_keys, "winner").having("venue")
    first_innings_df = (
        matches.tally(
            "country",
            ball_score().alias("score"),
            where=is_ball() & (col("innings_pos") == 0),
        )
        .groupBy(*group_keys, *DOCUMENT_KEY)
        .agg(
            F.sum(col("n") * col("score")).alias("score"),
            bool_or(col("country") == col("winner")).alias("won"),
        )
    )
    # The exact median buffers one count per distinct score, regardless of a venue's match count.
    return first_innings_df.groupBy(group_keys).agg(
        count("*").alias("matches"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        avg("score").alias("mean_score"),
        median("score").alias("median_score"),
        count_if("won").alias("batting_first_wins"),
    )


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of scoring measures over team, year, match type and innings phase.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 in that
    order. A match spans teams and phases but has one year and type, so team and
    phase are rolled up within each match first. Match counts are then additive
    and need no distinct count.
    """
    over_no = col("over_no")
    phase = (
        when(over_no <= _LAST_OPENING_OVER, "opening")
        .when(over_no <= _LAST_MIDDLE_OVER, "middle")
        .otherwise("closing")
    )
    counts_df = Matches.read(spark, data_dir, "event_date", "match_type").tally(
        col("country").alias("team"),
        phase.alias("phase"),
        "runs",
        "extras",
        where=is_ball(),
    )
    match_keys = ["match_id", "year", "match_type"]
    base_agg_df = (
        counts_df.withColumn("year", year("event_date"))
        .groupBy(*match_keys, *RECORD_KEY, "team", "phase")
        .agg(
            F.sum("n").alias("balls"),
            F.sum(col("n") * ball_score()).alias("score"),
            total("n", col("runs") == 4).alias("fours"),
            total("n", col("runs") == 6).alias("sixes"),
        )
    )
    measures = ("balls", "score", "fours", "sixes")
    sum_aggs = [F.sum(name).alias(name) for name in measures]

    def cube_by(
        df: DataFrame, fixed_cols: list[str], first_dim: str, second_dim: str
    ) -> GroupedData:
        subsets = ([first_dim, second_dim], [first_dim], [second_dim], [])
        return df.groupingSets(
            [fixed_cols + subset for subset in subsets],
            *fixed_cols,
            first_dim,
            second_dim,
        )

    match_cube_df = cube_by(base_agg_df, match_keys, "team", "phase").agg(
        (8 * grouping("team") + grouping("phase")).alias("left_out"), *sum_aggs
    )
    grouping_id = col("left_out") + 4 * grouping("year") + 2 * grouping("match_type")
    cube_df = cube_by(
        match_cube_df, ["left_out", "team", "phase"], "year", "match_type"
    ).agg(
        grouping_id.cast("int").alias("rolled_up"),
        count("*").alias("matches"),
        *sum_aggs,
    )
    return cube_df.select(
        "rolled_up", "team", "year", "match_type", "phase", "matches", *measures
    )


def extras_conceded_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extras conceded per fielding team and year, pivoted to one column per extra type."""
    matches = Matches.read(spark, data_dir, "first_team", "second_team", "event_date")
    extras_df = matches.tally(
        "country", "extra_type", "extra_runs", where=is_extra_entry()
    )
    extra_runs = col("n") * null_to_zero("extra_runs")
    extra_type = col("extra_type")
    return (
        extras_df.groupBy(
            fielding_team().alias("team"), year("event_date").alias("year")
        )
        .agg(
            *(
                total(extra_runs, extra_type == name).alias(name)
                for name in EXTRA_TYPES
            ),
            total(extra_runs, ~extra_type.isin(*EXTRA_TYPES)).alias("other_extras"),
            F.sum(extra_runs).alias("all_extras"),
        )
        .dropna(subset="team")
    )
