"""Bowling and fielding reports: figures, wicket leaderboards, matchups and dismissals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    schema_of_variant,
    struct,
    try_divide,
    when,
    year,
)

from stumpline.functions.json_values import parse_json_strict
from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    is_ball,
    is_boundary,
    is_bowler_wicket,
    is_extra_entry,
    is_wicket,
    null_to_zero,
    total,
)
from stumpline.operators.balls import count_at_positions, explode_roles, split_overs
from stumpline.operators.documents import DOCUMENT_KEY, RECORD_KEY
from stumpline.operators.lookups import join_null_safe
from stumpline.operators.sequences import top_n_per_group
from stumpline.operators.stages import checkpoint
from stumpline.sources.matches import Matches

# Extras that are charged to the bowler and require the ball to be bowled again.
_BOWLER_EXTRAS = ("wides", "noballs")
_RETURN_CATCH = "caught and bowled"
_FIELDING_CREDITS = {
    "catches": ("caught", _RETURN_CATCH),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legal balls, maidens, runs conceded, wickets and economy per bowler and innings."""
    is_bowler_extra = is_extra_entry() & col("extra_type").isin(*_BOWLER_EXTRAS)
    packed_df = Matches.read(spark, data_dir).tally(
        "bowler",
        "runs",
        when(is_bowler_extra, null_to_zero("extra_runs")).alias("fault_runs"),
        is_bowler_wicket().alias("takes_wicket"),
    )
    innings_keys = [*DOCUMENT_KEY, "innings_pos"]
    # A wide or no-ball may be on another row of the same delivery, so match rows by position bitmask.
    word_window = Window.partitionBy(*innings_keys, "over_word", "ball_word")
    bowler_extra = when(col("fault_runs").isNotNull(), struct("places", "fault_runs"))
    with_extras_df = packed_df.withColumns(
        {
            "faults": collect_list(bowler_extra).over(word_window),
            "faulty": bit_or(bowler_extra["places"]).over(word_window),
        }
    )
    runs_conceded = aggregate(
        "faults",
        col("n") * null_to_zero("runs"),
        lambda acc, extra: acc
        + count_at_positions(extra["places"]) * extra["fault_runs"],
    )
    overs_df = (
        split_overs(with_extras_df)
        .withColumn("conceded", when(is_ball(), runs_conceded))
        .groupBy(*innings_keys, "bowler", "over_pos")
        .agg(
            total("n", is_ball()).alias("balls"),
            total(
                col("n") - count_at_positions(null_to_zero("faulty")), is_ball()
            ).alias("legal_balls"),
            total("conceded", is_ball()).alias("runs_conceded"),
            total("n", col("takes_wicket")).alias("wickets"),
        )
    )
    is_maiden = (col("legal_balls") >= BALLS_PER_OVER) & (col("runs_conceded") == 0)
    figures_df = overs_df.groupBy(*innings_keys, "bowler").agg(
        F.sum("balls").alias("balls"),
        F.sum("legal_balls").alias("legal_balls"),
        count_if(is_maiden).alias("maidens"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
    )
    economy = try_divide(BALLS_PER_OVER * col("runs_conceded"), "legal_balls")
    return (
        figures_df.where(col("balls") > 0)
        .drop(*RECORD_KEY, "balls")
        .withColumn("economy", economy)
    )


def season_wicket_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top wicket takers per season and match type. Ties share a rank."""
    group_keys = ["season", "match_type"]
    matches = Matches.read(spark, data_dir, *group_keys).having(*group_keys)
    match_wickets_df = (
        matches.tally("bowler", where=is_bowler_wicket())
        .groupBy(*group_keys, "bowler", *DOCUMENT_KEY)
        .agg(F.sum("n").alias("haul"))
    )
    season_wickets_df = match_wickets_df.groupBy(*group_keys, "bowler").agg(
        F.sum("haul").alias("wickets"), F.max("haul").alias("best_match")
    )
    return top_n_per_group(season_wickets_df, group_keys, desc("wickets"), places)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against every bowler they have faced."""
    dismissed_batter = when(is_bowler_wicket(), col("player_out")).alias("victim")
    striker = when(is_ball(), col("batter")).alias("striker")
    counts_df = Matches.read(spark, data_dir).tally(
        "bowler", striker, dismissed_batter, "runs", where=col("extra_pos") == 0
    )
    is_striker = col("role") == "faces"
    measures = {
        "balls": total("n", is_striker),
        "runs": total(col("n") * col("runs"), is_striker),
        "dots": total("n", is_striker & (col("runs") == 0)),
        "boundaries": total("n", is_striker & is_boundary()),
        "dismissals": total("n", ~is_striker),
    }
    per_match_df = (
        explode_roles(counts_df, faces="striker", is_out="victim")
        .groupBy(col("player").alias("batter"), "bowler", *DOCUMENT_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    has_faced_bowler = col("balls") > 0
    return (
        per_match_df.groupBy("batter", "bowler")
        .agg(
            count_if(has_faced_bowler).alias("matches"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .where(has_faced_bowler)
    )


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run outs per fielder from each wicket's JSON fielder list."""
    dismissal_kind = col("player_out_kind")
    credited_kinds = [name for kinds in _FIELDING_CREDITS.values() for name in kinds]
    wickets_df = Matches.read(spark, data_dir).tally(
        dismissal_kind,
        "bowler",
        "player_out_fielders",
        where=is_wicket() & dismissal_kind.isin(credited_kinds),
    )
    parsed_names = parse_json_strict(
        col("player_out_fielders"), "array<struct<name:variant>>"
    )["name"]
    string_names = F.filter(
        parsed_names, lambda name: schema_of_variant(name) == "STRING"
    )
    distinct_names = array_remove(
        array_distinct(string_names.cast("array<string>")), ""
    )
    fielders = when(dismissal_kind == _RETURN_CATCH, array("bowler")).otherwise(
        distinct_names
    )
    credit_aggs = (
        total("n", dismissal_kind.isin(*kinds)).alias(name)
        for name, kinds in _FIELDING_CREDITS.items()
    )
    return (
        wickets_df.withColumn("fielder", explode(fielders))
        .groupBy("fielder")
        .agg(*credit_aggs, count_distinct("match_id").alias("matches"))
    )


def dismissal_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dismissal kind's share of wickets and mean over, by match type and year."""
    dismissal_kind = coalesce("player_out_kind", lit("unknown")).alias("kind")
    kind_counts_df = checkpoint(
        Matches.read(spark, data_dir, "match_type", "event_date")
        .tally(dismissal_kind, "over_no", where=is_wicket())
        .groupBy("match_type", year("event_date").alias("year"), "kind")
        .agg(
            F.sum("n").alias("wickets"),
            F.sum(col("n") * col("over_no")).alias("over_sum"),
        )
    )
    group_keys = ["match_type", "year"]
    totals_df = kind_counts_df.groupBy(group_keys).agg(
        F.sum("wickets").alias("all_wickets")
    )
    return join_null_safe(kind_counts_df, totals_df, group_keys).select(
        *group_keys,
        "kind",
        "wickets",
        (col("wickets") / col("all_wickets")).alias("share"),
        (col("over_sum") / col("wickets")).alias("mean_over"),
    )
