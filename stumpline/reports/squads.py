"""Squad reports: player appearances, teammates and lineup changes between matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)

from stumpline.functions.scoring import null_to_zero
from stumpline.operators.documents import DOCUMENT_KEY, RECORD_KEY
from stumpline.operators.sequences import with_lookback_columns, number_rows
from stumpline.operators.stages import checkpoint
from stumpline.sources.matches import Matches

_PLAYER_KEY = ["team", "player_name"]
_PLAYERS_PER_BLOCK = 32


def _most_frequent_teammates(
    appearances_df: DataFrame, careers_df: DataFrame
) -> DataFrame:
    """Return each player's most frequent teammate, if they have played together more than once.

    Players with a single match cannot qualify and are filtered out first. Identical
    lineups are deduplicated and counted. Pairs are generated within a lineup, never
    across a team's whole squad, and large lineups are split across tasks.
    """
    multi_match_players_df = careers_df.where(col("matches") > 1)
    lineups_df = (
        appearances_df.join(multi_match_players_df, _PLAYER_KEY, "left_semi")
        .groupBy("team", "match_id")
        .agg(sort_array(collect_list("player_name")).alias("names"))
        .groupBy("team", "names")
        .count()
    )
    block_starts = expr(f"sequence(1, size(names), {_PLAYERS_PER_BLOCK})")
    # Small blocks explode into many pairs, so pin the partition count to stop AQE coalescing them.
    num_partitions = int(
        appearances_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pair_counts_df = (
        lineups_df.withColumn("start", explode(block_starts))
        .repartition(num_partitions, "team", "names", "start")
        .withColumn(
            "player_name", explode(F.slice("names", "start", _PLAYERS_PER_BLOCK))
        )
        .withColumn("teammate", explode("names"))
        .where(col("teammate") != col("player_name"))
        .groupBy(*_PLAYER_KEY, "teammate")
        .agg(F.sum("count").alias("together"))
        .where(col("together") > 1)
    )
    top_teammate = F.min(struct(-col("together"), "teammate", "together"))
    return pair_counts_df.groupBy(_PLAYER_KEY).agg(top_teammate.alias("regular"))


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's matches, wins, career span and most frequent teammate."""
    lineup_window = Window.partitionBy(*DOCUMENT_KEY, "team").orderBy("player_name")
    first_player = first("player_name").over(lineup_window)
    first_teammate = when(first_player != col("player_name"), first_player).otherwise(
        lead("player_name").over(lineup_window)
    )
    appearances_df = checkpoint(
        Matches.read(spark, data_dir, "winner", "event_date")
        .team_sheets()
        .select(
            *_PLAYER_KEY,
            "match_id",
            "event_date",
            (col("winner") == col("team")).alias("won"),
            first_teammate.alias("first_teammate"),
        )
    )
    careers_df = appearances_df.groupBy(_PLAYER_KEY).agg(
        count("*").alias("matches"),
        count_if("won").alias("wins"),
        F.min("event_date").alias("debut"),
        F.max("event_date").alias("last_match"),
        F.min("first_teammate").alias("first_teammate"),
    )
    # Without a repeat teammate, all teammates tie at one match, so fall back to the first by name.
    fallback_match_count = col("first_teammate").isNotNull().cast("bigint")
    return careers_df.join(
        _most_frequent_teammates(appearances_df, careers_df), _PLAYER_KEY, "left"
    ).select(
        *_PLAYER_KEY,
        "matches",
        "wins",
        "debut",
        "last_match",
        coalesce("regular.teammate", "first_teammate").alias("top_teammate"),
        coalesce("regular.together", fallback_match_count).alias("matches_together"),
    )


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, added, dropped and debuting players against each team's previous lineup."""
    appearances_df = (
        Matches.read(spark, data_dir, "event_date").having("event_date").team_sheets()
    )
    order_cols = ["team", "event_date", "match_id"]
    lineups_df = appearances_df.groupBy(*order_cols, *RECORD_KEY).agg(
        collect_list("player_name").alias("names")
    )
    lineups_df, _ = number_rows(lineups_df.drop(*RECORD_KEY), order_cols, "sheet_no")

    debuts_df = (
        lineups_df.select("team", "sheet_no", explode("names").alias("player_name"))
        .groupBy(_PLAYER_KEY)
        .agg(F.min("sheet_no").alias("sheet_no"))
        .groupBy("sheet_no")
        .agg(count("*").alias("debuts"))
    )
    with_previous_df = with_lookback_columns(
        lineups_df,
        ["team"],
        "sheet_no",
        1,
        lambda window: {"previous": lag(struct("match_id", "names")).over(window)},
    )
    previous_names = coalesce("previous.names", array())
    retained_count = size(array_intersect("names", previous_names)).cast("bigint")
    return with_previous_df.join(debuts_df, "sheet_no", "left").select(
        "team",
        "match_id",
        col("previous.match_id").alias("previous_match_id"),
        retained_count.alias("retained"),
        (size("names") - retained_count).alias("brought_in"),
        (size(previous_names) - retained_count).alias("dropped"),
        null_to_zero("debuts").alias("debuts"),
    )
