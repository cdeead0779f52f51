"""Graph analysis of team fixtures and player dismissals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from stumpline.functions.scoring import is_bowler_wicket
from stumpline.operators.graphs import connected_components, page_rank
from stumpline.operators.stages import checkpoint
from stumpline.sources.matches import Matches


def competition_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into pools by connected component; records are only comparable within a pool."""
    team_cols = ("first_team", "second_team")
    # least and greatest skip nulls, so a match with only one team becomes a self-loop.
    team_pair = least(*team_cols).alias("a"), greatest(*team_cols).alias("b")
    edges = checkpoint(
        Matches.read(spark, data_dir, *team_cols)
        .headers.groupBy(*team_pair)
        .count()
        .dropna()
    )
    teams = (
        edges.selectExpr("stack(2, a, count, b, 0L) AS (team, matches)")
        .groupBy("team")
        .agg(F.sum("matches").alias("matches"))
    )
    components = connected_components(teams.select("team"), edges.select("a", "b"))
    members = checkpoint(teams.join(components, "team"))
    pools = members.groupBy("component").agg(
        F.min("team").alias("pool"),
        count("*").alias("pool_teams"),
        F.sum("matches").alias("pool_matches"),
    )
    return members.join(pools, "component").drop("component", "matches")


def dismissal_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players with PageRank, treating each wicket as an edge from batter to bowler."""
    is_credited_wicket = is_bowler_wicket() & (col("player_out") != col("bowler"))
    edges = (
        Matches.read(spark, data_dir)
        .tally("player_out", "bowler", where=is_credited_wicket)
        .groupBy(col("player_out").alias("source"), col("bowler").alias("target"))
        .agg(F.sum("n").alias("weight"))
    )
    return page_rank(edges).selectExpr(
        "node AS player", "incoming AS wickets_taken", "outgoing AS times_out", "score"
    )
