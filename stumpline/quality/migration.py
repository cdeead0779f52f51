"""Preview the changes that migrating from a legacy warehouse will make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size

from stumpline import schemas
from stumpline.functions.labels import first_matching_label
from stumpline.functions.scoring import null_to_zero
from stumpline.operators.documents import DOCUMENT_KEY, first_headers
from stumpline.operators.stages import union_all
from stumpline.plans.facts import (
    teams_from_roster,
    validate_matches,
    with_side_measures,
)
from stumpline.plans.legacy import legacy_match_fact
from stumpline.sources.tables import read_table
from stumpline.warehouse import read_curated


def pending_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, venues and players that a refresh would add to the stored dimensions.

    Surrogate keys are permanent, so this is the last chance to catch a misspelled name.
    ``qualifier`` is a venue's city or a player's team.
    """
    curated = read_curated(spark, data_dir)
    teams, venues, players = (
        read_table(spark, data_dir, spec)
        for spec in (
            schemas.STORED_TEAMS,
            schemas.STORED_VENUES,
            schemas.STORED_PLAYERS,
        )
    )
    headers_with_venue = curated.headers.dropna(subset="venue")
    members_by_dimension = {
        "team_dim": (
            curated.roster.selectExpr("country AS member"),
            teams.select("team_name"),
        ),
        "venue_dim": (
            headers_with_venue.selectExpr("venue AS member", "city AS qualifier"),
            venues.select("venue_name", "city"),
        ),
        "player_dim": (
            curated.roster.selectExpr("player_name AS member", "country AS qualifier"),
            players.join(teams, "team_id").select("player_name", "team_name"),
        ),
    }
    # Deduplicate first: ``subtract`` alone would shuffle every row of a hot key.
    return union_all(
        incoming.distinct().subtract(existing).select(lit(name).alias("dimension"), "*")
        for name, (incoming, existing) in members_by_dimension.items()
    )


def legacy_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each match's runs and wickets between the legacy and corrected match facts.

    ``verdict`` is ``regained`` if the legacy fact dropped the match, ``withdrawn`` if it
    included the match only through a later document, and otherwise ``corrected`` or ``same``.
    """
    curated = read_curated(spark, data_dir)
    measures = {"runs": "total_score", "wickets": "wicket_lost"}
    match_totals = {
        name: sum(col(schemas.side_column(measure, side)) for side in schemas.SIDES)
        for name, measure in measures.items()
    }
    legacy = (
        legacy_match_fact(curated)
        .groupBy("match_id")
        .agg(
            count("*").alias("legacy_rows"),
            *(
                F.sum(value).alias(f"legacy_{name}")
                for name, value in match_totals.items()
            ),
        )
    )
    headers = first_headers(curated.headers, *schemas.FACT_HEADER)
    valid_matches = (
        validate_matches(headers, teams_from_roster(curated.roster))
        .where(size("reasons") == 0)
        .select(*DOCUMENT_KEY, *schemas.SIDES.values())
    )
    corrected = with_side_measures(valid_matches, curated.deliveries).withColumns(
        match_totals
    )

    is_unchanged = expr(
        "legacy_rows = 1 AND legacy_runs <=> runs AND legacy_wickets = wickets"
    )
    verdict_rules = {
        "regained": col("legacy_rows").isNull(),
        "withdrawn": col("runs").isNull(),
        "corrected": ~is_unchanged,
        "same": is_unchanged,
    }
    return legacy.join(corrected, "match_id", "full").select(
        "match_id",
        first_matching_label(verdict_rules).alias("verdict"),
        null_to_zero("legacy_rows").alias("legacy_rows"),
        "legacy_runs",
        "runs",
        "legacy_wickets",
        "wickets",
    )
