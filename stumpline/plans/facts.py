"""Build match and delivery fact rows from curated data and stored dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_element_at,
    when,
)

from stumpline.functions.labels import all_matching_labels
from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    PLAYER_ROLES,
    fielding_team,
    is_ball,
    is_wicket,
    null_to_zero,
    total,
)
from stumpline.operators.balls import over_offset, tally, tally_wide_rows, unpack
from stumpline.operators.documents import DOCUMENT_KEY, join_by_document, with_match_id
from stumpline.operators.lookups import (
    collect_map,
    can_broadcast,
    shuffle_hash_if_small,
    join_dimension,
)
from stumpline.operators.stages import repartition_evenly, estimate_row_count
from stumpline.schemas import SIDE_MEASURE_DIGITS, SIDES, side_column

# The match fact treats every match as a one-day match, regardless of its header.
SCHEDULED_OVERS = 50
# Written to the delivery fact when a row has no extra or no wicket.
MISSING_VALUE_PLACEHOLDER = "None"

_TEAM_ROLES = {
    "first_team": "team_a_id",
    "second_team": "team_b_id",
    "toss_winner": "toss_winner_team_id",
    "winner": "winner_team_id",
}
_BATTING_SIDE_KEY = (*DOCUMENT_KEY, "country")


def teams_from_roster(roster: DataFrame) -> DataFrame:
    """Build a placeholder team dimension for dry runs that only check whether a team exists."""
    return roster.selectExpr("0L AS team_id", "country AS team_name").distinct()


def with_team_ids(headers: DataFrame, teams: DataFrame) -> DataFrame:
    """Add a team id for each of the four roles of the team dimension."""
    for name_column, id_column in _TEAM_ROLES.items():
        headers = join_dimension(
            headers, teams, {name_column: "team_name"}, {id_column: "team_id"}
        )
    return headers


def match_rejection_rules() -> dict[str, Column]:
    """Return the conditions, keyed by reason, that exclude a match from the fact tables.

    Headers must already have team ids. A match with no winner, city or deliveries is valid.
    """
    return {
        "no_date": col("event_date").isNull(),
        "no_match_type": col("match_type").isNull(),
        "no_venue": col("venue").isNull(),
        "unknown_team": col("team_a_id").isNull() | col("team_b_id").isNull(),
        "unknown_toss_winner": col("toss_winner_team_id").isNull(),
        "no_toss_decision": col("toss_decision").isNull(),
        "no_match_result": col("match_result").isNull(),
    }


def validate_matches(headers: DataFrame, teams: DataFrame) -> DataFrame:
    """Add team ids and an array of rejection ``reasons``, which is empty for valid matches."""
    return with_team_ids(headers, teams).withColumn(
        "reasons", all_matching_labels(match_rejection_rules())
    )


def aggregate_side_measures(deliveries: DataFrame) -> DataFrame:
    """Aggregate the eight batting measures per document and batting ``country``.

    Wides count as balls, a partial over counts as a full one, and every dismissal
    type counts as a lost wicket. Run totals that overflow become null, because
    raising an error would block this load and all subsequent ones.
    """
    counts = tally(
        deliveries,
        "country",
        "runs",
        "extras",
        is_wicket().alias("is_wicket"),
        extremes=[F.max("over_no").alias("last_over")],
    )
    is_ball_row, row_count = is_ball(), col("n")
    runs, extras = (
        total(row_count * col(name).cast("decimal(19)"), is_ball_row)
        for name in ("runs", "extras")
    )
    return counts.groupBy(*_BATTING_SIDE_KEY).agg(
        F.max("last_over").cast("bigint").alias("overs_played"),
        total(row_count, is_ball_row).alias("bowls_played"),
        total(row_count, is_ball_row & (col("extras") != 0)).alias(
            "extra_bowls_played"
        ),
        extras.try_cast("bigint").alias("extra_runs_scored"),
        total(row_count, is_ball_row & (col("runs") == 4)).alias("fours"),
        total(row_count, is_ball_row & (col("runs") == 6)).alias("sixes"),
        (runs + extras).try_cast("bigint").alias("total_score"),
        total(row_count, col("is_wicket")).alias("wicket_lost"),
    )


def with_side_measures(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add both sides' measures, given one header per match. A side that did not bat gets zeros."""

    def pivot_measure(measure: str, team_column: str) -> Column:
        is_batting = f"country = {team_column}"
        return expr(
            f"if(bool_or({is_batting}), max({measure}) FILTER (WHERE {is_batting}), 0)"
        )

    measures = [
        pivot_measure(measure, team_column).alias(side_column(measure, side))
        for side, team_column in SIDES.items()
        for measure in SIDE_MEASURE_DIGITS
    ]
    joined = matches.join(
        aggregate_side_measures(deliveries), list(DOCUMENT_KEY), "left"
    )
    return joined.groupBy(*matches.columns).agg(*measures)


def build_match_fact_rows(
    matches: DataFrame,
    deliveries: DataFrame,
    dates: DataFrame,
    match_types: DataFrame,
    venues: DataFrame,
    total_overs: int = SCHEDULED_OVERS,
    balls_per_over: int = BALLS_PER_OVER,
) -> DataFrame:
    """Build one fact row per valid match, aggregating first so that lookups run at match grain."""
    df = with_side_measures(matches, deliveries)
    df = join_dimension(df, dates, {"event_date": "full_dt"}, {"date_id": "date_id"})
    df = join_dimension(
        df,
        match_types,
        {"match_type": "match_type"},
        {"match_type_id": "match_type_id"},
    )
    df = join_dimension(
        df, venues, {"venue": "venue_name", "city": "city"}, {"venue_id": "venue_id"}
    )
    return df.withColumns(
        {"total_overs": lit(total_overs), "balls_per_over": lit(balls_per_over)}
    )


def _fielding_team_id() -> Column:
    return fielding_team("team_a_id", "team_b_id")


def _with_team_id(df: DataFrame, teams: DataFrame) -> DataFrame:
    return join_dimension(df, teams, {"country": "team_name"}, {"team_id": "team_id"})


def _join_ids_by_broadcast(
    deliveries: DataFrame, match_teams: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Add the team id and three player ids with broadcast joins. Both dimensions must be small."""
    df = _with_team_id(join_by_document(deliveries, match_teams), broadcast(teams))
    df = df.withColumn("fielding_team_id", _fielding_team_id())
    for role in PLAYER_ROLES:
        team_id_column = "fielding_team_id" if role == "bowler" else "team_id"
        join_keys = {team_id_column: "team_id", role: "player_name"}
        df = join_dimension(
            df, broadcast(players), join_keys, {f"{role}_id": "player_id"}
        )
    return df


def _build_match_id_maps(
    deliveries: DataFrame, match_teams: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Resolve each match's distinct team and player names once and collect them in an ``ids`` map.

    This costs a second scan, but avoids shuffling the deliveries four times on skewed keys.
    """
    unpivoted_roles = expr(
        "stack(3, false, batter, false, non_striker, true, bowler) AS (bowls, name)"
    )
    names = (
        with_match_id(deliveries).select(*_BATTING_SIDE_KEY, unpivoted_roles).distinct()
    )
    names = _with_team_id(join_by_document(names, match_teams), teams)
    is_bowler = col("bowls")
    player_team_id = when(is_bowler, _fielding_team_id()).otherwise(col("team_id"))
    names = join_dimension(
        names.withColumn("own_team", player_team_id),
        players,
        {"own_team": "team_id", "name": "player_name"},
        {"player_id": "player_id"},
    )
    ids = struct(
        F.max("team_id").alias("team"),
        collect_map("name", "player_id", ~is_bowler).alias("batting"),
        collect_map("name", "player_id", is_bowler).alias("bowling"),
    )
    ids_by_side = (
        names.repartition(*DOCUMENT_KEY)
        .groupBy(*_BATTING_SIDE_KEY)
        .agg(ids.alias("ids"))
    )
    return ids_by_side.groupBy(*DOCUMENT_KEY).agg(
        collect_map("country", "ids").alias("ids")
    )


def _join_ids_per_match(deliveries: DataFrame, id_maps: DataFrame) -> DataFrame:
    side_ids = try_element_at("ids", "country")
    return deliveries.join(id_maps, list(DOCUMENT_KEY)).withColumns(
        {
            "team_id": side_ids["team"],
            "batter_id": try_element_at(side_ids["batting"], "batter"),
            "non_striker_id": try_element_at(side_ids["batting"], "non_striker"),
            "bowler_id": try_element_at(side_ids["bowling"], "bowler"),
        }
    )


def build_delivery_fact_rows(
    matches: DataFrame,
    deliveries: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    deduplicate: bool = True,
) -> DataFrame:
    """Build one fact row per delivery row of the valid matches.

    Players are joined on team and name to distinguish those who share a name. An unmatched
    player gets a null id and the row is kept. Each run, extra and wicket appears on only
    one of its ball's rows, so every column can be summed or counted without double counting.

    Disable ``deduplicate`` for stored rows known to be unique. This skips packing and
    unpacking them, and derives the task count from file sizes instead of counting rows.
    """
    value_columns = (
        "runs",
        "extra_runs",
        "extra_type",
        "player_out",
        "player_out_kind",
    )
    if deduplicate:
        balls = tally_wide_rows(
            deliveries, over_offset(), "country", *PLAYER_ROLES, *value_columns
        )
    else:
        balls = repartition_evenly(
            with_match_id(deliveries), estimate_row_count(deliveries), *DOCUMENT_KEY
        )
    match_teams = matches.select(
        *DOCUMENT_KEY, "first_team", "second_team", "team_a_id", "team_b_id"
    )
    if can_broadcast(teams, players):
        with_ids = _join_ids_by_broadcast(balls, match_teams, teams, players)
    else:
        id_maps = _build_match_id_maps(deliveries, match_teams, teams, players)
        # Without duplicates, the rows per task are bounded, and so is the join's hash table of ids.
        with_ids = _join_ids_per_match(
            balls,
            (
                shuffle_hash_if_small(id_maps)
                if deduplicate
                else id_maps.hint("shuffle_hash")
            ),
        )

    include_extra = col("wicket_pos") == 0
    include_wicket = col("extra_pos") == 0

    def value_or_placeholder(name: str, condition: Column) -> Column:
        return coalesce(when(condition, col(name)), lit(MISSING_VALUE_PLACEHOLDER))

    fact_rows = with_ids.withColumns(
        {
            "runs": when(is_ball(), col("runs")).otherwise(0),
            "extra_runs": null_to_zero(when(include_extra, col("extra_runs"))),
            "extra_type": value_or_placeholder("extra_type", include_extra),
            "player_out": value_or_placeholder("player_out", include_wicket),
            "player_out_kind": value_or_placeholder("player_out_kind", include_wicket),
        }
    )
    # Sort so that single-match queries can skip data using Parquet min/max statistics.
    sorted_rows = fact_rows.sortWithinPartitions("match_id")
    return unpack(sorted_rows) if deduplicate else sorted_rows
