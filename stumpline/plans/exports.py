"""Denormalized dashboard exports: fact tables with dimension labels in place of ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, expr, try_element_at

from stumpline.functions.scoring import PLAYER_ROLES
from stumpline.operators.lookups import (
    broadcast_if_small,
    collect_map,
    can_broadcast,
    shuffle_hash_if_small,
    join_dimension,
)
from stumpline.operators.stages import checkpoint, repartition_by_keys
from stumpline.plans.star import get_or_build_star
from stumpline.schemas import (
    POSITION_COLUMNS,
    SIDES,
    TableSpec,
    side_column,
    columns_of_type,
)
from stumpline.sources.tables import FULL_LOAD
from stumpline.warehouse import Warehouse

# Maps each dashboard alias to its measure in the match fact.
_MEASURE_ALIASES = {
    "score": "total_score",
    "wickets": "wicket_lost",
    "overs": "overs_played",
    "fours": "fours",
    "sixes": "sixes",
}
_SIDE_IDS = ("team_a_id", "team_b_id")
_TEAM_LABELS = {
    "team_a_id": "team_a",
    "team_b_id": "team_b",
    "toss_winner_team_id": "toss_winner",
    "winner_team_id": "winner",
}

MATCH_EXPORT = TableSpec(
    "exports",
    "matches",
    {
        "match_id": "bigint",
        "event_date": "date",
        **columns_of_type("int", "year", "quarter"),
        "day_name": "string",
        "is_weekend": "boolean",
        **columns_of_type("string", "match_type", "venue", "city", "team_a", "team_b"),
        **columns_of_type(
            "string", "toss_winner", "toss_decision", "match_result", "winner"
        ),
        **columns_of_type(
            "bigint",
            *(f"{measure}_{side}" for side in SIDES for measure in _MEASURE_ALIASES),
        ),
    },
)

DELIVERY_EXPORT = TableSpec(
    "exports",
    "deliveries",
    {
        "match_id": "bigint",
        **columns_of_type("int", *POSITION_COLUMNS),
        "event_date": "date",
        **columns_of_type(
            "string", "match_type", "venue", "team", *PLAYER_ROLES, "bowler_team"
        ),
        "over_no": "int",
        **columns_of_type("bigint", "runs", "extra_runs"),
        **columns_of_type("string", "extra_type", "player_out", "player_out_kind"),
    },
)


def _with_match_context(matches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the date, match type and venue attributes to each match."""
    date_labels = {
        "event_date": "full_dt",
        "year": "year",
        "quarter": "quarter",
        "day_name": "dayofweekname",
        "is_weekend": "isweekend",
    }
    for dimension, labels in (
        (warehouse.date_dim, date_labels),
        (warehouse.match_type_dim, {"match_type": "match_type"}),
        (warehouse.venue_dim, {"venue": "venue_name", "city": "city"}),
    ):
        join_key = dimension.spec.primary_key
        matches = join_dimension(
            matches, dimension.read(), {join_key: join_key}, labels
        )
    return matches


def _with_team_names(
    matches: DataFrame, warehouse: Warehouse, *id_columns: str
) -> DataFrame:
    teams = warehouse.team_dim.read()
    for column in id_columns:
        matches = join_dimension(
            matches, teams, {column: "team_id"}, {_TEAM_LABELS[column]: "team_name"}
        )
    return matches


def denormalize_matches(warehouse: Warehouse) -> DataFrame:
    """Return the match fact with all dimension labels and short aliases for its main measures."""
    column_aliases = {
        side_column(measure, side): f"{alias}_{side}"
        for side in SIDES
        for alias, measure in _MEASURE_ALIASES.items()
    }
    matches = _with_match_context(
        warehouse.match_fact.read().withColumnsRenamed(column_aliases), warehouse
    )
    return _with_team_names(matches, warehouse, *_TEAM_LABELS)


def _join_names_by_broadcast(
    fact: DataFrame, matches: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Add team and player names with broadcast joins. Both dimensions must be small."""
    df = fact.join(broadcast_if_small(checkpoint(matches)), "match_id")
    df = join_dimension(
        df, broadcast(teams), {"team_id": "team_id"}, {"team": "team_name"}
    )
    players = broadcast(players)
    for role in PLAYER_ROLES:
        df = join_dimension(
            df, players, {f"{role}_id": "player_id"}, {role: "player_name"}
        )
    return df


def _join_names_per_match(
    fact: DataFrame, matches: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Add team and player names from small per-match lookup maps, joined on ``match_id``."""

    def build_name_maps(
        dimension: DataFrame, entity: str, roles: Sequence[str]
    ) -> DataFrame:
        ids = explode(array(*(f"{role}_id" for role in roles))).alias(f"{entity}_id")
        referenced = (
            fact.select("match_id", ids).distinct().join(dimension, f"{entity}_id")
        )
        names_by_id = collect_map(f"{entity}_id", f"{entity}_name").alias(
            f"{entity}_names"
        )
        return referenced.groupBy("match_id").agg(names_by_id)

    matches = matches.join(build_name_maps(teams, "team", ["team"]), "match_id", "left")
    matches = matches.join(
        build_name_maps(players, "player", PLAYER_ROLES), "match_id", "left"
    )
    # Checkpoint so the deliveries don't inherit the matches' partition count, which may be low.
    matches = shuffle_hash_if_small(checkpoint(matches))
    return (
        repartition_by_keys(fact, "match_id")
        .join(matches, "match_id")
        .withColumns(
            {
                "team": try_element_at("team_names", "team_id"),
                **{
                    role: try_element_at("player_names", f"{role}_id")
                    for role in PLAYER_ROLES
                },
            }
        )
    )


def denormalize_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the delivery fact with match attributes and team and player names.

    Deliveries are shuffled at most once, on ``match_id``, which is not skewed.
    """
    teams = warehouse.team_dim.rows()
    players = warehouse.player_dim.rows()
    matches = _with_match_context(warehouse.match_fact.rows(), warehouse)
    matches = matches.select(
        "match_id", "event_date", "match_type", "venue", *_SIDE_IDS
    )
    matches = _with_team_names(matches, warehouse, *_SIDE_IDS)
    join_names = (
        _join_names_by_broadcast
        if can_broadcast(teams, players)
        else _join_names_per_match
    )
    df = join_names(warehouse.delivery_fact.rows(), matches, teams, players)
    bowler_team_sql = (
        "CASE team_id WHEN team_a_id THEN team_b WHEN team_b_id THEN team_a END"
    )
    return df.withColumn("bowler_team", expr(bowler_team_sql))


def _write_export(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = warehouse.table(spec)
    table.write(df, FULL_LOAD)
    return table.rows()


def export_matches(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``exports/matches`` from the stored star schema and return it."""
    return _write_export(warehouse, MATCH_EXPORT, denormalize_matches(warehouse))


def export_deliveries(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``exports/deliveries`` from the stored star schema and return it."""
    return _write_export(warehouse, DELIVERY_EXPORT, denormalize_deliveries(warehouse))


def dashboard_match_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export denormalized matches from the fact in ``root``, or else from the curated tables."""
    df = denormalize_matches(get_or_build_star(spark, data_dir, root, balls=False))
    return _write_export(Warehouse(spark, root), MATCH_EXPORT, df)


def dashboard_delivery_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export denormalized deliveries from the fact in ``root``, or else from the curated tables."""
    df = denormalize_deliveries(get_or_build_star(spark, data_dir, root))
    return _write_export(Warehouse(spark, root), DELIVERY_EXPORT, df)
