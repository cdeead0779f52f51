"""The five dimensions of the star schema.

Full builds and incremental refreshes share the same logic: new members get surrogate
keys in natural key order, starting above the table's maximum id. Dimensions are
insert-only, so an id stays valid once a fact references it. A standalone build
refuses to replace a dimension whose ids another table references.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from stumpline import schemas
from stumpline.functions.dates import calendar_attributes
from stumpline.operators.lookups import join_null_safe
from stumpline.operators.sequences import calendar_days, number_rows
from stumpline.operators.stages import run_concurrently
from stumpline.sources.tables import FULL_LOAD, Load, Table, read_table
from stumpline.warehouse import Warehouse


def _max_value(table: Table, column: str, load: Load) -> int:
    if load.replaces or not table.folder.exists():
        return 0
    return table.read().agg(F.max(column)).first()[0] or 0


def store_members(
    table: Table,
    members_df: DataFrame,
    load: Load,
    max_reserved_id: int = 0,
    attributes: Mapping[str, Column] | None = None,
) -> None:
    """Assign surrogate keys to the new natural keys in ``members_df`` and insert them."""
    natural_key = members_df.columns
    id_column = table.spec.primary_key
    new_members_df = join_null_safe(
        members_df.distinct(),
        table.kept_by(load).select(natural_key),
        natural_key,
        "left_anti",
    )
    max_id = max(max_reserved_id, _max_value(table, id_column, load))
    keyed_df, new_count = number_rows(
        new_members_df, [*map(asc_nulls_last, natural_key)], id_column, max_id
    )
    if new_count or load.replaces:
        table.write(keyed_df.withColumns(dict(attributes or {})), load)


def update_venue_dim(warehouse: Warehouse, headers: DataFrame, load: Load) -> None:
    """Insert new venues, keyed by name and city. A null city is a distinct key value."""
    with_venue_df = headers.where(col("venue").isNotNull())
    store_members(
        warehouse.venue_dim,
        with_venue_df.selectExpr("venue AS venue_name", "city"),
        load,
    )


def update_match_type_dim(warehouse: Warehouse, headers: DataFrame, load: Load) -> None:
    store_members(warehouse.match_type_dim, headers.select("match_type").dropna(), load)


def update_date_dim(warehouse: Warehouse, headers: DataFrame, load: Load) -> None:
    """Insert missing dates, leaving no gaps. Ids follow insertion order, so sort by ``full_dt``."""
    existing_dates_df = warehouse.date_dim.kept_by(load).select("full_dt")
    calendar_df = calendar_days(existing_dates_df.union(headers.select("event_date")))
    store_members(
        warehouse.date_dim,
        calendar_df,
        load,
        attributes=calendar_attributes(col("full_dt")),
    )


def update_team_dim(warehouse: Warehouse, roster: DataFrame, load: Load) -> None:
    """Insert new teams from the roster. Spellings that appear only in headers are ignored."""
    # An orphaned player may still reference a missing team's id, which a new team must not reuse.
    max_referenced_id = _max_value(warehouse.player_dim, "team_id", load)
    store_members(
        warehouse.team_dim,
        roster.selectExpr("country AS team_name"),
        load,
        max_referenced_id,
    )


def store_players(warehouse: Warehouse, roster: DataFrame, load: Load) -> None:
    """Insert new players, keyed by team and name. The roster's teams must already be loaded."""
    players_df = roster.selectExpr("country AS team_name", "player_name").distinct()
    members_df = players_df.join(warehouse.team_dim.read(), "team_name").select(
        "team_id", "player_name"
    )
    store_members(warehouse.player_dim, members_df, load)


def store_header_dimensions(
    warehouse: Warehouse, headers: DataFrame, load: Load
) -> None:
    """Update the venue, match type and date dimensions concurrently, as they are independent."""
    run_concurrently(
        warehouse.spark,
        lambda: update_venue_dim(warehouse, headers, load),
        lambda: update_match_type_dim(warehouse, headers, load),
        lambda: update_date_dim(warehouse, headers, load),
    )


def venue_dim_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the venue dimension and return it."""
    warehouse = Warehouse(spark, root)
    warehouse.check_replaceable(warehouse.venue_dim)
    update_venue_dim(
        warehouse, read_table(spark, data_dir, schemas.MATCH_DETAILS), FULL_LOAD
    )
    return warehouse.venue_dim.rows()


def match_type_dim_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the match type dimension and return it."""
    warehouse = Warehouse(spark, root)
    warehouse.check_replaceable(warehouse.match_type_dim)
    update_match_type_dim(
        warehouse, read_table(spark, data_dir, schemas.MATCH_DETAILS), FULL_LOAD
    )
    return warehouse.match_type_dim.rows()


def date_dim_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the date dimension, spanning all match dates, and return it."""
    warehouse = Warehouse(spark, root)
    warehouse.check_replaceable(warehouse.date_dim)
    update_date_dim(
        warehouse, read_table(spark, data_dir, schemas.MATCH_DETAILS), FULL_LOAD
    )
    return warehouse.date_dim.rows()


def team_dim_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the team dimension and return it."""
    warehouse = Warehouse(spark, root)
    warehouse.check_replaceable(warehouse.team_dim)
    update_team_dim(
        warehouse, read_table(spark, data_dir, schemas.MATCH_PLAYERS), FULL_LOAD
    )
    return warehouse.team_dim.rows()


def player_dim_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the team and player dimensions; return the players with their teams."""
    warehouse = Warehouse(spark, root)
    warehouse.check_replaceable(warehouse.team_dim, warehouse.player_dim)
    roster = read_table(spark, data_dir, schemas.MATCH_PLAYERS)
    update_team_dim(warehouse, roster, FULL_LOAD)
    store_players(warehouse, roster, FULL_LOAD)
    players_df = warehouse.player_dim.rows().join(warehouse.team_dim.rows(), "team_id")
    return players_df.select("player_id", "team_id", "team_name", "player_name")


def _seed_dimension(table: Table, data_dir: str, seed_spec: schemas.TableSpec) -> None:
    """Seed a dimension from a previous warehouse's table, unless it is already loaded."""
    if not table.last_load():
        table.write(read_table(table.spark, data_dir, seed_spec), FULL_LOAD)


def _with_stored_id(table: Table) -> DataFrame:
    """Return the dimension with ``stored_id``: the id of a seeded member, otherwise null."""
    seeded_id = when(col("load") == FULL_LOAD.number, col(table.spec.primary_key))
    return table.read().withColumn("stored_id", seeded_id).drop("load")


def team_dim_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extend ``stored_teams`` with new teams from the roster and return the whole dimension."""
    warehouse = Warehouse(spark, root)
    team_dim = warehouse.team_dim
    _seed_dimension(team_dim, data_dir, schemas.STORED_TEAMS)
    update_team_dim(
        warehouse,
        read_table(spark, data_dir, schemas.MATCH_PLAYERS),
        team_dim.next_load(),
    )
    return _with_stored_id(team_dim)


def venue_dim_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extend ``stored_venues`` with new venues from the headers and return the whole dimension."""
    warehouse = Warehouse(spark, root)
    venue_dim = warehouse.venue_dim
    _seed_dimension(venue_dim, data_dir, schemas.STORED_VENUES)
    update_venue_dim(
        warehouse,
        read_table(spark, data_dir, schemas.MATCH_DETAILS),
        venue_dim.next_load(),
    )
    return _with_stored_id(venue_dim)


def player_dim_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extend ``stored_teams``, then ``stored_players``; return the players who have a team."""
    warehouse = Warehouse(spark, root)
    team_dim = warehouse.team_dim
    player_dim = warehouse.player_dim
    run_concurrently(
        spark,
        lambda: _seed_dimension(team_dim, data_dir, schemas.STORED_TEAMS),
        lambda: _seed_dimension(player_dim, data_dir, schemas.STORED_PLAYERS),
    )
    roster = read_table(spark, data_dir, schemas.MATCH_PLAYERS)
    update_team_dim(warehouse, roster, team_dim.next_load())
    store_players(warehouse, roster, player_dim.next_load())
    players_df = _with_stored_id(player_dim).join(team_dim.rows(), "team_id")
    return players_df.select(
        "player_id", "team_id", "team_name", "player_name", "stored_id"
    )
