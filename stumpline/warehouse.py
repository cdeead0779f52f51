"""The warehouse: all tables under one root folder, organized into raw, curated and star layers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stumpline import schemas
from stumpline.operators.stages import scratch_folder
from stumpline.sources.folders import Folder
from stumpline.sources.tables import Table, read_table


class TableInUseError(RuntimeError):
    """Raised when a table cannot be replaced on its own because other tables reference it."""


class Curated(NamedTuple):
    """DataFrames for the three curated tables."""

    headers: DataFrame
    roster: DataFrame
    deliveries: DataFrame


def read_curated(spark: SparkSession, data_dir: str) -> Curated:
    """Read the curated tables from a data folder or a warehouse."""
    specs = (schemas.MATCH_DETAILS, schemas.MATCH_PLAYERS, schemas.DELIVERIES)
    return Curated(*(read_table(spark, data_dir, spec) for spec in specs))


class Warehouse:
    """The tables under ``root``, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or scratch_folder(spark, "warehouse"))

        self.match_raw = self.table(schemas.MATCH_RAW)
        self.seen_files = self.table(schemas.SEEN_FILES)
        self.withdrawn_files = self.table(schemas.WITHDRAWN_FILES)

        self.match_details = self.table(schemas.MATCH_DETAILS)
        self.match_players = self.table(schemas.MATCH_PLAYERS)
        self.deliveries = self.table(schemas.DELIVERIES)

        self.venue_dim = self.table(schemas.VENUE_DIM)
        self.team_dim = self.table(schemas.TEAM_DIM)
        self.player_dim = self.table(schemas.PLAYER_DIM)
        self.match_type_dim = self.table(schemas.MATCH_TYPE_DIM)
        self.date_dim = self.table(schemas.DATE_DIM)
        self.match_fact = self.table(schemas.MATCH_FACT)
        self.delivery_fact = self.table(schemas.DELIVERY_FACT)

        self.skipped_matches = self.table(schemas.SKIPPED_MATCHES)
        self.curated_violations = self.table(schemas.CURATED_VIOLATIONS)

    def table(self, spec: schemas.TableSpec) -> Table:
        return Table(self.root, spec)

    def check_replaceable(self, *tables: Table) -> None:
        """Raise ``TableInUseError`` if another loaded star table has a foreign key to ``tables``."""
        names = {table.spec.name for table in tables}
        for other in self.star_tables:
            referenced = sorted(names.intersection(other.spec.foreign_keys.values()))
            if referenced and other.spec.name not in names and other.last_load():
                raise TableInUseError(
                    f"{other.spec.name} holds ids of {referenced[0]}; rebuild the star"
                )

    def leftovers(self) -> list[str]:
        """List staging folders orphaned by killed writers. They are never read and are safe to delete."""
        parents = (
            self.root,
            self.match_raw.layer,
            self.match_details.layer,
            self.match_fact.layer,
        )
        staging_dirs = (parent / "_staging" for parent in parents)
        return [
            (folder / name).path for folder in staging_dirs for name in folder.names()
        ]

    def replace_star(self, source: Warehouse) -> None:
        """Swap in the star layer of ``source``, archiving the current one under ``_replaced``."""
        star_layer = self.match_fact.layer
        if star_layer.exists():
            star_layer.move_to((self.root / "_replaced").new_name("star"))
        source.match_fact.layer.move_to(star_layer)

    @property
    def curated_tables(self) -> tuple[Table, ...]:
        return self.match_details, self.match_players, self.deliveries

    @property
    def star_tables(self) -> tuple[Table, ...]:
        dimensions = self.venue_dim, self.team_dim, self.player_dim, self.match_type_dim
        return *dimensions, self.date_dim, self.match_fact, self.delivery_fact

    @property
    def side_tables(self) -> tuple[Table, ...]:
        """Auxiliary tables that loads append to in addition to the three layers."""
        return self.seen_files, self.skipped_matches

    @property
    def all_tables(self) -> tuple[Table, ...]:
        return self.match_raw, *self.curated_tables, *self.star_tables
