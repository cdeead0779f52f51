"""Backfill the star schema by simulating a refresh at each of the given cutoffs.

Each run reads the curated rows whose source files were modified before its cutoff,
or all rows if the cutoff is ``None``. A row's ``load_run`` identifies the run that
loaded it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stumpline.functions.dates import is_before
from stumpline.functions.scoring import null_to_zero
from stumpline.plans.dimensions import update_date_dim
from stumpline.plans.exports import denormalize_matches
from stumpline.plans.facts import MISSING_VALUE_PLACEHOLDER
from stumpline.plans.star import update_star
from stumpline.schemas import MATCH_DETAILS
from stumpline.sources.tables import Load, read_table
from stumpline.warehouse import Curated, Warehouse, read_curated

# Cutoff that splits the archive into its older and newer halves.
MIDPOINT = "2012-01-01"

Cutoffs = Sequence[str | None]


def filter_modified_before(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Return the rows whose source files were modified before ``cutoff``, or all if it is ``None``."""
    return df if cutoff is None else df.where(is_before("stg_modified_ts", cutoff))


def _iter_loads(
    warehouse: Warehouse, cutoffs: Cutoffs
) -> Iterator[tuple[Load, str | None]]:
    first_load_number = 1 + max(table.last_load() for table in warehouse.star_tables)
    for load_number, cutoff in enumerate(cutoffs, start=first_load_number):
        yield Load(load_number), cutoff


def backfill_star(
    warehouse: Warehouse, curated: Curated, cutoffs: Cutoffs, balls: bool = True
) -> None:
    """Run one incremental star schema load per cutoff. A run with no new data writes nothing."""
    for load, cutoff in _iter_loads(warehouse, cutoffs):
        update_star(
            warehouse,
            Curated(*(filter_modified_before(df, cutoff) for df in curated)),
            load,
            balls,
        )


def date_dim_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Cutoffs = (MIDPOINT, None),
) -> DataFrame:
    """Backfill the date dimension and return each date with the run that inserted it."""
    warehouse = Warehouse(spark, root)
    headers_df = read_table(spark, data_dir, MATCH_DETAILS)
    for load, cutoff in _iter_loads(warehouse, cutoffs):
        update_date_dim(warehouse, filter_modified_before(headers_df, cutoff), load)
    return warehouse.date_dim.read().select(
        "full_dt", "date_id", col("load").alias("load_run"), "dayofweek", "isweekend"
    )


def match_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Cutoffs = (MIDPOINT, None, None),
) -> DataFrame:
    """Backfill the match fact table and return each match with the run that inserted it."""
    warehouse = Warehouse(spark, root)
    backfill_star(warehouse, read_curated(spark, data_dir), cutoffs, balls=False)
    return denormalize_matches(warehouse).select(
        "match_id",
        col("load").alias("load_run"),
        "event_date",
        "venue",
        "team_a",
        "team_b",
        "score_a",
        "score_b",
        "wickets_a",
        "wickets_b",
    )


def delivery_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Cutoffs = (MIDPOINT, None, None),
) -> DataFrame:
    """Backfill the whole star schema and return per-match totals from the delivery fact table."""
    warehouse = Warehouse(spark, root)
    backfill_star(warehouse, read_curated(spark, data_dir), cutoffs)
    fact_df = warehouse.delivery_fact.read()
    return fact_df.groupBy("match_id", col("load").alias("load_run")).agg(
        count("*").alias("fact_rows"),
        null_to_zero(F.sum("runs")).alias("runs"),
        F.sum("extra_runs").alias("extra_runs"),
        count_if(col("player_out") != MISSING_VALUE_PLACEHOLDER).alias("wickets"),
    )
