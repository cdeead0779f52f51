"""Warehouse maintenance: compact older loads and roll back bad source files."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from stumpline.operators.documents import (
    VERSION_ORDER,
    first_headers,
    filter_with_match_id,
)
from stumpline.operators.lookups import broadcast_if_small
from stumpline.operators.stages import checkpoint, run_concurrently
from stumpline.plans.facts import validate_matches
from stumpline.plans.star import (
    load_star_incrementally,
    delivery_rows,
    match_rows,
    read_match_deliveries,
)
from stumpline.schemas import FACT_HEADER
from stumpline.sources.tables import Table
from stumpline.warehouse import Warehouse

log = logging.getLogger(__name__)

_FILE_NAME_COLUMN = "stg_file_name"


def compact_tables(tables: Iterable[Table], through: int) -> None:
    """Compact each table and its rejects up to load ``through``; see ``Table.compact``."""
    targets = [target for table in tables for target in (table, table.rejects)]
    run_concurrently(
        targets[0].spark, *(partial(table.compact, through) for table in targets)
    )


def compact_warehouse(
    warehouse: Warehouse, keep_loads: int = 3, at_least: int = 1
) -> None:
    """Compact every table's eligible loads if ``at_least`` that many are still uncompacted.

    A load is eligible once it is written to both fact tables and is not among the latest
    ``keep_loads`` such loads. Rows and their load numbers are unchanged.
    """
    through = warehouse.delivery_fact.last_load() - keep_loads
    parts = warehouse.delivery_fact.parts()
    if sum(part.first == part.last <= through for part in parts) >= at_least:
        compact_tables([*warehouse.all_tables, *warehouse.side_tables], through)
        log.info("merged the loads up to %d", through)


def withdraw_files(warehouse: Warehouse, files: DataFrame | Iterable[str]) -> None:
    """Roll back files, given as names or a one-column DataFrame, from the curated and fact tables.

    A match loaded from a withdrawn file is fully replaced by its next document, or
    deleted if that is missing or invalid. Dimensions and all other matches are
    unchanged. The files remain in the raw table, so they are not ingested again, and
    a rebuild excludes them.

    Only loads that contain affected rows are rewritten. Headers identify the affected
    matches and are updated last, so rerunning completes an interrupted withdrawal
    and writes nothing after a successful one.
    """
    if not isinstance(files, DataFrame):
        files = warehouse.spark.createDataFrame(
            [(name,) for name in files], "name string"
        )
    file_names = checkpoint(files.toDF(_FILE_NAME_COLUMN).dropna().distinct())
    withdrawal_log = warehouse.withdrawn_files
    new_withdrawals = file_names.join(
        withdrawal_log.rows(), _FILE_NAME_COLUMN, "left_anti"
    )
    if not new_withdrawals.isEmpty():
        withdrawal_log.write(new_withdrawals, withdrawal_log.next_load())

    load_star_incrementally(warehouse)
    file_names = broadcast_if_small(file_names)
    _replace_matches(warehouse, file_names)
    detail_tables = warehouse.match_players, warehouse.deliveries
    run_concurrently(
        warehouse.spark,
        *(partial(table.replace_rows, file_names) for table in detail_tables),
    )
    warehouse.match_details.replace_rows(file_names)


def _replace_matches(warehouse: Warehouse, file_names: DataFrame) -> None:
    """Reload each match whose first document was withdrawn, using its next document."""

    def get_earliest_headers(df: DataFrame, *columns: str) -> DataFrame:
        return first_headers(df, *columns, order=("source_load", *VERSION_ORDER))

    headers = filter_with_match_id(warehouse.match_details.read()).withColumnRenamed(
        "load", "source_load"
    )
    candidate_ids = (
        headers.join(file_names, _FILE_NAME_COLUMN, "left_semi")
        .select("match_id")
        .distinct()
    )
    documents = checkpoint(headers.join(candidate_ids, "match_id", "left_semi"))
    affected_ids = checkpoint(
        get_earliest_headers(documents)
        .join(file_names, _FILE_NAME_COLUMN, "left_semi")
        .select("match_id")
    )
    if affected_ids.isEmpty():
        return

    affected_ids = broadcast_if_small(affected_ids)
    remaining = documents.join(file_names, _FILE_NAME_COLUMN, "left_anti").join(
        affected_ids, "match_id", "left_semi"
    )
    validated = checkpoint(
        validate_matches(
            get_earliest_headers(remaining, *FACT_HEADER), warehouse.team_dim.read()
        )
    )
    valid_matches = validated.where(size("reasons") == 0).drop("reasons")
    with read_match_deliveries(warehouse, valid_matches) as deliveries:
        replacements = (
            (warehouse.match_fact, match_rows(warehouse, valid_matches, deliveries)),
            (
                warehouse.delivery_fact,
                delivery_rows(warehouse, valid_matches, deliveries),
            ),
            (warehouse.skipped_matches, validated.where(size("reasons") > 0)),
        )
        jobs = (
            partial(table.replace_rows, affected_ids, df) for table, df in replacements
        )
        run_concurrently(warehouse.spark, *jobs)
