"""End-to-end jobs that load landing files through every layer into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stumpline.functions.json_values import NULL_TOKENS
from stumpline.plans.curated import update_curated, rebuild_curated
from stumpline.plans.maintenance import compact_tables, compact_warehouse
from stumpline.plans.raw import load_all_files, load_new_files
from stumpline.plans.star import load_star_incrementally, rebuild_star
from stumpline.sources.tables import Load
from stumpline.warehouse import Curated, Warehouse

log = logging.getLogger(__name__)

_LOADS_PER_COMPACTION = 24


def full_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    prefix: str = "",
    exclude_pattern: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Warehouse:
    """Create or replace the whole warehouse in ``output_dir`` from the files in ``landing_dir``.

    Invalid files, records and rows are written to each table's ``rejects``, matches
    that cannot be loaded to ``skipped_matches``, and source key violations to
    ``curated_violations``. None of them fails the load.

    ``prefix`` restricts the load to one folder; file names stay relative to ``landing_dir``,
    so a refresh can add the rest later. Files whose names contain a match for the regex
    ``exclude_pattern``, such as partial uploads, are skipped. Strings in ``null_tokens``
    are read as null.
    """
    warehouse = Warehouse(spark, output_dir)
    load_all_files(warehouse, landing_dir, prefix, exclude_pattern)
    rebuild(warehouse, null_tokens)
    return warehouse


def rebuild(warehouse: Warehouse, null_tokens: Sequence[str] = NULL_TOKENS) -> None:
    """Rebuild the curated tables and star schema from the raw table, reassigning surrogate keys."""
    load_numbers = warehouse.match_raw.loads()
    if not load_numbers:
        raise FileNotFoundError(
            f"{warehouse.match_raw.folder.path} has not been loaded"
        )
    rebuild_curated(warehouse, warehouse.match_raw.read(), load_numbers, null_tokens)
    if len(load_numbers) > _LOADS_PER_COMPACTION:
        compact_tables(warehouse.curated_tables, through=load_numbers[-1])
    if not warehouse.curated_violations.read().isEmpty():
        log.warning(
            "curated keys are broken; see %s", warehouse.curated_violations.folder.path
        )
    curated = Curated(*(table.read() for table in warehouse.curated_tables))
    rebuild_star(warehouse, curated, Load(load_numbers[-1], replaces=True))


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    prefix: str = "",
    exclude_pattern: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Load | None:
    """Incrementally load new landing files into the fact tables, leaving existing data unchanged.

    Intended to run every few minutes, one run at a time, on an empty
    warehouse or after ``full_load``. Progress is tracked in the tables
    themselves, so the next run completes an interrupted one. Returns the
    load written to the fact tables, or ``None`` after a no-op run, which writes
    nothing to the warehouse. See ``full_load`` for the options.
    """
    for folder in warehouse.leftovers():
        log.warning(
            "a killed run left %s behind; it is not read and can be removed", folder
        )
    load_new_files(warehouse, landing_dir, prefix, exclude_pattern)
    return carry_forward(warehouse, null_tokens)


def carry_forward(
    warehouse: Warehouse, null_tokens: Sequence[str] = NULL_TOKENS
) -> Load | None:
    """Propagate pending raw loads through the curated tables into the star schema.

    Also compacts fully processed loads periodically to limit the number of folders.
    """
    update_curated(warehouse, null_tokens)
    load = load_star_incrementally(warehouse)
    if load:
        compact_warehouse(warehouse, at_least=_LOADS_PER_COMPACTION)
    return load
