"""Build and update the star schema: dimensions first, then the match fact, then the delivery fact.

Each step is idempotent and inserts only the rows missing from its table, so an
interrupted run can safely be restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size

from stumpline.functions.scoring import null_to_zero
from stumpline.operators.constraints import key_violations
from stumpline.operators.documents import (
    DOCUMENT_KEY,
    VERSION_ORDER,
    first_headers,
    has_duplicates,
    prefilter_by_headers,
    with_match_id,
)
from stumpline.operators.stages import (
    checkpoint,
    in_background,
    run_concurrently,
    union_all,
)
from stumpline.plans.dimensions import (
    store_header_dimensions,
    store_players,
    update_team_dim,
)
from stumpline.plans.facts import (
    build_delivery_fact_rows,
    build_match_fact_rows,
    validate_matches,
)
from stumpline.schemas import FACT_HEADER
from stumpline.sources.tables import FULL_LOAD, Load, Table
from stumpline.warehouse import Curated, TableInUseError, Warehouse, read_curated

log = logging.getLogger(__name__)

# Columns summed to get each fact table's total runs.
_FACT_RUN_COLUMNS = {
    "match_fact": ("total_score_by_team_a", "total_score_by_team_b"),
    "delivery_fact": ("runs", "extra_runs"),
}
_BALL_PROBE_LIMIT = 10_000


class StarIntegrityError(RuntimeError):
    """Raised when a newly built star schema violates a primary or foreign key constraint."""


def choose_matches(warehouse: Warehouse, headers: DataFrame, load: Load) -> DataFrame:
    """Validate each match's first document, record the skipped matches, and return the valid ones.

    If the headers have a ``load`` column, documents are ordered by load first, then by file.
    """
    source_load = col("load") if "load" in headers.columns else lit(load.number)
    headers = headers.withColumn("source_load", source_load)
    earliest_headers = first_headers(
        headers, *FACT_HEADER, order=("source_load", *VERSION_ORDER)
    )
    validated = checkpoint(
        validate_matches(earliest_headers, warehouse.team_dim.read())
    )
    is_valid = size("reasons") == 0

    skipped = validated.where(~is_valid)
    skipped_table = warehouse.skipped_matches
    if not load.replaces and skipped_table.last_load():
        skipped = _find_missing_matches(skipped, skipped_table.read())
    if load.replaces or not skipped.isEmpty():
        skipped_table.write(skipped, load)
    return validated.where(is_valid).drop("reasons")


def get_pending_matches(warehouse: Warehouse) -> DataFrame:
    """Return skipped matches that are still not loaded, with the reasons from their first attempt."""
    loaded_ids = warehouse.match_fact.read().select("match_id")
    return warehouse.skipped_matches.rows().join(loaded_ids, "match_id", "left_anti")


def _find_missing_matches(matches: DataFrame, existing: DataFrame) -> DataFrame:
    return checkpoint(
        matches.join(existing.select("match_id").distinct(), "match_id", "left_anti")
    )


def _get_pending_fact_inputs(
    fact_table: Table,
    matches: DataFrame,
    deliveries: DataFrame,
    load: Load,
    settled: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the matches missing from a fact table and a superset of their delivery rows.

    Loads up to the ``settled`` watermark are known to contain none of the matches and are not read.
    """
    recent_loads = [] if load.replaces else fact_table.loads(after=settled)
    if not recent_loads:
        return matches, deliveries
    matches = _find_missing_matches(matches, fact_table.read(recent_loads))
    return matches, prefilter_by_headers(deliveries, matches)


def store_match_fact(
    warehouse: Warehouse,
    matches: DataFrame,
    deliveries: DataFrame,
    load: Load,
    settled: int = 0,
) -> None:
    """Insert the matches that are missing from the match fact."""
    fact_table = warehouse.match_fact
    matches, deliveries = _get_pending_fact_inputs(
        fact_table, matches, deliveries, load, settled
    )
    if load.replaces or not matches.isEmpty():
        fact_rows = match_rows(warehouse, matches, deliveries)
        fact_table.write(fact_rows.sortWithinPartitions("match_id"), load)


def match_rows(
    warehouse: Warehouse, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Build match fact rows for validated matches, using keys from the stored dimensions."""
    dimensions = warehouse.date_dim, warehouse.match_type_dim, warehouse.venue_dim
    return build_match_fact_rows(
        matches, deliveries, *(table.read() for table in dimensions)
    )


def delivery_rows(
    warehouse: Warehouse, matches: DataFrame, deliveries: DataFrame, copies: bool = True
) -> DataFrame:
    """Build delivery fact rows for validated matches, using keys from the stored dimensions."""
    teams = warehouse.team_dim.read()
    players = warehouse.player_dim.read()
    return build_delivery_fact_rows(matches, deliveries, teams, players, copies)


def read_match_deliveries(
    warehouse: Warehouse, matches: DataFrame, loads: Sequence[int] | None = None
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields a superset of the curated deliveries of a few matches.

    Building the facts scans the deliveries several times, so the filtered rows are materialized
    once. This is skipped if the scan cannot be filtered, as it would only copy the table.
    """
    all_deliveries = warehouse.deliveries.read(loads)
    filtered = prefilter_by_headers(all_deliveries, matches)
    if filtered.sameSemantics(with_match_id(all_deliveries)):
        return nullcontext(filtered)
    return warehouse.deliveries.excerpt(filtered)


def store_facts(
    warehouse: Warehouse,
    matches: DataFrame,
    deliveries: DataFrame,
    load: Load,
    settled: int = 0,
    copies: bool = True,
) -> None:
    """Insert missing rows into both fact tables concurrently, committing the match fact first.

    ``copies`` indicates whether ``deliveries`` may contain duplicate rows.
    """
    store_matches = partial(
        store_match_fact, warehouse, matches, deliveries, load, settled
    )
    with in_background(warehouse.spark, store_matches) as match_fact_job:
        fact_table = warehouse.delivery_fact
        matches, deliveries = _get_pending_fact_inputs(
            fact_table, matches, deliveries, load, settled
        )
        if load.replaces or _has_deliveries(matches, deliveries):
            fact_rows = delivery_rows(warehouse, matches, deliveries, copies)
            fact_table.write(fact_rows, load, not_before=match_fact_job)


def _has_deliveries(matches: DataFrame, deliveries: DataFrame) -> bool:
    """Check whether any match has deliveries, so that matches without any do not trigger a write."""
    document_keys = with_match_id(deliveries).select(*DOCUMENT_KEY)
    # Probe the first few documents first, which nearly always avoids a full scan of the deliveries.
    return any(
        not matches.join(keys.distinct(), list(DOCUMENT_KEY), "left_semi").isEmpty()
        for keys in (document_keys.limit(_BALL_PROBE_LIMIT), document_keys)
    )


def _update_dims_and_validate(
    warehouse: Warehouse,
    headers: DataFrame,
    roster: DataFrame,
    candidates: DataFrame,
    load: Load,
    players: bool = True,
) -> DataFrame:
    """Insert new dimension members and return the ``candidates`` that pass validation."""
    spark = warehouse.spark
    with in_background(
        spark, partial(store_header_dimensions, warehouse, headers, load)
    ):
        update_team_dim(warehouse, roster, load)
        jobs = [partial(choose_matches, warehouse, candidates, load)]
        if players:
            jobs.append(partial(store_players, warehouse, roster, load))
        return run_concurrently(spark, *jobs)[0]


def update_star(
    warehouse: Warehouse, curated: Curated, load: Load, balls: bool = True
) -> None:
    """Update the star schema from the full curated tables.

    If ``balls`` is false, the player dimension and the delivery fact are skipped.
    """
    matches = _update_dims_and_validate(
        warehouse, curated.headers, curated.roster, curated.headers, load, balls
    )
    store_fn = store_facts if balls else store_match_fact
    store_fn(warehouse, matches, curated.deliveries, load)


def rebuild_star(
    warehouse: Warehouse, curated: Curated, load: Load = FULL_LOAD
) -> None:
    """Create or replace the whole star schema, provided that its primary and foreign keys are valid.

    Surrogate keys are regenerated, so old facts must never be joined to new dimensions. The
    schema is therefore built and validated in a staging directory, then swapped in as a whole.
    """
    with warehouse.root.staging("star") as staging_dir:
        staged = Warehouse(warehouse.spark, staging_dir.path)
        update_star(staged, curated, load)
        violation = key_violations(
            [(table.spec, table.read()) for table in staged.star_tables]
        ).first()
        if violation:
            raise StarIntegrityError(
                f"the new star was not published because of {violation}"
            )
        warehouse.replace_star(staged)


def get_or_build_star(
    spark: SparkSession, data_dir: str, root: str | None, balls: bool = True
) -> Warehouse:
    """Return the star schema stored in ``root``, or build a temporary one from ``data_dir``.

    Reports, exports and checks all use this function, so they never modify a stored star schema.
    """
    existing = Warehouse(spark, root)
    if existing.match_fact.last_load() and (
        existing.delivery_fact.last_load() or not balls
    ):
        return existing
    temp_warehouse = Warehouse(spark)
    update_star(temp_warehouse, read_curated(spark, data_dir), FULL_LOAD, balls)
    return temp_warehouse


def load_star_incrementally(warehouse: Warehouse) -> Load | None:
    """Apply new curated loads to the star schema; return the load written, or ``None`` if up to date.

    Only loads present in all three curated tables are processed; otherwise a match could be
    stored permanently without its deliveries. The delivery fact is written last, so its
    last load is the watermark up to which everything is complete. Curated loads at or below
    the watermark are reread only if they contain a skipped match that is now valid.
    """
    watermark = warehouse.delivery_fact.last_load()
    load = Load(min(table.last_load() for table in warehouse.curated_tables))
    pending_loads = warehouse.delivery_fact.pending_from(warehouse.match_details)
    new_loads = [number for number in pending_loads if number <= load.number]
    if not new_loads:
        return None
    headers = warehouse.match_details.read(new_loads)
    roster = warehouse.match_players.read(new_loads)

    skipped = warehouse.skipped_matches.rows().withColumnRenamed("source_load", "load")
    loaded_ids = (
        warehouse.match_fact.read().where(col("load") <= watermark).select("match_id")
    )
    candidates = union_all([with_match_id(headers), skipped]).join(
        loaded_ids, "match_id", "left_anti"
    )
    if (
        warehouse.match_fact.last_load()
        == warehouse.player_dim.last_load()
        == load.number
    ):
        # An interrupted run already wrote the match fact, so the dimensions are up to date.
        matches = choose_matches(warehouse, candidates, load)
    else:
        matches = _update_dims_and_validate(
            warehouse, headers, roster, candidates, load
        )

    source_loads = sorted(matches.agg(collect_set("source_load")).first()[0])
    # A raw row yields one header and distinct deliveries, so checking headers for duplicates is enough.
    has_duplicate_rows = has_duplicates(warehouse.match_details.read(source_loads))
    with _deliveries_to_load(warehouse, matches, source_loads, watermark) as deliveries:
        store_facts(warehouse, matches, deliveries, load, watermark, has_duplicate_rows)
    warehouse.delivery_fact.mark(load)
    log.info("the star is settled up to load %d", load.number)
    return load


@contextmanager
def _deliveries_to_load(
    warehouse: Warehouse, matches: DataFrame, sources: Sequence[int], settled: int
) -> Iterator[DataFrame]:
    """Yield the deliveries from new ``sources`` loads, plus those of retried matches from older ones."""
    new_deliveries = with_match_id(
        warehouse.deliveries.read([n for n in sources if n > settled])
    )
    earlier_loads = [n for n in sources if n <= settled]
    if not earlier_loads:
        yield new_deliveries
        return
    retried_matches = matches.where(col("source_load") <= settled)
    with read_match_deliveries(
        warehouse, retried_matches, earlier_loads
    ) as retried_deliveries:
        yield union_all([new_deliveries, retried_deliveries])


def control_totals(
    tables: Iterable[Table],
    run_columns: Mapping[str, Sequence[str]] = _FACT_RUN_COLUMNS,
) -> DataFrame:
    """Return each table's row count and the sum of its ``run_columns``, if it has any."""

    def compute_totals(table: Table) -> DataFrame:
        sums = [
            null_to_zero(F.sum(name)) for name in run_columns.get(table.spec.name, ())
        ]
        return table.read().agg(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            (sum(sums) if sums else lit(None)).cast("bigint").alias("runs_total"),
        )

    return union_all(map(compute_totals, tables))


def star_schema_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the star schema from the curated tables and return its control totals."""
    warehouse = Warehouse(spark, root)
    if warehouse.match_raw.last_load():
        raise TableInUseError(
            f"{root} is fed from its own raw table; rebuild it as a whole"
        )
    rebuild_star(warehouse, read_curated(spark, data_dir))
    return control_totals(warehouse.star_tables)


def match_fact_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the match fact and its four dimensions, and return the fact."""
    warehouse = Warehouse(spark, root)
    header_dims = warehouse.date_dim, warehouse.match_type_dim, warehouse.venue_dim
    warehouse.check_replaceable(warehouse.match_fact, warehouse.team_dim, *header_dims)
    update_star(warehouse, read_curated(spark, data_dir), FULL_LOAD, balls=False)
    return warehouse.match_fact.rows()


def delivery_fact_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the delivery fact and its two dimensions, and return the fact."""
    warehouse = Warehouse(spark, root)
    curated = read_curated(spark, data_dir)
    warehouse.check_replaceable(
        warehouse.delivery_fact, warehouse.team_dim, warehouse.player_dim
    )
    update_team_dim(warehouse, curated.roster, FULL_LOAD)
    with in_background(
        spark, partial(store_players, warehouse, curated.roster, FULL_LOAD)
    ):
        matches = choose_matches(warehouse, curated.headers, FULL_LOAD)
    fact_rows = delivery_rows(warehouse, matches, curated.deliveries)
    warehouse.delivery_fact.write(fact_rows, FULL_LOAD)
    return warehouse.delivery_fact.rows()
