"""The curated layer: raw documents flattened into headers, rosters and deliveries.

The three transforms are stateless and need no shuffle, so full builds, incremental
refreshes and streams share them. Every raw column other than the three JSON fields
is passed through to each output row to preserve lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    dayofmonth,
    explode,
    expr,
    get,
    initcap,
    lit,
    map_entries,
    month,
    posexplode,
    posexplode_outer,
    sort_array,
    to_json,
    try_add,
    when,
    year,
)

from stumpline.functions.json_values import NULL_TOKENS, as_date, as_text
from stumpline.functions.scoring import NO_RESULT, RESULT_DECLARED, TIE, null_to_zero
from stumpline.operators.constraints import key_violations, with_reject_reason
from stumpline.operators.documents import RECORD_KEY
from stumpline.operators.json_documents import parse_column
from stumpline.operators.lookups import broadcast_if_small
from stumpline.operators.stages import run_concurrently, spread, union_all
from stumpline.plans.raw import RECORD_FIELDS
from stumpline.schemas import MATCH_RAW, WITHDRAWN_FILES
from stumpline.sources.folders import Folder
from stumpline.sources.tables import FULL_LOAD, Load, Table, read_table
from stumpline.warehouse import TableInUseError, Warehouse

# Placeholder for a missing stage, winner or margin in the curated tables.
NOT_AVAILABLE = "NA"

_HEADER_SCHEMA = """struct<
    match_type_number: bigint, match_type: string, season: string, team_type: string,
    overs: int, city: string, venue: string, gender: string,
    dates: array<string>, teams: array<string>,
    event: struct<name: string, match_number: string, stage: string>,
    toss: struct<winner: string, decision: string>,
    outcome: struct<winner: string, result: string, by: struct<runs: bigint, wickets: bigint>>>"""

_TEAM_SHEETS_SCHEMA = (
    "struct<match_type_number: bigint, players: map<string, array<string>>>"
)

_BALL_SCHEMA = """struct<
    batter: string, bowler: string, non_striker: string,
    runs: struct<batter: bigint, extras: bigint, total: bigint>,
    extras: map<string, bigint>,
    wickets: array<struct<player_out: string, kind: string, fielders: variant>>>"""

_INNINGS = f"""array<struct<
    team: string, overs: array<struct<over: int, deliveries: array<{_BALL_SCHEMA}>>>>>"""


def _passthrough_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in RECORD_FIELDS]


def _null_aware_reader(null_tokens: Sequence[str]) -> Callable[[str], Column]:
    """Return a function that reads a SQL expression as a string, mapping ``null_tokens`` to null."""
    return lambda expression: as_text(expr(expression), null_tokens)


def flatten_headers(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one typed header row per raw row."""
    read_text = _null_aware_reader(null_tokens)
    not_available = lit(NOT_AVAILABLE)
    event_date = as_date(get("info.dates", 0))
    winner = read_text("info.outcome.winner")
    result = read_text("info.outcome.result")
    margins = [
        concat(col(f"info.outcome.by.{unit}").cast("string"), lit(f" {unit}"))
        for unit in ("runs", "wickets")
    ]
    columns = {
        "match_type_number": col("info.match_type_number"),
        "event_name": read_text("info.event.name"),
        "match_stage": coalesce(
            read_text("info.event.match_number"),
            read_text("info.event.stage"),
            not_available,
        ),
        "event_date": event_date,
        "event_year": year(event_date),
        "event_month": month(event_date),
        "event_day": dayofmonth(event_date),
        **{
            name: read_text(f"info.{name}")
            for name in ("match_type", "season", "team_type")
        },
        "overs": col("info.overs"),
        **{name: read_text(f"info.{name}") for name in ("city", "venue", "gender")},
        "first_team": read_text("get(info.teams, 0)"),
        "second_team": read_text("get(info.teams, 1)"),
        "match_result": when(winner.isNotNull(), RESULT_DECLARED)
        .when(result == "tie", TIE)
        .when(result == "no result", NO_RESULT)
        .otherwise(result),
        "winner": coalesce(winner, not_available),
        "margin": coalesce(*margins, not_available),
        "toss_winner": read_text("info.toss.winner"),
        "toss_decision": initcap(read_text("info.toss.decision")),
    }
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return parse_column(raw, "info", _HEADER_SCHEMA).select(
        *aliased_cols, *_passthrough_columns(raw)
    )


def flatten_roster(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per player on each team sheet, including rows missing required values."""
    return (
        parse_column(raw, "info", _TEAM_SHEETS_SCHEMA)
        .select("*", explode("info.players").alias("country", "names"))
        .select("*", explode("names").alias("name"))
        .select(
            "info.match_type_number",
            "country",
            as_text(col("name"), null_tokens).alias("player_name"),
            *_passthrough_columns(raw),
        )
    )


def flatten_deliveries(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per ball, extra type and wicket, including rows missing required values.

    The five position columns locate each row in its source document. Without them, two
    identical deliveries would be indistinguishable from one that was loaded twice.
    """
    documents_df = parse_column(
        spread(raw), "info", "struct<match_type_number: bigint>"
    )
    extras = sort_array(map_entries("ball.extras"))
    exploded_df = (
        parse_column(documents_df, "innings", _INNINGS)
        # A plain posexplode would make Spark add a size filter that parses the innings again.
        .select("*", posexplode_outer("innings").alias("innings_pos", "side"))
        .select("*", posexplode("side.overs").alias("over_pos", "over"))
        .select("*", posexplode("over.deliveries").alias("ball_pos", "ball"))
        .select("*", posexplode_outer(extras).alias("extra_pos", "extra"))
        .select("*", posexplode_outer("ball.wickets").alias("wicket_pos", "wicket"))
    )
    read_text = _null_aware_reader(null_tokens)
    fielders = col("wicket.fielders")
    has_fielders = read_text("try_cast(wicket.fielders AS string)").isNotNull()
    return exploded_df.select(
        "info.match_type_number",
        "innings_pos",
        "over_pos",
        "ball_pos",
        null_to_zero("extra_pos").alias("extra_pos"),
        null_to_zero("wicket_pos").alias("wicket_pos"),
        read_text("side.team").alias("country"),
        try_add("over.over", lit(1)).alias("over_no"),
        *(
            read_text(f"ball.{role}").alias(role)
            for role in ("bowler", "batter", "non_striker")
        ),
        col("ball.runs.batter").alias("runs"),
        "ball.runs.extras",
        "ball.runs.total",
        col("extra.key").alias("extra_type"),
        col("extra.value").alias("extra_runs"),
        read_text("wicket.player_out").alias("player_out"),
        read_text("wicket.kind").alias("player_out_kind"),
        when(has_fielders, to_json(fielders)).alias("player_out_fielders"),
        *_passthrough_columns(raw),
    )


FLATTENERS = {
    "match_details": flatten_headers,
    "match_players": flatten_roster,
    "deliveries": flatten_deliveries,
}


def store_curated(
    table: Table,
    raw: DataFrame,
    loads: Sequence[Load],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> None:
    """Flatten raw loads into one curated table, excluding withdrawn files.

    Incomplete rows go to its rejects table. Each curated load keeps the number of
    its source raw load.
    """
    withdrawn_files = Table(table.root, WITHDRAWN_FILES)
    if withdrawn_files.last_load():
        raw = raw.join(
            broadcast_if_small(withdrawn_files.rows()), "stg_file_name", "left_anti"
        )
    table.write_checked(
        with_reject_reason(FLATTENERS[table.spec.name](raw, null_tokens), table.spec),
        loads,
    )


def rebuild_curated(
    warehouse: Warehouse,
    raw: DataFrame,
    load_numbers: Sequence[int],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> None:
    """Create or replace all three tables from the given raw loads, and record key violations."""
    tables = warehouse.curated_tables
    loads = [
        Load(number, replaces=number == load_numbers[0]) for number in load_numbers
    ]
    jobs = (partial(store_curated, table, raw, loads, null_tokens) for table in tables)
    run_concurrently(warehouse.spark, *jobs)
    violations_df = key_violations([(table.spec, table.read()) for table in tables])
    warehouse.curated_violations.write(violations_df, FULL_LOAD)


def update_curated(
    warehouse: Warehouse, null_tokens: Sequence[str] = NULL_TOKENS
) -> None:
    """Append any pending raw loads to each curated table."""

    def append_pending_loads(table: Table) -> None:
        pending_loads = table.pending_from(warehouse.match_raw)
        if pending_loads:
            raw = warehouse.match_raw.read(pending_loads)
            store_curated(table, raw, [*map(Load, pending_loads)], null_tokens)

    run_concurrently(
        warehouse.spark,
        *(partial(append_pending_loads, table) for table in warehouse.curated_tables),
    )


def curated_summary(warehouse: Warehouse) -> DataFrame:
    """Return row, document, match, reject and key violation counts for each curated table."""

    def compute_table_metrics(table: Table) -> DataFrame:
        per_document_df = table.read().groupBy("match_type_number", *RECORD_KEY).count()
        valid_counts_df = per_document_df.agg(
            F.sum("count").alias("row_count"),
            count_distinct(*RECORD_KEY).alias("documents"),
            count_distinct("match_type_number").alias("matches"),
        )
        reject_count_df = table.rejects.read().agg(count("*").alias("set_aside"))
        return union_all([valid_counts_df, reject_count_df]).withColumn(
            "table_name", lit(table.spec.name)
        )

    violations_df = warehouse.curated_violations.read().select(
        "table_name", col("row_count").alias("key_violations")
    )
    metric_cols = ("row_count", "documents", "matches", "set_aside", "key_violations")
    return (
        union_all(
            [*map(compute_table_metrics, warehouse.curated_tables), violations_df]
        )
        .groupBy("table_name")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in metric_cols))
    )


def _read_raw_source(root: Folder, data_dir: str) -> DataFrame:
    """Read the raw rows in ``data_dir`` as a full load.

    Raises if the warehouse has its own raw loads, since curated load numbers must match them.
    """
    if Table(root, MATCH_RAW).last_load():
        raise TableInUseError(
            f"{root.path} is fed from its own raw table; rebuild it as a whole"
        )
    return read_table(root.spark, data_dir, MATCH_RAW).withColumn(
        "load", lit(FULL_LOAD.number)
    )


def _build_curated_table(table: Table, data_dir: str) -> DataFrame:
    store_curated(table, _read_raw_source(table.root, data_dir), [FULL_LOAD])
    return table.rows()


def build_match_details(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the header table from ``match_raw`` and return it."""
    return _build_curated_table(Warehouse(spark, root).match_details, data_dir)


def build_match_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the roster table from ``match_raw`` and return it."""
    return _build_curated_table(Warehouse(spark, root).match_players, data_dir)


def delivery_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the delivery table from ``match_raw`` and return it."""
    return _build_curated_table(Warehouse(spark, root).deliveries, data_dir)


def curated_layer_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the whole curated layer from ``match_raw`` and summarise it."""
    warehouse = Warehouse(spark, root)
    rebuild_curated(
        warehouse, _read_raw_source(warehouse.root, data_dir), [FULL_LOAD.number]
    )
    return curated_summary(warehouse)
