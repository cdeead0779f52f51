"""Load, refresh, validate and report on a cricket warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.json_values import NULL_TOKENS
from stumpline.models import forecasts, identity, networks, ratings, styles
from stumpline.plans import end_to_end, exports, legacy, maintenance, star
from stumpline.plans.revisions import CurrentMatches
from stumpline.quality import (
    json_profile,
    keys,
    migration,
    scoring_audits,
    spellings,
    star_risks,
)
from stumpline.quality import landing as landing_checks
from stumpline.quality.star_integrity import find_integrity_violations
from stumpline.reports import (
    batting,
    bowling,
    dashboard,
    estimates,
    innings,
    squads,
    teams,
)
from stumpline.session import build_session
from stumpline.streaming import live_tables
from stumpline.streaming.layers import start_file_ingest
from stumpline.streaming.runs import EVERY_THREE_MINUTES, await_all
from stumpline.warehouse import Curated, Warehouse, read_curated


def full_load(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    prefix: str = "",
    unfinished: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Create or replace a warehouse from all landed files, or those under a prefix."""
    loaded_warehouse = end_to_end.full_load(
        spark, landing, warehouse, prefix, unfinished, null_tokens
    )
    return star.control_totals(loaded_warehouse.all_tables)


def refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    prefix: str = "",
    unfinished: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> None:
    """Run one incremental load of newly landed files into the fact tables."""
    end_to_end.refresh(
        Warehouse(spark, warehouse), landing, prefix, unfinished, null_tokens
    )


def watch(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    every: str = EVERY_THREE_MINUTES,
    prefix: str = "",
    unfinished: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> None:
    """Stream landed files into the fact tables. With an empty interval, stop once caught up."""
    target = Warehouse(spark, warehouse)
    load_downstream = partial(end_to_end.carry_forward, null_tokens=null_tokens)
    await_all(
        [start_file_ingest(target, landing, every, load_downstream, prefix, unfinished)]
    )


def live(spark: SparkSession, warehouse: str, every: str = EVERY_THREE_MINUTES) -> None:
    """Stream curated data into the scoreboard, team results and document readiness tables."""
    target = Warehouse(spark, warehouse)
    streams = Curated(*(table.read_stream() for table in target.curated_tables))
    await_all(
        [
            live_tables.start_scoreboard(target, streams.deliveries, every),
            live_tables.start_team_results(target, streams.headers, every),
            live_tables.start_document_readiness(target, streams, every),
        ]
    )


def rebuild(
    spark: SparkSession, warehouse: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> None:
    """Rebuild the curated tables and the star schema from the raw table."""
    end_to_end.rebuild(Warehouse(spark, warehouse), null_tokens)


def compact(spark: SparkSession, warehouse: str, keep_loads: int = 3) -> None:
    """Compact the small files of all completed loads except the most recent ones."""
    maintenance.compact_warehouse(Warehouse(spark, warehouse), keep_loads)


def withdraw(spark: SparkSession, warehouse: str, files: Sequence[str] = ()) -> None:
    """Remove rows loaded from bad files from the curated and fact tables."""
    maintenance.withdraw_files(Warehouse(spark, warehouse), files)


def merge_corrections(spark: SparkSession, warehouse: str) -> None:
    """Upsert the latest document for each match into the current-match tables."""
    curated = read_curated(spark, warehouse)
    CurrentMatches.of(Warehouse(spark, warehouse)).merge(
        curated.headers, curated.deliveries
    )


def export(spark: SparkSession, warehouse: str) -> None:
    """Overwrite the two denormalized dashboard tables."""
    exports.export_matches(Warehouse(spark, warehouse))
    exports.export_deliveries(Warehouse(spark, warehouse))


def status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report row counts for all tables and total runs for both fact tables."""
    return star.control_totals(Warehouse(spark, warehouse).all_tables)


def check(spark: SparkSession, warehouse: str) -> DataFrame:
    """List violations of the star schema's integrity constraints."""
    return find_integrity_violations(Warehouse(spark, warehouse))


def waiting(spark: SparkSession, warehouse: str) -> DataFrame:
    """List matches that could not be loaded into the fact tables, with the reason."""
    return star.get_pending_matches(Warehouse(spark, warehouse))


def team_measures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the dashboard metrics from the stored star schema."""
    return dashboard.team_measures(Warehouse(spark, warehouse))


def manifest(
    spark: SparkSession, landing: str, warehouse: str, unfinished: str = ""
) -> DataFrame:
    """Reconcile the landing directory with the raw table."""
    raw_df = Warehouse(spark, warehouse).match_raw.read()
    return landing_checks.build_manifest(landing, raw_df, unfinished)


COMMANDS = (
    full_load,
    refresh,
    watch,
    live,
    rebuild,
    compact,
    withdraw,
    merge_corrections,
    export,
    status,
    check,
    waiting,
    team_measures,
    manifest,
    landing_checks.inspect_records,
)

REPORTS = (
    batting.batting_scorecard,
    batting.batting_career,
    batting.batter_rolling_form,
    batting.fastest_hundreds,
    bowling.bowling_figures,
    bowling.season_wicket_leaders,
    bowling.batter_bowler_matchups,
    bowling.fielding_credits,
    bowling.dismissal_kind_shares,
    innings.over_progression,
    innings.partnerships,
    innings.venue_scoring_profile,
    innings.scoring_cube,
    innings.extras_conceded_pivot,
    teams.team_results_rollup,
    teams.head_to_head,
    teams.toss_impact,
    teams.team_win_streaks,
    teams.event_standings,
    squads.player_appearances,
    squads.lineup_changes,
    dashboard.calendar_activity,
    estimates.approx_distinct_matchups,
    estimates.approx_par_scores,
    estimates.approx_frequent_players,
    networks.competition_pools,
    networks.dismissal_network_rank,
    ratings.team_ratings_by_year,
    ratings.opponent_adjusted_scoring,
    forecasts.chase_win_probability,
    forecasts.first_innings_forecast,
    forecasts.boundary_chance_model,
    styles.batter_style_clusters,
    identity.player_identity_resolution,
    landing_checks.raw_table_preview,
    json_profile.json_path_profile,
    keys.check_not_null,
    keys.check_primary_key,
    keys.check_foreign_keys,
    keys.curated_reject_report,
    keys.match_trace_lookup,
    scoring_audits.ball_arithmetic_audit,
    scoring_audits.over_gap_audit,
    scoring_audits.unlisted_player_audit,
    scoring_audits.result_margin_audit,
    scoring_audits.resent_match_diff,
    spellings.venue_spelling_groups,
    star_risks.match_measure_width_check,
    star_risks.star_lookup_loss_report,
    star_risks.namesake_fanout_report,
    migration.pending_dimension_members,
    migration.legacy_migration_diff,
    legacy.match_fact_as_written,
    legacy.delivery_fact_as_written,
)


def _add_subcommand(subparsers, job: Callable) -> None:
    """Register a function as a subcommand. Required parameters are positional, the rest options."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    signature = inspect.signature(job)
    for name, parameter in list(signature.parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=int if isinstance(parameter.default, int) else str,
                nargs="*" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
                help="default: %(default)r",
            )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    parser.set_defaults(job=job, output=None)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stumpline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        _add_subcommand(subparsers, job)
    report_parser = subparsers.add_parser(
        "report", help="Run a statistic, model or audit."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="NAME")
    for job in REPORTS:
        _add_subcommand(report_subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result, or write it to ``--output`` if set."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stumpline").setLevel(logging.INFO)

    result = job(spark or build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(50, truncate=60)
