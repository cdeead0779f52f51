"""Tests for load compaction, file withdrawal, and write protection of a stored star schema."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from stumpline.plans import curated, dimensions, end_to_end, exports, star
from stumpline.plans.maintenance import compact_warehouse, withdraw_files
from stumpline.quality.star_integrity import (
    find_integrity_violations,
    star_integrity_report,
)
from stumpline.reports.dashboard import dashboard_report_measures
from stumpline.schemas import TableSpec
from stumpline.sources import tables
from stumpline.sources.tables import Load, Table
from stumpline.streaming.layers import start_curated_consumers
from stumpline.streaming.runs import await_all
from stumpline.warehouse import TableInUseError, Warehouse
from tests.builders import (
    ball,
    ball_row,
    snapshot_mtimes,
    header_row,
    innings,
    write_landing_file,
    record,
    document_fields,
    roster_rows,
    values,
    write_tables,
)

# This team sorts first but is loaded last, so a rebuild would change every team's surrogate key.
NEW_TEAM_INFO = {"teams": ["Avalon", "Aa"], "players": {"Avalon": ["A1"], "Aa": ["C1"]}}
INNINGS_WITH_SIX = [innings("Avalon", [ball("A1", "A2", "B1", 6)])]


@pytest.fixture(scope="module")
def twice_refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refreshed")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    landing = base_dir / "landing"
    write_landing_file(
        landing,
        "faulty.json",
        [record(1), record(2), record(3, venue=None), "withdrawn"],
    )
    write_landing_file(landing, "4.json", record(4))
    end_to_end.refresh(warehouse, str(landing))
    write_landing_file(
        landing,
        "again.json",
        [record(1, INNINGS_WITH_SIX), record(3, INNINGS_WITH_SIX)],
        datetime(2001, 1, 1),
    )
    write_landing_file(landing, "5.json", [record(5, **NEW_TEAM_INFO), None])
    end_to_end.refresh(warehouse, str(landing))
    return base_dir


@pytest.fixture
def stored(spark, twice_refreshed, tmp_path) -> Warehouse:
    shutil.copytree(twice_refreshed, tmp_path, dirs_exist_ok=True)
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def numbers(spark, warehouse) -> Table:
    table = warehouse.table(TableSpec("test", "numbers", {"id": "bigint"}))
    for load_number in range(1, 6):
        table.write(
            spark.range(load_number, load_number + 1, numPartitions=1),
            Load(load_number),
        )
    return table


def test_compaction_preserves_rows_and_load_numbers_after_interruption(
    numbers, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_retire_superseded", lambda table: None)
        numbers.compact(3)
    assert values(numbers.read()) == [(number, number) for number in range(1, 6)]

    numbers.compact(4)
    assert sorted(numbers.folder.names()) == ["load=1to4r1", "load=5"]
    assert (numbers.loads(), values(numbers.read([2, 5]), "id")) == (
        [1, 2, 3, 4, 5],
        [2, 5],
    )
    assert len(numbers.read([1]).inputFiles()) == 1
    mtimes_before = snapshot_mtimes(numbers.root.path)
    numbers.compact(4)
    assert snapshot_mtimes(numbers.root.path) == mtimes_before


def test_compaction_does_not_rewrite_large_partition_for_small_loads(
    spark, numbers, monkeypatch
):
    monkeypatch.setattr(tables, "_BYTES_PER_FILE", 10_000)
    numbers.write(spark.range(50_000), Load(6))
    numbers.compact(6)
    for load_number in (7, 8):
        numbers.write(spark.range(1), Load(load_number))
    numbers.compact(8)
    assert [part.label for part in numbers.parts()] == ["1to6r1", "7to8r1"]


def test_refresh_compacts_partitions_without_duplicating_streamed_rows(
    stored, tmp_path
):
    for load_number in range(3, 30):
        for table in (stored.match_raw, *stored.curated_tables, stored.delivery_fact):
            table.mark(Load(load_number))
    write_landing_file(tmp_path / "landing", "6.json", record(6))
    assert end_to_end.refresh(stored, str(tmp_path / "landing")) == Load(30)
    await_all(start_curated_consumers(stored, every=None))

    assert max(len(table.folder.names()) for table in stored.all_tables) == 4
    expected_loads = [(1, 1), (2, 1), (4, 1), (5, 2), (6, 30)]
    assert values(stored.delivery_fact.read(), "match_id", "load") == expected_loads
    assert stored.match_details.read().count() == 8
    rejects_df = stored.match_raw.rejects.read()
    assert values(rejects_df, "load", "reason") == [
        (1, "not_object"),
        (2, "not_object"),
    ]
    assert end_to_end.refresh(stored, str(tmp_path / "landing")) is None


@pytest.mark.parametrize("merged", [False, True])
def test_withdrawing_file_falls_back_to_next_document(stored, tmp_path, merged):
    if merged:
        compact_warehouse(stored, keep_loads=0)
    player_dim_mtimes = snapshot_mtimes(stored.player_dim.folder.path)
    withdraw_files(stored, ["faulty.json", "never loaded.json"])

    expected_scores = [(1, 6), (3, 6), (4, 4), (5, 4)]
    assert (
        values(stored.match_fact.read(), "match_id", "total_score_by_team_a")
        == expected_scores
    )
    assert values(stored.delivery_fact.read(), "match_id", "runs") == expected_scores
    for table in stored.curated_tables:
        assert set(values(table.read(), "stg_file_name")) == {
            "4.json",
            "5.json",
            "again.json",
        }
    assert snapshot_mtimes(stored.player_dim.folder.path) == player_dim_mtimes

    mtimes_before = snapshot_mtimes(stored.root.path)
    withdraw_files(stored, ["faulty.json"])
    assert end_to_end.refresh(stored, str(tmp_path / "landing")) is None
    assert snapshot_mtimes(stored.root.path) == mtimes_before
    if merged:
        end_to_end.rebuild(stored)
        assert (
            values(stored.delivery_fact.read(), "match_id", "runs") == expected_scores
        )


@pytest.mark.parametrize(
    "build",
    [
        dimensions.venue_dim_build,
        dimensions.match_type_dim_build,
        dimensions.date_dim_build,
        dimensions.team_dim_build,
        dimensions.player_dim_build,
        star.match_fact_build,
        star.delivery_fact_build,
        star.star_schema_build,
        curated.delivery_build,
        curated.curated_layer_build,
    ],
)
def test_standalone_build_raises_when_tables_are_in_use(spark, stored, build):
    mtimes_before = snapshot_mtimes(stored.root.path)
    with pytest.raises(TableInUseError):
        build(spark, stored.root.path, root=stored.root.path)
    assert snapshot_mtimes(stored.root.path) == mtimes_before


def test_reports_and_exports_do_not_modify_stored_star_schema(spark, stored):
    mtimes_before = snapshot_mtimes(stored.match_fact.layer.path)
    for report in (
        dashboard_report_measures,
        exports.dashboard_match_export,
        exports.dashboard_delivery_export,
        star_integrity_report,
    ):
        report(spark, stored.root.path, root=stored.root.path)
    assert snapshot_mtimes(stored.match_fact.layer.path) == mtimes_before
    assert find_integrity_violations(stored).isEmpty()


def test_integrity_report_lists_each_violated_rule(spark, tmp_path):
    # Synthetic violations: a four-digit score, and two extras that are not itemised.
    deliveries = [
        ball_row(document_fields(1), 0, 0, runs=1000),
        ball_row(document_fields(1), 0, 1, extras=2),
    ]
    roster = roster_rows(document_fields(1), "Avalon", "A1", "A2") + roster_rows(
        document_fields(1), "Borealis", "B1"
    )
    data_dir = write_tables(
        tmp_path,
        match_details=[header_row(document_fields(1))],
        match_players=roster,
        deliveries=deliveries,
    )
    assert values(star_integrity_report(spark, data_dir)) == [
        ("match_fact", "too_wide_total_score_by_team_a", 1),
        ("match_fact", "unreconciled_total_score", 1),
    ]
