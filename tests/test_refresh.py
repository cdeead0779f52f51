"""Tests for incremental loads: new files, no-op runs, interruptions and match corrections."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from stumpline.plans.curated import store_curated
from stumpline.plans.dimensions import (
    player_dim_refresh,
    team_dim_refresh,
    venue_dim_refresh,
)
from stumpline.plans.end_to_end import full_load, refresh
from stumpline.plans.raw import load_new_files
from stumpline.plans.revisions import CurrentMatches
from stumpline.plans.star import (
    load_star_incrementally,
    update_star,
    control_totals,
    get_pending_matches,
)
from stumpline.schemas import DELIVERIES, MATCH_DETAILS
from stumpline.sources.tables import Load, Table
from stumpline.warehouse import Warehouse, read_curated
from tests.builders import (
    to_dataframe,
    ball,
    ball_row,
    snapshot_mtimes,
    header_row,
    innings,
    write_landing_file,
    record,
    document_fields,
    values,
)

NEW_TEAM_INFO = {
    "teams": ["Avalon", "Arcadia"],
    "players": {"Avalon": ["A1"], "Arcadia": ["C1"]},
}


def test_refresh_appends_new_rows_without_updating_existing_ones(
    spark, landing, tmp_path
):
    write_landing_file(landing, "1.json", record(1))
    write_landing_file(landing, "2.json", record(2, teams=["Avalon", "Arcadia"]))
    write_landing_file(landing, "3.json", record(3, venue=None))
    warehouse = full_load(spark, str(landing), str(tmp_path / "warehouse"))
    assert values(get_pending_matches(warehouse), "match_id", "reasons") == [
        (2, ["unknown_team"]),
        (3, ["no_venue"]),
    ]

    mtimes_before = snapshot_mtimes(warehouse.root.path)
    assert refresh(warehouse, str(landing)) is None
    assert snapshot_mtimes(warehouse.root.path) == mtimes_before

    backdated_ts = datetime(2001, 1, 1)
    write_landing_file(
        landing,
        "again.json",
        [record(number, []) for number in (1, 2, 3)],
        backdated_ts,
    )
    older_match = record(4, dates=["2022-12-30"], match_type="T20", **NEW_TEAM_INFO)
    write_landing_file(landing, "4.json", older_match, backdated_ts)
    assert refresh(warehouse, str(landing)) == Load(2)

    # Match 2 loads from its first document now that its team is known. Match 3 stays pending,
    # because its first document has no venue.
    fact_df = warehouse.match_fact.read()
    assert values(fact_df, "match_id", "load", "total_score_by_team_a") == [
        (1, 1, 4),
        (2, 2, 4),
        (4, 2, 4),
    ]
    assert values(warehouse.delivery_fact.read(), "match_id") == [1, 2, 4]
    assert values(get_pending_matches(warehouse), "match_id") == [3]
    assert values(warehouse.team_dim.rows()) == [
        (1, "Avalon"),
        (2, "Borealis"),
        (3, "Arcadia"),
    ]
    assert values(warehouse.match_type_dim.rows()) == [(1, "ODI"), (2, "T20")]
    assert values(warehouse.date_dim.read(), "date_id", "full_dt") == [
        (1, date(2023, 1, 1)),
        (2, date(2022, 12, 30)),
        (3, date(2022, 12, 31)),
    ]
    file_mtimes = {
        path: mtime for path, mtime in mtimes_before.items() if path.is_file()
    }
    assert file_mtimes.items() <= snapshot_mtimes(warehouse.root.path).items()


def test_refresh_recovers_from_repeated_interruptions(warehouse, landing, monkeypatch):
    original_publish = Table.publish

    def interrupt_refresh_at(table_name: str) -> None:
        def failing_publish(table, staged, load):
            if table.spec.name == table_name:
                raise InterruptedError(table_name)
            original_publish(table, staged, load)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "publish", failing_publish)
            refresh(Warehouse(warehouse.spark, warehouse.root.path), str(landing))

    write_landing_file(landing, "1.json", [record(1), "withdrawn"])
    for name in ("match_raw", "deliveries", "player_dim", "match_fact"):
        interrupt_refresh_at(name)
        assert warehouse.match_fact.loads() == warehouse.delivery_fact.loads() == []
    interrupt_refresh_at("delivery_fact")
    assert (warehouse.match_fact.loads(), warehouse.delivery_fact.loads()) == ([1], [])

    write_landing_file(
        landing,
        "2.json",
        [record(2, **NEW_TEAM_INFO), record(1, [])],
        datetime(2001, 1, 1),
    )
    refresh(warehouse, str(landing))
    assert values(warehouse.match_raw.rejects.read(), "reason") == ["not_object"]
    assert values(warehouse.team_dim.rows()) == [
        (1, "Avalon"),
        (2, "Borealis"),
        (3, "Arcadia"),
    ]
    assert values(warehouse.delivery_fact.read(), "match_id", "runs") == [
        (1, 4),
        (2, 4),
    ]
    assert dict(
        values(control_totals(warehouse.all_tables), "table_name", "row_count")
    ) == {
        **{"match_raw": 3, "match_details": 3, "match_players": 10, "deliveries": 2},
        **{
            "venue_dim": 1,
            "team_dim": 3,
            "player_dim": 5,
            "match_type_dim": 1,
            "date_dim": 1,
        },
        **{"match_fact": 2, "delivery_fact": 2},
    }


def test_refresh_logs_and_ignores_orphaned_staging_files(warehouse, landing, caplog):
    write_landing_file(landing, "1.json", record(1))
    load_new_files(warehouse, str(landing))
    # Simulate a truncated Parquet file left in staging by a killed writer.
    orphaned_dir = f"{warehouse.deliveries.layer.path}/_staging/deliveries-killed"
    write_landing_file(
        Path(orphaned_dir), "load=1/reason=accepted/part-0.parquet", b"PAR1"
    )
    assert refresh(warehouse, str(landing)) == Load(1)
    assert values(warehouse.delivery_fact.read(), "match_id", "runs") == [(1, 4)]
    assert warehouse.leftovers() == [orphaned_dir] and orphaned_dir in caplog.text


def test_refresh_loads_remaining_files_after_full_load_of_one_prefix(
    spark, landing, tmp_path
):
    write_landing_file(landing, "2023/1.json", record(1, city="n/a"))
    write_landing_file(
        landing, "2022/2.json", [record(2, city="null"), record(3, city="n/a")]
    )
    warehouse = full_load(
        spark, str(landing), str(tmp_path / "w"), "2023/", null_tokens=["n/a"]
    )
    assert refresh(warehouse, str(landing), "2023/") is None
    refresh(warehouse, str(landing), null_tokens=["n/a"])
    assert values(warehouse.match_details.read(), "load", "stg_file_name", "city") == [
        (1, "2023/1.json", None),
        (2, "2022/2.json", "null"),
        (2, "2022/2.json", None),
    ]


def test_fact_load_waits_for_all_curated_tables(warehouse, landing):
    write_landing_file(landing, "1.json", record(1))
    load = load_new_files(warehouse, str(landing))
    for table in (warehouse.match_details, warehouse.match_players):
        store_curated(table, warehouse.match_raw.read(), [load])
    assert load_star_incrementally(warehouse) is None


@pytest.mark.parametrize(
    "job", [team_dim_refresh, venue_dim_refresh, player_dim_refresh]
)
def test_repeated_dimension_refresh_writes_nothing(spark, awkward_data, tmp_path, job):
    job(spark, awkward_data, str(tmp_path))
    mtimes_before = snapshot_mtimes(tmp_path)
    job(spark, awkward_data, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_skipped_matches_and_matches_without_deliveries_cause_no_further_writes(
    spark, awkward_data, warehouse
):
    curated = read_curated(spark, awkward_data)
    update_star(warehouse, curated, Load(1))
    mtimes_before = snapshot_mtimes(warehouse.root.path)
    update_star(warehouse, curated, Load(2))
    assert snapshot_mtimes(warehouse.root.path) == mtimes_before


def test_correction_replaces_entire_match_and_rewrites_only_its_partition(
    spark, warehouse
):
    current_matches = CurrentMatches.of(warehouse, matches_per_folder=10)

    def merge_documents(balls_per_document: list[tuple[dict, int]]) -> None:
        headers = [header_row(document) for document, _ in balls_per_document]
        balls = [
            ball_row(doc, 0, n)
            for doc, count in balls_per_document
            for n in range(count)
        ]
        duplicated_df = to_dataframe(spark, DELIVERIES, balls * 2)
        current_matches.merge(
            to_dataframe(spark, MATCH_DETAILS, headers), duplicated_df
        )

    merge_documents(
        [
            (document_fields(1), 3),
            (document_fields(2), 1),
            (document_fields(15), 2),
            (document_fields(25), 1),
        ]
    )
    partition_mtimes = snapshot_mtimes(
        f"{current_matches.deliveries.table.folder.path}/key_range=2"
    )
    corrections = [
        (document_fields(1, "new", 2011), 1),
        (document_fields(15, "void", 2011), 0),
        (document_fields(25, "outdated", 2009), 5),
    ]
    merge_documents(corrections)
    assert values(
        current_matches.deliveries.read(), "match_type_number", "stg_file_name"
    ) == [
        (1, "new"),
        (2, "2.json"),
        (25, "25.json"),
    ]
    assert (
        snapshot_mtimes(f"{current_matches.deliveries.table.folder.path}/key_range=2")
        == partition_mtimes
    )

    mtimes_before = snapshot_mtimes(warehouse.root.path)
    merge_documents(corrections)
    assert snapshot_mtimes(warehouse.root.path) == mtimes_before


def test_sparse_match_ids_produce_bounded_partition_count(spark, warehouse):
    current_matches = CurrentMatches.of(warehouse)
    documents = [document_fields(n * 1_000_003) for n in range(400)]
    headers = to_dataframe(spark, MATCH_DETAILS, [*map(header_row, documents)])
    current_matches.merge(
        headers, to_dataframe(spark, DELIVERIES, [*map(ball_row, documents)])
    )
    assert current_matches.deliveries.read().count() == 400
    assert 1 < len(current_matches.deliveries.table.folder.names()) <= 16


def test_refresh_tolerates_extreme_values(warehouse, landing):
    # If any of these synthetic records failed one run, it would also block every later run.
    max_long = 2**63 - 1
    overflow_balls = [ball("A1", "A2", "B1", max_long, extras={"byes": max_long})] * 2
    lone_surrogate_balls = [ball("A\ud800", "A\x00", "B1", 1)]
    deeply_nested = json.loads("[" * 400 + "]" * 400)
    records = [
        record(1, [innings("Avalon", overflow_balls)]),
        record(2, [innings("Avalon", lone_surrogate_balls)], venue="\udc00"),
        record(3, [innings("Avalon") | {"notes": deeply_nested}], notes=deeply_nested),
        record(max_long, dates=["1582-10-10"]),
    ]
    for number, content in enumerate(records):
        write_landing_file(landing, f"{number}.json", [content])
    write_landing_file(landing, "deeper.json", b"[" * 100_000 + b"]" * 100_000)
    refresh(warehouse, str(landing))

    scores = values(warehouse.match_fact.read(), "match_id", "total_score_by_team_a")
    assert scores == [(1, None), (2, 1), (3, 0), (max_long, 4)]
    assert values(warehouse.match_raw.rejects.read(), "reason") == ["too_large"]
