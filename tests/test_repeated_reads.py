"""Tests that jobs avoid redundant table scans and still handle edge-case rows correctly."""

from __future__ import annotations

from pathlib import Path

import pytest

from stumpline.plans import dimensions, star
from stumpline.plans.curated import update_curated
from stumpline.plans.end_to_end import refresh
from stumpline.plans.maintenance import withdraw_files
from stumpline.plans.raw import load_new_files
from stumpline.schemas import TableSpec
from stumpline.sources.tables import FULL_LOAD, Load, Table
from stumpline.warehouse import Warehouse, read_curated
from tests.builders import (
    ball_row,
    header_row,
    write_landing_file,
    record,
    document_fields,
    roster_rows,
    values,
    write_tables,
)

BROADCAST_THRESHOLD_CONFIG = "spark.sql.autoBroadcastJoinThreshold"
NEW_TEAM_INFO = {
    "teams": ["Avalon", "Arcadia"],
    "players": {"Avalon": ["A1"], "Arcadia": ["B1"]},
}


@pytest.fixture
def resent(spark, warehouse, tmp_path) -> Warehouse:
    """Return a warehouse that contains resent matches.

    Match 1 is resent and loaded twice, match 2 is resent without deliveries, and match 3 is
    sent only once.
    """
    originals = [document_fields(number) for number in (1, 2, 3)]
    resent_doc = document_fields(1, "again.json", 2011)
    documents = [
        *originals,
        resent_doc,
        resent_doc,
        document_fields(2, "void.json", 2011),
        document_fields(None),
    ]
    balls = [ball_row(doc, runs=1) for doc in (*originals, document_fields(None))]
    balls += [
        ball_row(resent_doc, runs=6),
        ball_row(resent_doc, 0, 1, runs=None, batter="Unlisted"),
    ] * 2
    data_dir = write_tables(
        tmp_path,
        match_details=[*map(header_row, documents)],
        match_players=roster_rows(resent_doc, "Avalon", "A1", "A2")
        + roster_rows(resent_doc, "Borealis", "B1"),
        deliveries=[*balls, ball_row(resent_doc, stg_file_name=None)],
    )
    curated = read_curated(spark, data_dir)
    for table, df in zip(warehouse.curated_tables, curated):
        table.write(df, FULL_LOAD)
    star.update_star(warehouse, curated, FULL_LOAD)
    return warehouse


@pytest.fixture
def numbers(spark, warehouse) -> Table:
    """Return a table with three loads, each containing its load number twice and a null."""
    table = warehouse.table(TableSpec("test", "numbers", {"id": "bigint"}))
    for number in (1, 2, 3):
        table.write(ids(spark, number, number, None), Load(number))
    return table


def ids(spark, *id_values: int | None):
    sql_literals = ", ".join(
        "NULL" if value is None else f"{value}L" for value in id_values
    )
    return spark.sql(f"SELECT explode(array({sql_literals})) AS id")


def reads_from_folder(df, folder) -> bool:
    return any(f"{folder.path}/" in path for path in df.inputFiles())


def test_withdrawal_does_not_rescan_for_replacement_deliveries(resent, monkeypatch):
    rescans = []
    original_replace_rows = Table.replace_rows

    def spy_replace_rows(table, keys, added=None):
        if added is not None:
            rescans.append(reads_from_folder(added, resent.deliveries.folder))
        original_replace_rows(table, keys, added)

    monkeypatch.setattr(Table, "replace_rows", spy_replace_rows)
    withdraw_files(resent, ["1.json"])
    assert rescans == [False] * 3
    assert values(resent.match_fact.read(), "total_score_by_team_a") == [1, 1, 6]
    assert resent.leftovers() == []


def test_deliveries_are_not_staged_when_they_cannot_be_prefiltered(
    spark, warehouse, tmp_path, as_if_large
):
    curated = read_curated(
        spark, write_tables(tmp_path, deliveries=[ball_row(document_fields(1))])
    )
    warehouse.deliveries.write(curated.deliveries, FULL_LOAD)
    with star.read_match_deliveries(
        warehouse, ids(spark, 1).toDF("match_id")
    ) as deliveries_df:
        assert (
            reads_from_folder(deliveries_df, warehouse.deliveries.folder)
            and warehouse.leftovers() == []
        )


@pytest.mark.parametrize("limit", ["10m", "64"])
def test_withdrawal_handles_nulls_duplicates_and_missing_deliveries(
    resent, configure, limit
):
    configure(BROADCAST_THRESHOLD_CONFIG, limit)
    withdraw_files(resent, ["1.json", "1.json", None, "2.json"])
    withdraw_files(resent, ["3.json"])
    assert values(resent.match_fact.read(), "match_id", "total_score_by_team_a") == [
        (1, 6),
        (2, 0),
    ]
    balls = values(resent.delivery_fact.read(), "match_id", "batter_id", "runs")
    assert balls == [(1, 1, 6), (1, None, None)]
    remaining_files = values(resent.deliveries.read(), "stg_file_name")
    assert remaining_files == ["None.json", *["again.json"] * 4, None]


def test_replace_rows_does_not_search_target_partition(spark, numbers, monkeypatch):
    scanned_labels = []
    original_read_parts = Table._read_parts

    def spy_read_parts(table, parts, **options):
        scanned_labels.extend(part.label for part in parts)
        return original_read_parts(table, parts, **options)

    monkeypatch.setattr(Table, "_read_parts", spy_read_parts)
    numbers.replace_rows(ids(spark, 3), ids(spark, 4))
    assert sorted(scanned_labels) == ["1", "2", "3"]
    assert values(numbers.read([3]), "id") == [4, None]


def test_partition_search_stops_at_first_matching_row(spark, numbers):
    # Add a corrupt file, which would be read last because it is the smallest.
    write_landing_file(Path(numbers.load_folder(1).path), "part-9.parquet", b"PAR1")
    parts = numbers.parts()[:1]
    assert numbers._holding(parts, ids(spark, 1)) == parts


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_only_partitions_with_matching_rows_are_rewritten(
    spark, numbers, configure, limit
):
    configure(BROADCAST_THRESHOLD_CONFIG, limit)
    numbers.replace_rows(ids(spark, 9, None))
    assert [part.label for part in numbers.parts()] == ["1", "2", "3"]
    numbers.replace_rows(ids(spark, 1, 3, 3, None))
    assert [part.label for part in numbers.parts()] == ["1to1r1", "2", "3to3r1"]
    assert values(numbers.read(), "id") == [2, 2, None, None, None]


def test_restart_after_match_fact_publish_skips_dimension_refresh(
    warehouse, landing, monkeypatch
):
    original_publish = Table.publish
    dimension_writes = []

    def failing_publish(table, staged, load):
        if table.spec.name == "delivery_fact":
            raise InterruptedError(table.spec.name)
        original_publish(table, staged, load)

    edge_cases = [record(1), record(None), record(3, []), record(4, venue=None)]
    write_landing_file(
        landing, "1.json", [record(1), record(2, **NEW_TEAM_INFO), *edge_cases]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", failing_publish)
        refresh(warehouse, str(landing))

    monkeypatch.setattr(
        dimensions, "store_members", lambda *args, **_: dimension_writes.append(args)
    )
    assert refresh(warehouse, str(landing)) == Load(1)
    balls = values(
        warehouse.delivery_fact.read(), "match_id", "batter_id", "bowler_id", "runs"
    )
    assert balls == [(1, 2, 4, 4), (2, 2, 1, 4)]
    assert values(warehouse.match_fact.read(), "match_id") == [1, 2, 3]
    assert values(star.get_pending_matches(warehouse), "match_id") == [4]
    assert not dimension_writes


def test_player_ids_are_resolved_after_standalone_match_fact_build(
    spark, warehouse, landing
):
    write_landing_file(landing, "1.json", record(1))
    load_new_files(warehouse, str(landing))
    update_curated(warehouse)
    star.match_fact_build(spark, warehouse.root.path, warehouse.root.path)
    star.load_star_incrementally(warehouse)
    assert values(warehouse.delivery_fact.read(), "batter_id", "bowler_id") == [(1, 3)]


def test_retried_matches_do_not_rescan_their_source_load(
    warehouse, landing, monkeypatch
):
    rescans = []
    original_store_facts = star.store_facts

    def fail_on_first_call(warehouse, matches, deliveries, *args):
        rescans.append(
            reads_from_folder(deliveries, warehouse.deliveries.load_folder(1))
        )
        if len(rescans) == 1:
            raise InterruptedError("facts")
        original_store_facts(warehouse, matches, deliveries, *args)

    unknown_team = {"teams": NEW_TEAM_INFO["teams"]}
    pending_records = [
        record(2, **unknown_team),
        record(2, **unknown_team),
        record(3, [], **unknown_team),
    ]
    write_landing_file(landing, "1.json", [record(1), record(None), *pending_records])
    refresh(warehouse, str(landing))

    write_landing_file(landing, "4.json", record(4, [], **NEW_TEAM_INFO))
    monkeypatch.setattr(star, "store_facts", fail_on_first_call)
    with pytest.raises(InterruptedError):
        refresh(warehouse, str(landing))
    refresh(warehouse, str(landing))

    scores = values(
        warehouse.match_fact.read(), "match_id", "load", "total_score_by_team_a"
    )
    assert scores == [(1, 1, 4), (2, 2, 4), (3, 2, 0), (4, 2, 0)]
    assert values(warehouse.delivery_fact.read(), "match_id", "bowler_id") == [
        (1, 3),
        (2, 5),
    ]
    assert warehouse.leftovers() == []
    assert rescans == [False, False]
