"""Tests for streaming queries with restarts and late, out-of-order or duplicate input."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stumpline import schemas
from stumpline.plans.raw import load_new_files
from stumpline.sources.tables import Table, read_table_stream
from stumpline.streaming import live_tables
from stumpline.streaming.layers import (
    start_curated_consumer,
    start_curated_consumers,
    start_file_ingest,
)
from stumpline.streaming.runs import await_all
from stumpline.warehouse import Curated
from tests.builders import (
    to_arrow_table,
    ball_row,
    snapshot_mtimes,
    header_row,
    write_landing_file,
    record,
    document_fields,
    roster_rows,
    values,
)


class StreamSource:
    """A streaming file source backed by a directory of Parquet files."""

    def __init__(self, spark, parent_dir: Path, spec: schemas.TableSpec):
        self._spec = spec
        self._folder = parent_dir / spec.name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(self._folder), spec)

    def send(self, *rows: dict) -> None:
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(to_arrow_table(self._spec, list(rows)), path)


def run_until_caught_up(start_query, *args) -> None:
    await_all([start_query(*args, every=None)])


@pytest.fixture
def drain_and_die(monkeypatch):
    """Return a runner that fails a stream after its first write, before Spark commits the batch."""
    original_publish = Table.publish

    def publish_then_fail(table, staged, load):
        original_publish(table, staged, load)
        raise OSError("lost")

    def run_until_failure(start_query, *args) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "publish", publish_then_fail)
            run_until_caught_up(start_query, *args)

    return run_until_failure


def test_each_file_is_ingested_exactly_once(warehouse, landing, drain_and_die):
    write_landing_file(landing, "by bulk load.json", record(1))
    load_new_files(warehouse, str(landing))
    write_landing_file(landing, "2023/100%+ (2).json", [record(2), "withdrawn"])
    drain_and_die(start_file_ingest, warehouse, str(landing))
    write_landing_file(landing, "backdated.json", record(3), datetime(1990, 1, 1))
    run_until_caught_up(start_file_ingest, warehouse, str(landing))

    raw_table = warehouse.match_raw
    assert values(raw_table.read(), "load", "stg_file_name", "stg_modified_ts") == [
        (1, "by bulk load.json", datetime(2023, 2, 1)),
        (2, "2023/100%+ (2).json", datetime(2023, 2, 1)),
        (3, "backdated.json", datetime(1990, 1, 1)),
    ]
    assert values(raw_table.rejects.read(), "reason") == ["not_object"]
    mtimes_before = snapshot_mtimes(raw_table.folder.path)
    run_until_caught_up(start_file_ingest, warehouse, str(landing))
    assert snapshot_mtimes(raw_table.folder.path) == mtimes_before


def test_ingest_handles_special_names_and_empty_or_repaired_files_like_batch_load(
    warehouse, landing
):
    for name, content in {
        "10:00.json": record(1),
        "_a.json": record(2),
        "cut": b"",
    }.items():
        write_landing_file(landing, f"in/{name}", content)
    write_landing_file(landing, "elsewhere.json", record(9))
    start_ingest = partial(start_file_ingest, prefix="in")
    run_until_caught_up(start_ingest, warehouse, str(landing))
    write_landing_file(landing, "in/cut", record(3), datetime(2023, 3, 1))
    run_until_caught_up(start_ingest, warehouse, str(landing))
    raw_table = warehouse.match_raw
    expected = [(1, "in/10:00.json"), (1, "in/_a.json"), (2, "in/cut")]
    assert values(raw_table.read(), "load", "stg_file_name") == expected
    assert values(raw_table.rejects.read(), "stg_file_name", "reason") == [
        ("in/cut", "bad_json")
    ]


def test_running_ingest_picks_up_new_files(warehouse, landing):
    load_numbers = Queue()

    def record_last_load(target_warehouse) -> None:
        load_numbers.put(target_warehouse.match_raw.last_load())

    query = start_file_ingest(
        warehouse, str(landing), "1 second", record_last_load, unfinished=r"^\."
    )
    try:
        assert load_numbers.get(timeout=120) == 0
        write_landing_file(landing, ".upload", record(1))
        (landing / ".upload").rename(landing / "1.json")
        assert 1 in (load_numbers.get(timeout=120) for _ in range(5))
    finally:
        query.stop()
    assert values(warehouse.match_raw.read(), "stg_file_name") == ["1.json"]


def test_consumers_track_offsets_independently(warehouse, landing, drain_and_die):
    await_all(start_curated_consumers(warehouse, every=None))
    write_landing_file(landing, "1.json", record(1))
    load_new_files(warehouse, str(landing))
    drain_and_die(start_curated_consumer, warehouse, warehouse.match_players)
    assert [table.loads() for table in warehouse.curated_tables] == [[], [1], []]

    write_landing_file(landing, "2.json", record(2, [], players={"Avalon": ["A1", ""]}))
    load_new_files(warehouse, str(landing))
    await_all(start_curated_consumers(warehouse, every=None))
    match_ids = [
        values(table.read(), "match_type_number") for table in warehouse.curated_tables
    ]
    assert match_ids == [[1, 2], [1, 1, 1, 1, 2], [1]]
    assert [table.loads() for table in warehouse.curated_tables] == [[1, 2]] * 3
    assert values(warehouse.match_players.rejects.read(), "reason") == [
        "missing_player_name"
    ]


def test_scoreboard_deduplicates_rows(spark, warehouse, tmp_path, drain_and_die):
    source = StreamSource(spark, tmp_path, schemas.DELIVERIES)
    boundary_row = ball_row(document_fields(1), 9, 0, runs=4)
    wicket_rows = [
        ball_row(document_fields(1), 0, 1, extras=1, wicket_pos=n, player_out="A1")
        for n in (0, 1)
    ]
    source.send(
        boundary_row, wicket_rows[1], ball_row(document_fields(1, "again"), runs=None)
    )
    drain_and_die(live_tables.start_scoreboard, warehouse, source.stream)
    source.send(boundary_row, boundary_row | {"ball_pos": 1}, *wicket_rows)
    run_until_caught_up(live_tables.start_scoreboard, warehouse, source.stream)

    scoreboard = live_tables.scoreboard(warehouse)
    assert values(
        scoreboard.read(), "stg_file_name", "balls", "score", "wickets", "last_over"
    ) == [
        ("1.json", 3, 9, 2, 10),
        ("again", 1, 0, 0, 1),
    ]
    assert values(scoreboard.table.read([2]), "stg_file_name") == ["1.json"]


def test_scoreboard_counts_balls_outside_bitmap_range(spark, warehouse, tmp_path):
    source = StreamSource(spark, tmp_path, schemas.DELIVERIES)
    ball_cases = [
        (0, 0, 7),
        (7, 7, 1),
        (127, 7, 6),
        (128, 0, 1),
        (0, 8, 2),
        (0, 1, 8),
        (0, 2, -3),
    ]
    balls = [
        ball_row(document_fields(1), over, ball, runs=runs)
        for over, ball, runs in ball_cases
    ]
    for batch in (balls[2:], balls):
        source.send(*batch)
        run_until_caught_up(live_tables.start_scoreboard, warehouse, source.stream)
    assert values(live_tables.scoreboard(warehouse).read(), "balls", "score") == [
        (7, 22)
    ]


def test_late_arriving_earlier_document_retracts_later_one(
    spark, warehouse, tmp_path, drain_and_die
):
    source = StreamSource(spark, tmp_path, schemas.MATCH_DETAILS)
    resent_header = header_row(
        document_fields(1, "again", 2015),
        second_team="Typo",
        event_date=date(2015, 1, 1),
    )
    source.send(
        resent_header, header_row(document_fields(2)), header_row(document_fields(None))
    )
    run_until_caught_up(live_tables.start_team_results, warehouse, source.stream)
    assert values(live_tables.team_results(warehouse), "team") == [
        "Avalon",
        "Borealis",
        "Typo",
    ]

    source.send(
        header_row(document_fields(1), winner="Borealis"),
        header_row(document_fields(3), second_team=None),
    )
    drain_and_die(live_tables.start_team_results, warehouse, source.stream)
    source.send(resent_header)
    run_until_caught_up(live_tables.start_team_results, warehouse, source.stream)
    assert values(live_tables.team_results(warehouse)) == [
        ("Avalon", 2, 1, 1, date(2010, 5, 1)),
        ("Borealis", 2, 1, 1, date(2010, 5, 1)),
    ]


def test_landing_monitor_handles_week_and_delay_boundaries(spark, warehouse, tmp_path):
    source = StreamSource(spark, tmp_path, schemas.LANDED_FILES)
    monday = datetime(2024, 1, 8)

    def file_row(landed_ts: datetime, delay_seconds: float) -> dict:
        modified_ts = landed_ts - timedelta(seconds=delay_seconds)
        return {
            "file_name": "f",
            "file_text": "é",
            "landed_ts": landed_ts,
            "modified_ts": modified_ts,
        }

    for batch in (
        [file_row(monday, 86400.9)],
        [file_row(monday - timedelta(microseconds=1), -0.5), file_row(monday, 86401)],
    ):
        source.send(*batch)
        run_until_caught_up(live_tables.start_landing_monitor, warehouse, source.stream)
    assert values(live_tables.landing_weeks(warehouse).read()) == [
        (date(2024, 1, 1), 1, 2, 0, -1),
        (date(2024, 1, 8), 2, 4, 1, 86401),
    ]


def test_document_is_ready_once_header_roster_and_deliveries_arrive(
    spark, warehouse, tmp_path
):
    specs = schemas.MATCH_DETAILS, schemas.MATCH_PLAYERS, schemas.DELIVERIES
    headers, roster, deliveries = sources = [
        StreamSource(spark, tmp_path, spec) for spec in specs
    ]
    streams = Curated(*(source.stream for source in sources))
    for source, rows, expected in (
        (deliveries, [ball_row(document_fields(1))], ("orphan", None)),
        (
            headers,
            [header_row(document_fields(1)), header_row(document_fields(None))],
            ("waiting", date(2010, 5, 1)),
        ),
        (
            roster,
            roster_rows(document_fields(1), "Avalon", "A1"),
            ("ready", date(2010, 5, 1)),
        ),
    ):
        source.send(*rows)
        run_until_caught_up(live_tables.start_document_readiness, warehouse, streams)
        readiness = live_tables.document_readiness(warehouse).read()
        assert values(readiness, "status", "event_date") == [expected]
