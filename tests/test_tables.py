"""Tests for table storage: atomic loads, overwrites, rejected rows and upserts."""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stumpline.plans.conformed import append_conformed
from stumpline.schemas import TableSpec
from stumpline.sources.folders import Folder
from stumpline.sources.tables import FULL_LOAD, Load, StaleTableError, read_table
from stumpline.sources.upserts import MergeOnReadTable, RangePartitionedTable
from tests.builders import values

SPEC = TableSpec(
    "test",
    "scores",
    {"id": "bigint", "name": "string"},
    required=("id",),
    widths={"id": 2, "name": 3},
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SPEC.ddl)


def test_unwritten_table_is_empty(table):
    assert (table.last_load(), table.rows().collect()) == (0, [])
    with pytest.raises(FileNotFoundError):
        read_table(table.spark, table.root.path, SPEC)


def test_write_resolves_columns_by_name_and_casts_to_schema(spark, table):
    table.write(spark.sql("SELECT 'x' AS spare, 5 AS name, '1' AS id"), Load(1))
    assert values(read_table(spark, table.root.path, SPEC)) == [(1, "5")]


def test_loads_are_appended_and_can_be_read_individually(spark, table, rows):
    table.write(rows((1, "a")), Load(2))
    table.write(rows((2, "b")), Load(10))
    assert (table.loads(), table.loads(after=2)) == ([2, 10], [10])
    assert values(table.read([10])) == [(2, "b", 10)]
    assert values(spark.read.parquet(table.folder.path)) == [(1, "a", 2), (2, "b", 10)]


def test_write_rejects_duplicate_load_number(table, rows):
    table.write(rows((1, "a")), Load(1))
    with pytest.raises(FileExistsError):
        table.write(rows((2, "b")), Load(1))
    assert values(table.rows()) == [(1, "a")]


def test_full_load_archives_replaced_rows(spark, table, rows):
    table.write(rows((1, "old")), Load(4))
    table.write(rows((2, "new")), FULL_LOAD)
    assert values(table.rows()) == [(2, "new")]
    (archive_dir,) = Path(table.layer.path, "_replaced").iterdir()
    assert values(spark.read.parquet(str(archive_dir))) == [(1, "old", 4)]


def test_downstream_table_is_stale_after_source_is_replaced(warehouse, table, rows):
    downstream_table = warehouse.table(replace(SPEC, name="follower"))
    for number in (1, 2):
        table.mark(Load(number))
    downstream_table.mark(Load(1))
    assert downstream_table.pending_from(table) == [2]
    table.write(rows((1, "a")), table.next_load(replaces=True))
    with pytest.raises(StaleTableError):
        downstream_table.pending_from(table)


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.write(rows((1, "a")), FULL_LOAD)
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('lost'), 'b') AS name"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, FULL_LOAD)
    assert values(table.rows()) == [(1, "a")]


def test_load_is_not_published_if_dependency_fails(table, rows):
    dependency = Future()
    dependency.set_exception(OSError("lost"))
    with pytest.raises(OSError, match="lost"):
        table.write(rows((1, "a")), Load(1), not_before=dependency)
    assert table.loads() == []


def test_invalid_rows_are_stored_in_rejects_without_truncation(table, rows):
    append_conformed(table, rows((-99, "𝒱𝒱𝒱"), (100, "a"), (None, "b")))
    append_conformed(table, rows((1, "abc ")))
    assert table.loads() == [1, 2]
    assert values(table.rows()) == [(-99, "𝒱𝒱𝒱")]
    assert values(table.rejects.rows()) == [
        (1, "abc ", "too_wide_name"),
        (100, "a", "too_wide_id"),
        (None, "b", "missing_id"),
    ]


def test_merge_on_read_table_returns_latest_row_before_and_after_compaction(
    table, rows
):
    upsert_table = MergeOnReadTable(table, ("id",), compact_after=2)
    upsert_table.upsert(rows((1, "a"), (2, "b"), (3, "c")), Load(1))
    upsert_table.upsert(rows((2, None)), Load(2))
    assert values(upsert_table.read()) == [(1, "a"), (2, None), (3, "c")]
    upsert_table.upsert(rows((3, "d")), Load(3))
    assert values(upsert_table.read()) == [(1, "a"), (2, None), (3, "d")]
    assert table.loads() == [3]


def test_range_partitioned_table_recovers_from_interrupted_swap(
    table, rows, monkeypatch
):
    partitioned_table = RangePartitionedTable(table, "id", keys_per_range=10)
    partitioned_table.replace_ranges(rows((1, "a"), (11, "b"), (21, "c")), [0, 1, 2])
    original_move_to = Folder.move_to

    def fail_at_second_range(folder, target):
        if target.path.endswith("scores/key_range=1"):
            raise OSError("lost")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "move_to", fail_at_second_range)
        partitioned_table.replace_ranges(rows((12, "d")), [0, 1])
    partitioned_table.finish()
    assert values(partitioned_table.read()) == [(12, "d"), (21, "c")]
