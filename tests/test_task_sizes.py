"""Tests that shuffles stay small and per-task memory stays bounded as the tables grow."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from stumpline.operators import stages
from stumpline.operators.documents import prefilter_by_headers, with_match_id
from stumpline.plans import conformed, end_to_end, exports, facts, raw, revisions, star
from stumpline.plans.curated import update_curated, curated_layer_build
from stumpline.plans.legacy import delivery_fact_as_written
from stumpline.quality.landing import inspect_records
from stumpline.reports import bowling, innings
from stumpline.schemas import DELIVERIES, MATCH_RAW
from stumpline.sources.matches import Matches
from stumpline.sources.tables import (
    FULL_LOAD,
    Load,
    Table,
    read_table,
    read_table_stream,
)
from stumpline.streaming import layers, live_tables
from stumpline.streaming.runs import await_all
from stumpline.warehouse import Curated, Warehouse, read_curated
from tests.builders import (
    to_dataframe,
    ball_row,
    header_row,
    write_landing_file,
    record,
    document_fields,
    roster_rows,
    values,
    write_tables,
)
from tests.test_query_plans import get_executed_plan

MATCHES, BALLS = 40, 6
BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"
SPLIT_BYTES_CONFIG = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_CONFIG = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def season(tmp_path) -> str:
    """Write equally sized one-over matches, with the player name A1 on both teams' rosters."""
    documents = [document_fields(number) for number in range(MATCHES)]
    rosters = ("Avalon", "A1", "A2"), ("Borealis", "B1", "A1")
    return write_tables(
        tmp_path,
        match_details=[*map(header_row, documents)],
        match_players=[
            row for roster in rosters for row in roster_rows(documents[0], *roster)
        ],
        deliveries=[
            ball_row(doc, 0, n, runs=1) for doc in documents for n in range(BALLS)
        ],
    )


@pytest.fixture
def one_match_per_task(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(stages, "ROWS_PER_TASK", BALLS, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    yield
    for config_key in (INITIAL_PARTITIONS_CONFIG, "spark.stumpline.allowedTasks"):
        spark.conf.unset(config_key)


@pytest.fixture
def plain_spark(spark):
    """Yield an isolated session without the recommended concurrent file writers setting."""
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    yield session
    # Restore the default session, which streaming micro-batches replace with their own.
    SparkSession(spark.sparkContext, spark._jsparkSession)


@pytest.fixture
def plain_warehouse(plain_spark, tmp_path, landing) -> Warehouse:
    """Create an empty warehouse on ``plain_spark``, with one unloaded file in ``landing``."""
    write_landing_file(landing, "1.json", record(1))
    return Warehouse(plain_spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored_tasks(spark, season, monkeypatch) -> int:
    """Lower the bytes per task so the deliveries need more tasks than cores; return that count."""
    monkeypatch.setattr(stages, "STORED_BYTES_PER_TASK", 400, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    return math.ceil(os.path.getsize(f"{season}/deliveries.parquet") / 400)


@pytest.fixture
def partitioned_writes(monkeypatch) -> list[tuple[str, bool]]:
    """Record each partitioned write's executed plan and whether the writer sorts its rows."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        uses_sort = (
            writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        writes.append((get_executed_plan(writer._df), uses_sort))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return writes


def count_shuffles_by(column: str, df) -> int:
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*\b{column}#", get_executed_plan(df))
    )


def shuffle_partition_counts(column: str, df) -> list[int]:
    pattern = rf"Exchange hashpartitioning\(.*\b{column}#.*, (\d+)\), [A-Z]"
    return [*map(int, re.findall(pattern, get_executed_plan(df)))]


def test_legacy_deliveries_are_shuffled_by_team_into_fixed_size_partitions(
    spark, season, one_match_per_task
):
    df = delivery_fact_as_written(spark, season)
    assert count_shuffles_by("batter", df) == 0
    assert df.rdd.getNumPartitions() == MATCHES
    assert values(df, "batter_team") == sorted(["Avalon", "Borealis"] * MATCHES * BALLS)


def test_repartition_is_skipped_for_skewed_key(spark, one_match_per_task):
    df = spark.range(100).selectExpr("least(id, 50) AS key")
    assert count_shuffles_by("key", stages.repartition_by_keys(df, "key")) == 0


def test_delivery_fact_avoids_shuffle_by_batter(
    spark, warehouse, season, one_match_per_task
):
    curated = read_curated(spark, season)
    star.update_team_dim(warehouse, curated.roster, FULL_LOAD)
    star.store_players(warehouse, curated.roster, FULL_LOAD)
    matches = star.choose_matches(warehouse, curated.headers, FULL_LOAD)
    df = star.delivery_rows(warehouse, matches, curated.deliveries)
    assert count_shuffles_by("batter", df) == 0
    assert df.rdd.getNumPartitions() == MATCHES
    dedup_df = star.delivery_rows(
        warehouse, matches, curated.deliveries.union(curated.deliveries)
    )
    assert values(dedup_df, "match_id", "ball_pos") == values(
        df, "match_id", "ball_pos"
    )


def test_delivery_rows_partition_count_scales_with_table_size(
    plain_spark, season, stored_tasks
):
    df = Matches.read(plain_spark, season).delivery_rows("batter", "bowler")
    assert df.rdd.getNumPartitions() == stored_tasks
    assert df.count() == MATCHES * BALLS
    assert plain_spark.conf.get(SPLIT_BYTES_CONFIG) == "8m"


def test_explicit_session_split_size_is_preserved(plain_spark, season, stored_tasks):
    plain_spark.conf.set(SPLIT_BYTES_CONFIG, "64m")
    read_curated(plain_spark, season)
    assert plain_spark.conf.get(SPLIT_BYTES_CONFIG) == "64m"


def test_raw_load_limits_arrow_batch_size(plain_warehouse, landing):
    raw.load_new_files(plain_warehouse, str(landing))
    assert values(plain_warehouse.match_raw.rows(), "stg_file_name") == ["1.json"]
    assert plain_warehouse.spark.conf.get(BATCH_BYTES_CONFIG) == str(4 << 20)


def test_scoreboard_reads_backlog_in_small_splits(plain_spark, plain_warehouse, season):
    backlog = plain_warehouse.deliveries
    backlog.write(read_curated(plain_spark, season).deliveries, FULL_LOAD)
    stream = read_table_stream(plain_spark, backlog.folder.path, DELIVERIES)
    await_all([live_tables.start_scoreboard(plain_warehouse, stream, every=None)])
    assert (
        values(live_tables.scoreboard(plain_warehouse).read(), "score")
        == [BALLS] * MATCHES
    )
    assert plain_spark.conf.get(SPLIT_BYTES_CONFIG) == "8m"


def test_replace_rows_does_not_shuffle_or_sort_retained_rows(
    plain_spark, plain_warehouse, season, partitioned_writes
):
    plain_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "128")
    table = plain_warehouse.deliveries
    table.write(read_curated(plain_spark, season).deliveries, FULL_LOAD)
    table.replace_rows(
        plain_spark.range(20).selectExpr("id || '.json' AS stg_file_name")
    )
    assert values(table.rows(), "match_type_number") == sorted(
        [*range(20, MATCHES)] * BALLS
    )
    [(plan, uses_sort)] = partitioned_writes
    assert re.search("BroadcastHashJoin .*LeftAnti", plan) and not uses_sort


def test_delivery_export_joins_in_fixed_size_partitions(
    spark, season, one_match_per_task
):
    df = exports.denormalize_deliveries(star.get_or_build_star(spark, season, None))
    assert df.rdd.getNumPartitions() == MATCHES
    assert values(df, "batter", "bowler_team") == [("A1", "Borealis")] * MATCHES * BALLS


def test_full_load_writes_partitions_without_sorting(
    plain_warehouse, landing, partitioned_writes
):
    end_to_end.full_load(plain_warehouse.spark, str(landing), plain_warehouse.root.path)
    assert values(plain_warehouse.delivery_fact.rows(), "runs") == [4]
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False] * 4


def test_curated_consumer_writes_partitions_without_sorting(
    plain_spark, plain_warehouse, awkward_data, partitioned_writes
):
    plain_warehouse.match_raw.write(
        read_table(plain_spark, awkward_data, MATCH_RAW), FULL_LOAD
    )
    table = plain_warehouse.deliveries
    await_all([layers.start_curated_consumer(plain_warehouse, table, every=None)])
    assert table.loads() == [1]
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False]


def test_partnerships_partition_count_scales_with_table_size(
    plain_spark, season, stored_tasks
):
    partnerships_df = innings.partnerships(plain_spark, season)
    assert partnerships_df.rdd.getNumPartitions() == stored_tasks
    assert values(partnerships_df, "score") == [BALLS] * MATCHES


def test_update_curated_writes_partitions_without_sorting(
    plain_spark, plain_warehouse, awkward_data, partitioned_writes
):
    plain_warehouse.match_raw.write(
        read_table(plain_spark, awkward_data, MATCH_RAW), FULL_LOAD
    )
    update_curated(plain_warehouse)
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False] * 3


def test_prefilter_prunes_rows_when_ids_exceed_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = spark.range(-1000, 1000).selectExpr("id * 1000003 AS match_id")
    headers_df = df.where("match_id % 20 = 0")
    retained_ids = set(values(prefilter_by_headers(df, headers_df), "match_id"))
    assert (
        retained_ids >= set(values(headers_df, "match_id")) and len(retained_ids) < 400
    )


def test_upsert_avoids_sort_and_shuffle_by_batter(
    plain_spark, season, partitioned_writes
):
    merged_df = revisions.match_revision_upsert(plain_spark, season)
    assert values(merged_df, "balls") == [BALLS] * MATCHES
    plans, sorts = zip(*partitioned_writes)
    assert not any(sorts) and not re.search(
        r"Exchange hashpartitioning.*batter#", "".join(plans)
    )


def test_bowling_figures_partition_count_scales_with_table_size(
    plain_spark, season, stored_tasks
):
    figures_df = bowling.bowling_figures(plain_spark, season)
    assert figures_df.rdd.getNumPartitions() == stored_tasks
    assert values(figures_df, "runs_conceded") == [BALLS] * MATCHES


def test_compaction_task_count_scales_with_row_count(
    spark, warehouse, season, monkeypatch
):
    monkeypatch.setattr(stages, "ROWS_PER_TASK", 2 * MATCHES * BALLS, raising=False)
    table = warehouse.deliveries
    for load_number in range(1, 5):
        table.write(read_curated(spark, season).deliveries, Load(load_number))
    rows_before = values(table.read())
    table.compact(through=4)
    assert len(table.read().inputFiles()) == 2
    assert values(table.read()) == rows_before


def test_append_writes_partitions_without_sorting(
    plain_spark, season, partitioned_writes
):
    appended_df = conformed.delivery_conformed_append(plain_spark, season)
    assert values(appended_df, "appended_rows") == [BALLS] * MATCHES
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False] * 2


def test_curated_build_writes_partitions_without_sorting(
    plain_spark, awkward_data, partitioned_writes
):
    curated_layer_build(plain_spark, awkward_data)
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False] * 3


def test_inspect_records_limits_arrow_batch_size(plain_spark, landing):
    write_landing_file(landing, "1.json", [record(1), record(2)])
    assert values(inspect_records(plain_spark, str(landing)), "record_number") == [1, 2]
    assert plain_spark.conf.get(BATCH_BYTES_CONFIG) == str(4 << 20)


def test_refresh_avoids_sort_and_shuffle_by_batter(
    plain_warehouse, landing, partitioned_writes, monkeypatch
):
    shuffle_counts, original_write = {}, Table.write

    def spy_write(table, df, *args, **kwargs):
        shuffle_counts[table.spec.name] = count_shuffles_by("batter", df)
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", spy_write)
    end_to_end.refresh(plain_warehouse, str(landing))
    assert shuffle_counts["delivery_fact"] == 0
    assert [uses_sort for _, uses_sort in partitioned_writes] == [False] * 4


def test_curated_consumer_reads_backlog_in_small_splits(
    plain_warehouse, landing, monkeypatch
):
    split_sizes = []
    original_store = layers.store_curated

    def spy_store_curated(table, df, loads):
        split_sizes.append(df.sparkSession.conf.get(SPLIT_BYTES_CONFIG))
        original_store(table, df, loads)

    monkeypatch.setattr(layers, "store_curated", spy_store_curated)
    raw.load_new_files(plain_warehouse, str(landing))
    table = plain_warehouse.deliveries
    await_all([layers.start_curated_consumer(plain_warehouse, table, every=None)])
    assert values(table.rows(), "runs") == [4]
    assert split_sizes == ["8m"]


def test_partnerships_shuffle_partitions_scale_with_table_size(
    plain_spark, season, stored_tasks
):
    assert shuffle_partition_counts(
        "extra_pos", innings.partnerships(plain_spark, season)
    ) == [stored_tasks]


def test_shuffle_partitions_only_increase_and_respect_session_config(plain_spark):
    assert stages.ensure_shuffle_partitions(plain_spark, 3) == 8
    assert plain_spark.conf.get(INITIAL_PARTITIONS_CONFIG, None) is None
    assert [
        stages.ensure_shuffle_partitions(plain_spark, tasks) for tasks in (20, 30, 10)
    ] == [20, 30, 30]
    plain_spark.conf.set("spark.sql.shuffle.partitions", 35)
    assert (
        stages.ensure_shuffle_partitions(plain_spark, 10)
        == int(plain_spark.conf.get(INITIAL_PARTITIONS_CONFIG))
        == 35
    )
    plain_spark.conf.set(INITIAL_PARTITIONS_CONFIG, 40)
    assert (
        stages.ensure_shuffle_partitions(plain_spark, 50)
        == int(plain_spark.conf.get(INITIAL_PARTITIONS_CONFIG))
        == 40
    )


def test_match_fact_aggregation_partitions_scale_with_table_size(
    plain_spark, season, stored_tasks
):
    totals_df = facts.aggregate_side_measures(
        read_table(plain_spark, season, DELIVERIES)
    )
    assert shuffle_partition_counts("country", totals_df) == [stored_tasks] * 2
    assert values(totals_df, "total_score") == [BALLS] * MATCHES


def test_bowling_figures_detect_illegal_deliveries_without_row_level_sort(
    spark, tmp_path
):
    document = document_fields(1)
    wide = {"extra_type": "wides", "extra_runs": 1}
    deliveries = [
        *(ball_row(document, 7, n, runs=0) for n in range(6)),
        *(ball_row(document, 7, n, runs=0, **wide) for n in (6, 7, 8)),
        *(ball_row(document, 8, n, runs=0) for n in range(6)),
        ball_row(document, 9, 0, runs=4, extra_type="byes", extra_runs=2),
        ball_row(
            document, 9, 0, runs=4, extra_pos=1, extra_type="noballs", extra_runs=1
        ),
        ball_row(document, 9, 1, runs=0, extra_pos=1, **wide),
    ]
    tables = {"match_details": [header_row(document)], "deliveries": deliveries * 2}
    figures_df = bowling.bowling_figures(spark, write_tables(tmp_path, **tables))
    assert not re.search(r"Sort .*ball_pos#", get_executed_plan(figures_df))
    assert values(figures_df, "legal_balls", "maidens", "runs_conceded") == [(12, 1, 8)]


def test_raw_load_reads_and_splits_file_in_one_worker(
    plain_warehouse, landing, partitioned_writes
):
    raw.load_new_files(plain_warehouse, str(landing))
    [(plan, _)] = partitioned_writes
    assert plan.count("MapInArrow") == 1 and "file_text" not in plan
    digest = hashlib.md5((landing / "1.json").read_bytes()).hexdigest()
    assert values(plain_warehouse.match_raw.rows(), "stg_file_hashkey") == [digest]


def test_inspect_records_reads_and_splits_file_in_one_worker(spark, landing):
    write_landing_file(landing, "1.json", [record(1), record(2)])
    records_df = inspect_records(spark, str(landing))
    assert get_executed_plan(records_df).count(
        "MapInArrow"
    ) == 1 and "file_text" not in get_executed_plan(records_df)
    assert values(records_df, "record_number", "innings_kind") == [
        (1, "array"),
        (2, "array"),
    ]


def test_document_readiness_reads_backlog_in_small_splits(
    plain_spark, plain_warehouse, season
):
    tables = plain_warehouse.curated_tables
    for table in tables:
        table.write(read_table(plain_spark, season, table.spec), FULL_LOAD)
    streams = Curated(*(table.read_stream() for table in tables))
    await_all(
        [live_tables.start_document_readiness(plain_warehouse, streams, every=None)]
    )
    statuses = values(live_tables.document_readiness(plain_warehouse).read(), "status")
    assert statuses == ["ready"] + ["waiting"] * (MATCHES - 1)
    assert plain_spark.conf.get(SPLIT_BYTES_CONFIG) == "8m"


def test_match_retry_does_not_reprocess_other_matches_in_its_load(
    warehouse, landing, monkeypatch
):
    processed_match_ids = []
    original_store = star.store_facts

    def spy_store_facts(warehouse, matches, deliveries, *args):
        processed_match_ids.append(values(with_match_id(deliveries), "match_id"))
        original_store(warehouse, matches, deliveries, *args)

    monkeypatch.setattr(star, "store_facts", spy_store_facts)
    write_landing_file(
        landing, "1.json", [record(1), record(2, teams=["Avalon", "Arcadia"])]
    )
    end_to_end.refresh(warehouse, str(landing))
    write_landing_file(landing, "3.json", record(3, players={"Arcadia": ["C1"]}))
    end_to_end.refresh(warehouse, str(landing))
    assert processed_match_ids == [[1, 2], [2, 3]]
    assert values(warehouse.delivery_fact.read(), "match_id", "load") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


@pytest.mark.parametrize("times_loaded", [1, 2])
def test_refresh_deduplicates_deliveries_only_when_duplicates_exist(
    warehouse, as_if_large, monkeypatch, times_loaded
):
    plans, original_write = {}, Table.write

    def spy_write(table, df, *args, **kwargs):
        plans[table.spec.name] = get_executed_plan(df)
        original_write(table, df, *args, **kwargs)

    json_fields = {name: json.dumps(value) for name, value in record(1).items()}
    df = to_dataframe(
        warehouse.spark, MATCH_RAW, [document_fields(1) | json_fields] * times_loaded
    )
    warehouse.match_raw.write(df, FULL_LOAD)
    monkeypatch.setattr(Table, "write", spy_write)
    end_to_end.carry_forward(warehouse)
    assert ("bit_or" in plans["delivery_fact"]) == (times_loaded > 1)
    columns = "team_id", "batter_id", "non_striker_id", "bowler_id", "over_no", "runs"
    assert values(warehouse.delivery_fact.read(), *columns) == [(1, 1, 2, 3, 1, 4)]


def test_has_deliveries_finds_match_anywhere_in_table(spark, season):
    headers, _, deliveries = read_curated(spark, season)
    first, last = (
        with_match_id(headers).where(f"match_id = {n}") for n in (0, MATCHES - 1)
    )
    assert star._has_deliveries(first, deliveries) and star._has_deliveries(
        last, deliveries
    )
    assert not star._has_deliveries(first, deliveries.where("match_type_number > 0"))
    assert not star._has_deliveries(first, deliveries.limit(0))


def test_duplicate_free_deliveries_are_partitioned_without_counting(
    plain_spark, plain_warehouse, season, stored_tasks, monkeypatch
):
    headers, roster, deliveries = read_curated(plain_spark, season)
    star.update_team_dim(plain_warehouse, roster, FULL_LOAD)
    star.store_players(plain_warehouse, roster, FULL_LOAD)
    matches = star.choose_matches(plain_warehouse, headers, FULL_LOAD)
    monkeypatch.setattr(
        type(deliveries), "count", lambda df: pytest.fail("the balls were counted")
    )
    df = star.delivery_rows(plain_warehouse, matches, deliveries, copies=False)
    assert df.rdd.getNumPartitions() == stored_tasks
    assert values(df, "match_id") == sorted([*range(MATCHES)] * BALLS)
