"""Tests for the query plan properties that allow jobs to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat

from stumpline.cli import REPORTS
from stumpline.operators.balls import tally
from stumpline.operators.documents import prefilter_by_headers
from stumpline.operators.lookups import can_broadcast, shuffle_hash_if_small
from stumpline.plans import curated
from stumpline.plans.facts import with_team_ids
from stumpline.plans.legacy import delivery_fact_as_written
from stumpline.quality.json_profile import json_path_profile
from stumpline.quality.keys import match_trace_lookup
from stumpline.reports import batting, bowling, innings, squads
from stumpline.schemas import DELIVERIES, MATCH_RAW
from stumpline.sources.tables import read_table
from tests.builders import (
    to_dataframe,
    ball_row,
    header_row,
    document_fields,
    roster_rows,
    write_tables,
)

DECLARATIVE_REPORTS = [
    report for report in REPORTS if ".models." not in report.__module__
]
RAW_DELIVERY_SHUFFLE_PATTERN = re.compile(
    r"Exchange .*\n(?:.*(?:Project|Filter|Generate|Expand) .*\n)*.*deliveries\.parquet"
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_and_verbose(as_if_large, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize("report", DECLARATIVE_REPORTS)
def test_report_plan_has_no_unscalable_operators(spark, awkward_data, report):
    plan = get_executed_plan(report(spark, awkward_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert plan.count("ArrowEvalPython") == (report is json_path_profile)
    # Only a report that outputs every delivery row, including duplicates, may shuffle raw deliveries.
    assert len(RAW_DELIVERY_SHUFFLE_PATTERN.findall(plan)) == (
        report is delivery_fact_as_written
    )


@pytest.mark.parametrize(
    "report",
    [
        batting.batting_scorecard,
        bowling.bowling_figures,
        innings.over_progression,
        innings.partnerships,
    ],
)
def test_per_match_reports_add_no_shuffle_after_join(spark, awkward_data, report):
    plan = get_executed_plan(report(spark, awkward_data))
    assert plan.count("deliveries.parquet") == 1
    assert "Exchange" not in plan[: plan.index("ShuffledHashJoin")]
    assert "player_out_fielders" not in plan and "stg_file_hashkey" not in plan


def test_match_lookup_pushes_filter_down_to_all_three_scans(spark, awkward_data):
    plan = get_executed_plan(match_trace_lookup(spark, awkward_data, 7))
    assert plan.count("EqualTo(match_type_number,7)") == 3
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", curated.FLATTENERS)
def test_flattening_parses_once_and_does_not_shuffle(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(curated, "spread", lambda df: df)
    plan = get_executed_plan(
        curated.FLATTENERS[name](read_table(spark, awkward_data, MATCH_RAW))
    )
    json_columns_read = re.findall(
        r"\b(?:meta|info|innings):string", plan.split("ReadSchema")[1]
    )
    assert (
        plan.count("from_json")
        == len(json_columns_read)
        == (2 if name == "deliveries" else 1)
    )
    assert "Exchange" not in plan


def test_deduplicates_before_shuffle(spark):
    plan = get_executed_plan(
        tally(to_dataframe(spark, DELIVERIES, [ball_row(document_fields(1))]), "batter")
    )
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_bit_or", plan)


def test_team_lookups_split_skewed_partitions(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    roles = ("first_team", "second_team", "toss_winner", "winner")
    team_exprs = (
        f"if(id % 4 = {n}, string(id), 'hot') AS {role}" for n, role in enumerate(roles)
    )
    headers = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS venue", *team_exprs
    )
    teams = spark.range(20_000).selectExpr("id AS team_id", "string(id) AS team_name")
    joined_df = with_team_ids(headers, teams)
    assert len(joined_df.collect()) == 20_000
    assert get_executed_plan(joined_df).count("skew=true") == len(roles)


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert can_broadcast(spark.range(5), spark.range(5))
    assert not can_broadcast(spark.range(100))
    assert not can_broadcast(
        spark.range(1).select(repeat(lit("x"), 2000).alias("name"))
    )

    df = spark.range(1000).toDF("match_id")
    assert prefilter_by_headers(df, df.where("match_id < 5")).count() == 5
    assert "Broadcast" not in get_executed_plan(
        prefilter_by_headers(df, df.where("match_id < 500"))
    )


@pytest.mark.parametrize(
    ("size", "join"), [(1000, "ShuffledHashJoin"), (10**9, "SortMergeJoin")]
)
def test_uses_shuffle_hash_join_only_when_partitions_fit_in_memory(spark, size, join):
    assert join in get_executed_plan(
        spark.range(10**10).join(shuffle_hash_if_small(spark.range(size)), "id")
    )


def test_large_roster_is_repartitioned_before_generating_pairs(spark, tmp_path):
    names = [f"P{number:03}" for number in range(300)]
    documents = [document_fields(1), document_fields(2)]
    roster = [row for doc in documents for row in roster_rows(doc, "Avalon", *names)]
    headers = [*map(header_row, documents)]
    data_dir = write_tables(tmp_path, match_details=headers, match_players=roster)
    players = squads.player_appearances(spark, data_dir)
    repartition_pattern = r"explode\(slice\(names.*\n.*Exchange hashpartitioning\(.*start.*REPARTITION_BY_NUM"
    assert re.search(repartition_pattern, get_executed_plan(players))
    assert sorted(row[-2:] for row in players.collect()) == [("P000", 2)] * 299 + [
        ("P001", 2)
    ]
