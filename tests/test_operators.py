"""Test the reusable operators against naive reference implementations."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
)

from stumpline.operators.balls import over_offset, tally, unpack
from stumpline.operators.constraints import key_violations
from stumpline.operators.graphs import connected_components, page_rank
from stumpline.operators.sequences import (
    with_lookback_columns,
    number_rows,
    running_totals,
)
from stumpline.operators.stages import get_checkpoint_dir, run_concurrently
from stumpline.schemas import DELIVERIES, PLAYER_DIM, POSITION_COLUMNS, TEAM_DIM
from tests.builders import to_dataframe, ball_row, document_fields, values
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark, as_if_large):
    """Return 1,000 rows, half of them sharing one hot key and some with a null key."""
    team_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 31) END AS team"
    return spark.range(1000).selectExpr("id", team_expr, "id * 37 % 11 - 3 AS runs")


def test_pack_unpack_round_trip_deduplicates_rows(spark):
    positions = [0, 1, 7, 8, 63, 64, -1, -9, 2**31 - 2, -(2**31)]
    rows = [
        ball_row(document_fields(1), over, ball, runs=ball % 2)
        for over in positions
        for ball in positions
    ]
    deliveries_df = to_dataframe(spark, DELIVERIES, rows * 3)
    columns = [*POSITION_COLUMNS, "over_no", "runs"]
    packed_df = tally(deliveries_df, over_offset(), "runs")
    assert sum(values(packed_df, "n")) == len(rows)
    assert values(unpack(packed_df), *columns) == values(
        deliveries_df.distinct(), *columns
    )


def test_row_numbers_are_dense_and_ordered_across_partitions(skewed):
    numbered_df, count = number_rows(skewed, [desc("id")], "number", after=40)
    assert count == 1000
    assert values(numbered_df, "number", "id") == [
        (41 + n, 999 - n) for n in range(1000)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1
    assert number_rows(skewed.limit(0), ["id"], "number")[1] == 0


def test_running_totals_match_window_function(skewed):
    totals_df = running_totals(skewed, ["team"], ["id"], {"so_far": col("runs")})
    window = Window.partitionBy("team").orderBy("id")
    assert_same_rows(totals_df, skewed.withColumn("so_far", F.sum("runs").over(window)))


def test_running_totals_spread_hot_key_across_partitions(skewed):
    totals_df = running_totals(skewed, ["team"], ["id"], {"so_far": col("runs")})
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.team == "hot"}) > 1


@pytest.mark.parametrize("block_rows", [2, 5, 16])
def test_lookback_columns_match_window_function(skewed, block_rows):
    window = Window.partitionBy("team").orderBy("id")
    df = skewed.withColumn("position", row_number().over(window) - 20)

    def build_lookback_columns(window_spec):
        return {"recent": F.sum("runs").over(window_spec.rowsBetween(-5, -1))}

    actual_df = with_lookback_columns(
        df, ["team"], "position", 5, build_lookback_columns, block_rows
    )
    assert_same_rows(actual_df, df.withColumns(build_lookback_columns(window)))


def test_key_violations_detects_orphan_duplicate_and_null_keys(spark):
    teams_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (2, "d")], TEAM_DIM.ddl
    )
    players_df = spark.createDataFrame(
        [(1, 1, "a"), (2, 3, "b"), (3, 3, "c"), (4, None, "d")], PLAYER_DIM.ddl
    )
    assert values(key_violations([(TEAM_DIM, teams_df), (PLAYER_DIM, players_df)])) == [
        ("player_dim", "team_id", "orphan", 3, 2),
        ("team_dim", "team_id", "duplicate", 1, 2),
        ("team_dim", "team_id", "null_key", None, 1),
    ]


def test_connected_components_handles_chain_star_and_isolated_nodes(spark):
    chain = list(range(200))
    star = list(range(200, 260))
    edges = [*zip(chain, chain[1:]), *((n, star[0]) for n in star), (260, 260)]
    components_df = connected_components(
        spark.range(262), spark.createDataFrame(edges, "x long, y long")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("id")).alias("members")
    )
    assert values(members_df, "members") == [chain, star, [260], [261]]


def random_links() -> list[tuple[int, int, int]]:
    rng = Random(3)
    edges = {(rng.randrange(60), rng.randrange(20, 70)) for _ in range(200)}
    rank_sink_edges = [(0, 70), (70, 71), (71, 70)]
    return [(*edge, rng.randint(1, 4)) for edge in sorted(edges) + rank_sink_edges]


@pytest.mark.parametrize(
    "links", [random_links(), [(0, 1, 2)]], ids=["with cycles", "one link"]
)
def test_page_rank_matches_exact_solution(spark, links):
    nodes = sorted({node for link in links for node in link[:2]})
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in links:
        transition_matrix[nodes.index(target), nodes.index(source)] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranks_df = page_rank(
        spark.createDataFrame(links, "source long, target long, weight long")
    )
    assert [score for _, score in values(ranks_df, "node", "score")] == pytest.approx(
        expected, rel=1e-7
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "settings", "expected"),
    [
        ("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, "hdfs:"),
        ("local[8]", {}, "/"),
    ],
)
def test_checkpoint_dir_uses_configured_path_or_new_local_dir(
    master, settings, expected
):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf=settings)
    ).startswith(expected)
