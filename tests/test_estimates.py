"""Test approximate aggregations against exact results."""

from __future__ import annotations

import pandas as pd
import pytest

from stumpline.definitions import load_sql_definitions
from stumpline.reports import estimates
from stumpline.schemas import DELIVERIES
from stumpline.sources.tables import Load
from tests.builders import to_dataframe, ball_row, document_fields, values
from tests.comparing import run_sql


@pytest.fixture(params=["archive", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    deliveries = pd.read_parquet(f"{data_dir}/deliveries.parquet")
    exact = {
        team: tuple(
            len(rows.groupby(keys))
            for keys in ("batter", "bowler", ["batter", "bowler"])
        )
        for team, rows in [*deliveries.groupby("country"), (None, deliveries)]
    }
    actual = {
        row[0]: row[1:]
        for row in values(estimates.approx_distinct_matchups(spark, data_dir))
    }
    assert actual == {
        team: pytest.approx(counts, rel=0.05) for team, counts in exact.items()
    }


def test_sketches_merge_across_incremental_loads(spark, warehouse):
    loads = [
        [ball_row(document_fields(1), batter="ab", bowler="c")],
        [
            ball_row(document_fields(2), batter="ab", bowler="c"),
            ball_row(document_fields(2), batter="a", bowler="bc"),
        ],
        [ball_row(document_fields(3), batter="ab", bowler="", country="Borealis")],
    ]
    for load_id, rows in enumerate(loads, start=1):
        estimates.store_matchup_sketches(
            warehouse, to_dataframe(spark, DELIVERIES, rows), Load(load_id)
        )
    assert values(estimates.estimate_matchups(warehouse)) == [
        ("Avalon", 2, 2, 2),
        ("Borealis", 1, 1, 1),
        (None, 2, 3, 3),
    ]


def test_par_scores_are_observed_values_within_rank_tolerance(spark, data_dir):
    balls = (
        run_sql(load_sql_definitions()["first_balls"], data_dir)
        .to_pandas()
        .query("innings_pos == 0")
    )
    over_scores = balls.groupby(["match_type", "match_id", "over_no"]).score.sum()
    running_totals = (
        over_scores.groupby("match_id").cumsum().groupby(["match_type", "over_no"])
    )
    par_scores = {
        row[:2]: row for row in estimates.approx_par_scores(spark, data_dir).collect()
    }
    assert par_scores.keys() == running_totals.groups.keys()
    for key, scores in running_totals:
        count = len(scores)
        assert par_scores[key].innings == count
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            ranked, tolerance = enumerate(sorted(scores), start=1), 0.01 * count + 1
            acceptable_scores = [
                score
                for rank, score in ranked
                if abs(rank - quantile * count) <= tolerance
            ]
            assert par_scores[key][name] in acceptable_scores
