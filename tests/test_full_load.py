"""End-to-end tests on five synthetic matches and two malformed files, with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from stumpline.plans import dimensions
from stumpline.plans.end_to_end import full_load
from stumpline.plans.exports import export_deliveries, export_matches
from stumpline.plans.legacy import delivery_fact_as_written, match_fact_as_written
from stumpline.plans.star import StarIntegrityError, rebuild_star, control_totals
from stumpline.schemas import SIDE_MEASURE_DIGITS, side_column
from stumpline.warehouse import read_curated
from tests.builders import (
    ball,
    snapshot_mtimes,
    innings,
    write_landing_file,
    record,
    values,
)

CAUGHT_WICKET = {"player_out": "A1", "kind": "caught", "fielders": [{"name": "B1"}]}
TWO_WICKETS = [
    {"player_out": "B2", "kind": "run out"},
    {"player_out": "B1", "kind": "retired hurt"},
]

# Covers a delivery with two extra types, a delivery with two wickets, and two identical deliveries.
EVENTFUL_MATCH = record(
    1,
    [
        innings(
            "Avalon",
            [
                ball("A1", "A2", "B1", 4),
                ball("A1", "A2", "B1", 0, extras={"wides": 3}),
                ball("A1", "A2", "B1", 4, extras={"noballs": 1, "penalty": 5}),
            ],
            [
                ball("A1", "A2", "B2", 6),
                ball("A1", "A2", "B2", 0, wickets=[CAUGHT_WICKET]),
            ],
        ),
        innings(
            "Borealis",
            [
                ball("B1", "B2", "A2", 0),
                ball("B1", "B2", "A2", 0),
                ball("B1", "B2", "A2", 1, extras={}, wickets=[]),
                ball("B2", "B1", "A2", 0, extras={"legbyes": 2}, wickets=TWO_WICKETS),
            ],
        ),
    ],
    dates=["2023-01-01", "2023-01-02"],
    event={"name": "Harbour Cup", "match_number": 1, "stage": "Group"},
    outcome={"winner": "Avalon", "by": {"runs": 20}},
)
TIED_MATCH = record(
    2,
    [
        innings("Avalon", [ball("A1", "A2", "B1", 1)]),
        innings("Borealis", [ball("B1", "B2", "A2", 1)]),
    ],
    dates=["2023-01-02"],
    event={"name": "Harbour Cup", "stage": "Final"},
    toss={"winner": "Borealis", "decision": "field"},
    outcome={"result": "tie"},
)
MATCH_WITHOUT_CITY = record(
    3,
    [
        innings("Borealis", [ball("B1", "B2", "A2", 2)]),
        innings("Avalon", [ball("A1", "A2", "B1", 4)]),
    ],
    dates=["2023-01-04"],
    venue="Lake Ground",
    city=None,
    toss={"winner": "Avalon", "decision": "field"},
    outcome={"winner": "Avalon", "by": {"wickets": 1}},
)
MATCH_WITH_SHARED_PLAYER_NAME = record(
    4,
    [innings("Arcadia", [ball("A1", "C1", "B1", 6)])],
    match_type="ODM",
    dates=["2023-01-06"],
    city="Southport",
    teams=["Arcadia", "Borealis"],
    toss={"winner": "Arcadia", "decision": "bat"},
    outcome={"winner": "Arcadia"},
    players={"Arcadia": ["A1", "C1"], "Borealis": ["B1", "B2"]},
)
NO_RESULT_MATCH = record(
    5,
    [],
    dates=["2023-01-07"],
    venue="Lake Ground",
    city="",
    outcome={"result": "no result"},
)
FILES = {
    "m1.json": EVENTFUL_MATCH,
    "m2_3.json": [TIED_MATCH, MATCH_WITHOUT_CITY],
    "m4.json": MATCH_WITH_SHARED_PLAYER_NAME,
    "m5.json": NO_RESULT_MATCH,
    "truncated.json": b'{"meta": {',
    "no_innings.json": {"meta": {}, "info": {"match_type_number": 6}},
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    output = tmp_path_factory.mktemp("warehouse")
    for name, content in FILES.items():
        write_landing_file(landing, name, content)
    return full_load(spark, str(landing), str(output))


def side_measures(fact_df, side):
    return values(
        fact_df, "match_id", *(side_column(name, side) for name in SIDE_MEASURE_DIGITS)
    )


def test_row_counts_are_correct_and_fact_run_totals_reconcile(loaded):
    assert values(control_totals(loaded.all_tables)) == [
        ("date_dim", 7, None),
        ("deliveries", 16, None),
        ("delivery_fact", 16, 40),
        ("match_details", 5, None),
        ("match_fact", 5, 40),
        ("match_players", 20, None),
        ("match_raw", 5, None),
        ("match_type_dim", 2, None),
        ("player_dim", 6, None),
        ("team_dim", 3, None),
        ("venue_dim", 3, None),
    ]
    assert values(loaded.match_raw.rejects.read(), "reason") == [
        "bad_innings",
        "bad_json",
    ]
    assert loaded.curated_violations.read().isEmpty()


def test_match_details_derived_columns(loaded):
    columns = ("match_type_number", "match_stage", "match_result", "winner", "margin")
    assert values(loaded.match_details.read(), *columns, "toss_decision") == [
        (1, "1", "Result Declared", "Avalon", "20 runs", "Bat"),
        (2, "Final", "Tie", "NA", "NA", "Field"),
        (3, "NA", "Result Declared", "Avalon", "1 wickets", "Field"),
        (4, "NA", "Result Declared", "Arcadia", "NA", "Bat"),
        (5, "NA", "No Result", "NA", "NA", "Bat"),
    ]


def test_date_dim_first_row_has_sunday_attributes(loaded):
    first_day = (1, date(2023, 1, 1), 1, 1, 2023, 1, 7, 1, 1, "Sun", True)
    assert values(loaded.date_dim.rows())[0] == first_day


def test_measures_count_each_delivery_and_wicket_once(loaded):
    fact_df = loaded.match_fact.read()
    assert side_measures(fact_df, "a") == [
        (1, 2, 5, 2, 9, 2, 1, 23, 1),
        (2, 1, 1, 0, 0, 0, 0, 1, 0),
        (3, 1, 1, 0, 0, 1, 0, 4, 0),
        (4, 1, 1, 0, 0, 0, 1, 6, 0),
        (5, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert side_measures(fact_df, "b") == [
        (1, 1, 4, 1, 2, 0, 0, 3, 2),
        (2, 1, 1, 0, 0, 0, 0, 1, 0),
        (3, 1, 1, 0, 0, 0, 0, 2, 0),
        (4, 0, 0, 0, 0, 0, 0, 0, 0),
        (5, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_legacy_facts_drop_matches_and_double_count(spark, loaded):
    fact_df = match_fact_as_written(spark, loaded.root.path)
    assert side_measures(fact_df, "a") == [
        (1, 2, 6, 15, 3, 3, 1, 27, 1),
        (4, 1, 1, 0, 0, 0, 1, None, 0),
    ]
    assert side_measures(fact_df, "b") == [
        (1, 1, 5, 2, 4, 0, 0, 5, 2),
        (4, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    deliveries_df = delivery_fact_as_written(spark, loaded.root.path)
    assert values(deliveries_df.groupBy("match_id").count()) == [(1, 17), (4, 2)]


def test_export_overwrites_previous_export(loaded):
    export_matches(loaded)
    assert values(export_matches(loaded), "match_id", "day_name", "city", "winner") == [
        (1, "Sun", "Northport", "Avalon"),
        (2, "Mon", "Northport", None),
        (3, "Wed", None, "Avalon"),
        (4, "Fri", "Southport", "Arcadia"),
        (5, "Sat", None, None),
    ]


def test_same_name_players_on_different_teams_get_distinct_keys(loaded):
    batters_df = loaded.delivery_fact.read().where(
        "match_id IN (2, 4) AND innings_pos = 0"
    )
    assert values(batters_df, "match_id", "batter_id") == [(2, 3), (4, 1)]
    export_df = export_deliveries(loaded).where("match_id = 4")
    assert values(export_df, "team", "batter", "bowler_team") == [
        ("Arcadia", "A1", "Borealis")
    ]


def test_rebuild_with_duplicate_keys_leaves_star_schema_unchanged(
    spark, loaded, monkeypatch
):
    monkeypatch.setattr(dimensions, "number_rows", give_everyone_one_id)
    mtimes_before = snapshot_mtimes(loaded.match_fact.layer.path)
    with pytest.raises(StarIntegrityError, match="duplicate"):
        rebuild_star(loaded, read_curated(spark, loaded.root.path))
    assert snapshot_mtimes(loaded.match_fact.layer.path) == mtimes_before


def give_everyone_one_id(rows, order, name, after):
    return rows.selectExpr("*", f"1L AS {name}"), 1
