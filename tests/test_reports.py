"""Tests for the cricket rules in the reports, using matches small enough to score by hand."""

from __future__ import annotations

from datetime import date

import pytest

from stumpline.quality.scoring_audits import over_gap_audit, resent_match_diff
from stumpline.reports import batting, bowling, innings, squads, teams
from tests.builders import (
    ball_row,
    header_row,
    document_fields,
    roster_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def one_innings(tmp_path_factory) -> str:
    """Write one innings and a corrected resend of the match, and return the data directory.

    The innings has a maiden over with leg byes, then an over with extras and two wickets.
    """
    original_doc = document_fields(1)
    resent_doc = document_fields(1, "again.json", 2011)
    maiden_over = [ball_row(original_doc, 0, n) for n in range(5)]
    maiden_over.append(
        ball_row(original_doc, 0, 5, extras=2, extra_type="legbyes", extra_runs=2)
    )
    over_fields = original_doc | {"bowler": "B2", "over_no": 4}
    second_over = [
        ball_row(
            over_fields, 1, 0, runs=4, extras=6, extra_type="noballs", extra_runs=1
        ),
        ball_row(
            over_fields,
            1,
            0,
            runs=4,
            extras=6,
            extra_type="penalty",
            extra_runs=5,
            extra_pos=1,
        ),
        ball_row(over_fields, 1, 1, runs=1, player_out="A2", player_out_kind="run out"),
        ball_row(
            over_fields,
            1,
            2,
            non_striker="A0",
            player_out="A1",
            player_out_kind="bowled",
        ),
        ball_row(over_fields, 1, 3, batter="A3", non_striker="A0", runs=6),
    ]
    corrected_balls = [
        ball_row(resent_doc, 0, 0),
        ball_row(resent_doc, 0, 1, runs=None),
        ball_row(resent_doc, 0, 9),
    ]
    return write_tables(
        tmp_path_factory.mktemp("innings"),
        match_details=[header_row(original_doc), header_row(resent_doc, city=None)],
        deliveries=maiden_over + second_over * 2 + corrected_balls,
    )


def test_scorecard_lists_batters_in_batting_order(spark, one_innings):
    scorecard = batting.batting_scorecard(spark, one_innings)
    assert values(scorecard, "batting_order", "player", "balls", "runs", "how_out") == [
        (1, "A1", 9, 5, "bowled"),
        (2, "A2", 0, 0, "run out"),
        (3, "A0", 0, 0, "not out"),
        (4, "A3", 1, 6, "not out"),
    ]


def test_bowling_figures_include_no_balls_but_exclude_leg_byes_and_run_outs(
    spark, one_innings
):
    figures = bowling.bowling_figures(spark, one_innings).drop(
        "match_id", "innings_pos"
    )
    assert values(figures) == [("B1", 6, 1, 0, 0, 0.0), ("B2", 3, 0, 12, 1, 24.0)]


def test_partnerships_sum_to_innings_score(spark, one_innings):
    assert values(
        innings.partnerships(spark, one_innings).drop("match_id", "innings_pos")
    ) == [
        (1, "A1", "A2", 8, 13, 13, False),
        (2, "A0", "A1", 1, 0, 13, False),
        (3, "A0", "A3", 1, 6, 19, True),
    ]


def test_skipped_over_numbers_form_one_gap(spark, one_innings):
    assert values(over_gap_audit(spark, one_innings)) == [("1.json", 1, 0, 2, 3)]


def test_resent_match_diff_compares_deliveries_by_position(spark, one_innings):
    expected = (1, 2, "1.json", "again.json", 1, 8, 1, 1, True)
    assert values(resent_match_diff(spark, one_innings)) == [expected]


def test_tie_ends_win_streak_and_same_day_matches_are_ordered_by_id(spark, tmp_path):
    winners = ["Avalon"] * 3 + ["NA"] + ["Avalon"] * 2 + ["Borealis"] * 4
    headers = [
        header_row(document_fields(n), winner=winner)
        for n, winner in enumerate(winners, start=1)
    ]
    streaks = teams.team_win_streaks(
        spark, write_tables(tmp_path, match_details=headers)
    )
    assert values(streaks.drop("start_date", "end_date")) == [
        ("Avalon", 1, 3, 3, False),
        ("Borealis", 7, 10, 4, True),
    ]


def test_equal_run_rates_share_rank_and_nulls_rank_last(spark, tmp_path):
    # Both winners lead by 0.2 runs per ball, but floating-point rounding would break the tie.
    runs_from_ten_balls = [{"A": 3, "B": 1}, {"C": 2, "D": 0}, {"E": None, "F": None}]
    headers, balls = [], []
    for match_id, runs_by_team in enumerate(runs_from_ten_balls):
        winner, loser = runs_by_team
        result = {"first_team": winner, "second_team": loser, "winner": winner}
        headers.append(
            header_row(
                document_fields(match_id), event_name="Cup", season="2010", **result
            )
        )
        balls += [
            ball_row(
                document_fields(match_id),
                0,
                n,
                innings_pos=position,
                country=team,
                runs=int(n < runs),
            )
            for position, (team, runs) in enumerate(runs_by_team.items())
            for n in range(0 if runs is None else 10)
        ]
    data_dir = write_tables(tmp_path, match_details=headers, deliveries=balls)
    rank_by_team = dict(values(teams.event_standings(spark, data_dir), "team", "place"))
    assert rank_by_team == {"A": 1, "C": 1, "E": 3, "B": 4, "D": 4, "F": 6}


def test_top_teammates_and_lineup_changes(spark, tmp_path):
    lineups = ["abc", "bcd", "ae", "f"]
    headers = [
        header_row(document_fields(-n), event_date=date(2010, 1, 1 + n))
        for n in range(len(lineups))
    ]
    roster = [
        row
        for n, names in enumerate(lineups)
        for row in roster_rows(document_fields(-n), "A", *names)
    ]
    data_dir = write_tables(tmp_path, match_details=headers, match_players=roster)

    players = squads.player_appearances(spark, data_dir)
    assert values(players, "player_name", "top_teammate", "matches_together") == [
        ("a", "b", 1),
        ("b", "c", 2),
        ("c", "b", 2),
        ("d", "b", 1),
        ("e", "a", 1),
        ("f", None, 0),
    ]
    assert values(squads.lineup_changes(spark, data_dir).drop("team")) == [
        (-3, -2, 0, 1, 2, 1),
        (-2, -1, 0, 2, 3, 1),
        (-1, 0, 2, 1, 1, 1),
        (0, None, 0, 3, 0, 3),
    ]
