"""Test ratings against Python reference implementations and trained models on held-out matches."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from stumpline.definitions import load_sql_definitions
from stumpline.models import forecasts
from stumpline.models.identity import player_identity_resolution
from stumpline.models.networks import dismissal_network_rank
from stumpline.models.ratings import opponent_adjusted_scoring, team_ratings_by_year
from stumpline.models.styles import batter_style_clusters
from tests.builders import (
    ball_row,
    header_row,
    document_fields,
    roster_rows,
    values,
    write_tables,
)
from tests.comparing import run_sql

FORECASTS = {
    forecasts.chase_win_probability: "win_probability",
    forecasts.first_innings_forecast: "forecast",
    forecasts.boundary_chance_model: "probability",
}


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql_definitions()[name], data_dir).to_pandas()


@pytest.mark.parametrize("folder", ["archive", "awkward_data"])
def test_team_ratings_match_reference_elo(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sides = run_reference_sql("team_sides", data_dir).dropna(subset="event_date")
    sides = sides[sides.outcome != "undecided"]
    outcome_points = {"won": 1, "tied": 0.5, "lost": 0}
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year, year_matches in sides.groupby(sides.event_date.map(lambda day: day.year)):
        start_ratings = ratings.copy()
        for team, team_matches in year_matches.groupby("team"):
            rating_diff = team_matches.opponent.map(start_ratings) - start_ratings[team]
            gain = (
                team_matches.outcome.map(outcome_points)
                - 1 / (1 + 10 ** (rating_diff / 400))
            ).sum()
            ratings[team] += 32 * gain / max(1, len(team_matches) / 10)
            expected[team, year, len(team_matches)] = ratings[team]
    actual = {
        row[:3]: row.rating for row in team_ratings_by_year(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_adjusted_scoring_matches_reference_backfitting(spark, awkward_data):
    balls = run_reference_sql("first_balls", awkward_data).dropna(subset="runs")
    mean = balls.runs.mean()
    effect = {"batter": 0.0, "bowler": 0.0}
    for _ in range(10):
        for role, other_role in (("batter", "bowler"), ("bowler", "batter")):
            residuals = (balls.runs - mean - effect[other_role]).groupby(balls[role])
            effect[role] = residuals.transform("sum") / (
                residuals.transform("size") + 60
            )
    expected = {
        (role, player): 100 * (mean + value)
        for role in effect
        for player, value in zip(balls[role], effect[role], strict=True)
    }
    rows = opponent_adjusted_scoring(spark, awkward_data).collect()
    assert {row[:2]: row.adjusted_rate for row in rows} == pytest.approx(
        expected, rel=1e-10
    )
    for row in rows:
        player_runs = balls.runs[balls[row.role] == row.player]
        assert (row.balls, row.raw_rate) == (
            len(player_runs),
            pytest.approx(100 * player_runs.mean()),
        )


def test_dismissal_scores_satisfy_page_rank_equation(spark, awkward_data):
    wickets = run_reference_sql("first_wickets", awkward_data)
    wickets = wickets.query("by_bowler == True and bowler != player_out")
    players = dismissal_network_rank(spark, awkward_data).toPandas().set_index("player")
    contributions = wickets.player_out.map(players.score / players.times_out)
    incoming_rank = (
        contributions.groupby(wickets.bowler).sum().reindex(players.index, fill_value=0)
    )
    incoming_rank += players.score[players.times_out == 0].sum() / len(players)
    expected = 0.15 / len(players) + 0.85 * incoming_rank
    assert list(players.score) == pytest.approx(list(expected), rel=1e-7)
    assert players.wickets_taken.sum() == players.times_out.sum() == len(wickets)


def test_chase_probabilities_beat_constant_baseline(spark, archive):
    overs = forecasts.chase_win_probability(spark, archive).toPandas()
    assert overs.win_probability.between(0, 1).all()
    assert ((overs.win_probability - overs.won) ** 2).mean() < 0.6 * overs.won.var(
        ddof=0
    )


def test_score_forecasts_beat_run_rate_baseline(spark, archive):
    scheduled_overs = run_reference_sql("first_headers", archive)[["match_id", "overs"]]
    overs = (
        forecasts.first_innings_forecast(spark, archive)
        .toPandas()
        .merge(scheduled_overs)
    )
    run_rate_baseline = overs.score_so_far * overs.overs / (overs.over_pos + 1)
    assert (overs.forecast >= overs.score_so_far).all()
    mae = (overs.forecast - overs.final_score).abs().mean()
    assert mae < 0.85 * (run_rate_baseline - overs.final_score).abs().mean()


def test_boundary_probabilities_meet_auc_and_calibration_thresholds(spark, archive):
    balls = forecasts.boundary_chance_model(spark, archive).toPandas()
    n_pos = balls.is_boundary.sum()
    n_neg = (~balls.is_boundary).sum()
    positive_rank_sum = balls.probability.rank()[balls.is_boundary].sum()
    assert (positive_rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) > 0.59
    assert balls.probability.mean() == pytest.approx(balls.is_boundary.mean(), rel=0.15)


def test_forecast_rows_have_expected_match_states_and_labels(spark, awkward_data):
    balls = run_reference_sql("first_balls", awkward_data).dropna(
        subset=["event_date", "overs"]
    )
    balls = balls[balls.event_date >= date(2012, 1, 1)]
    chase_rows, first_innings_rows = [], []
    for match_id, match in balls.groupby("match_id"):
        first_innings = match[match.innings_pos == 0]
        second_innings = match[match.innings_pos == 1]
        result, total = match.match_result.iloc[0], first_innings.score.sum()
        if result in ("Result Declared", "Tie"):
            running_score = first_innings.groupby("over_pos").score.sum().cumsum()
            first_innings_rows += [
                (match_id, over, score, total) for over, score in running_score.items()
            ]
        if result == "Result Declared" and len(first_innings):
            running_score = second_innings.groupby("over_pos").score.sum().cumsum()
            won = (second_innings.country == second_innings.winner).any()
            chase_rows += [
                (match_id, over, total + 1 - score, won)
                for over, score in running_score.items()
            ]
    ball_keys = balls[["match_id", "innings_pos", "over_pos", "ball_pos"]]
    boundary_rows = ball_keys.assign(hit=balls.runs.isin([4, 6])).itertuples(
        index=False, name=None
    )

    for model, expected in zip(
        FORECASTS, (chase_rows, first_innings_rows, boundary_rows), strict=True
    ):
        rows = values(model(spark, awkward_data, held_out_from="2012-01-01"))
        assert [row[:-1] for row in rows] == sorted(expected)
        assert pd.Series([row[-1] for row in rows]).notna().all()


@pytest.mark.parametrize("model", FORECASTS)
def test_forecasts_do_not_leak_future_data(spark, sample_data, tmp_path, model):
    original_dir = sample_data / "sf0.001"
    headers, balls = (
        pq.read_table(Path(original_dir, f"{name}.parquet")).to_pylist()
        for name in ("match_details", "deliveries")
    )
    before = model(spark, str(original_dir)).toPandas()
    match_id = before.match_id.min()
    innings = int(model is forecasts.chase_win_probability)
    for row in headers:
        if row["match_type_number"] == match_id:
            row.update(winner="Nobody", margin="1 runs")
    for row in balls:
        is_after_cutoff = (row["innings_pos"], row["over_pos"]) > (innings, 4)
        if row["match_type_number"] == match_id and is_after_cutoff:
            row.update(runs=6, player_out=None)
    after = model(
        spark, write_tables(tmp_path, match_details=headers, deliveries=balls)
    ).toPandas()

    def get_early_predictions(predictions: pd.DataFrame) -> list[float]:
        is_early = (predictions.over_pos <= 4) & (
            predictions.get("innings_pos", innings) == innings
        )
        return sorted(
            predictions[is_early & (predictions.match_id == match_id)][FORECASTS[model]]
        )

    assert get_early_predictions(before)
    assert get_early_predictions(after) == pytest.approx(
        get_early_predictions(before), rel=1e-4
    )


@pytest.mark.parametrize("model", [*FORECASTS, batter_style_clusters])
@pytest.mark.parametrize(
    "years", [[2020], [2010, 2020]], ids=["no history", "one dull match"]
)
def test_models_handle_minimal_training_data(spark, tmp_path, model, years):
    headers = [
        header_row(document_fields(year), event_date=date(year, 1, 1)) for year in years
    ]
    balls = [
        ball_row(document_fields(year), n // 6, n % 6, innings_pos=innings)
        for year in years
        for innings in (0, 1)
        for n in range(60)
    ]
    result = model(
        spark, write_tables(tmp_path, match_details=headers, deliveries=balls)
    ).toPandas()
    assert len(result) and result.notna().all(axis=None)


def test_style_clusters_explain_at_least_half_of_variance(spark, archive):
    batters = (
        batter_style_clusters(spark, archive).toPandas().set_index(["team", "batter"])
    )
    features = batters.drop(columns="style")
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(batters["style"]).transform("mean")
    assert sorted(batters["style"].unique()) == [0, 1, 2, 3]
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()

    runs_by_batter = (
        run_reference_sql("first_balls", archive)
        .dropna(subset="runs")
        .groupby(["country", "batter"])
        .runs
    )
    expected_four_share = runs_by_batter.agg(lambda runs: (runs == 4).mean())[
        runs_by_batter.size() >= 120
    ]
    assert batters.four_share.to_dict() == pytest.approx(expected_four_share.to_dict())


def test_identity_resolution_merges_name_variants_and_transfers_but_not_namesakes(
    spark, tmp_path
):
    people = [
        [
            ("Avalon", "A Ōtaki", 2001),
            ("Avalon", "a. otaki ", 2003),
            ("Borealis", "A Otaki", 2004),
        ],
        # Two players with the same name and overlapping careers.
        [("Avalon", "B Moss", 2001), ("Avalon", "B Moss", 2005)],
        [("Borealis", "B Moss", 2003)],
        # Two players with the same name, a decade apart.
        [("Avalon", "C Reed", 2001)],
        [("Borealis", "C Reed", 2011)],
        # An ambiguous match: the last player could be either of the first two.
        [("Avalon", "D Vale", 2001)],
        [("Borealis", "D Vale", 2001)],
        [("Dunmore", "D Vale", 2002)],
        # One player with two transfers.
        [
            ("Avalon", "E Fox", 2001),
            ("Borealis", "E Fox", 2003),
            ("Dunmore", "E Fox", 2004),
        ],
        [("Dunmore Women", "E Fox", 2005)],
    ]
    headers, roster = [], []
    for match_id, (team, name, year) in enumerate(
        appearance for person in people for appearance in person
    ):
        gender = "female" if team.endswith("Women") else "male"
        headers.append(
            header_row(
                document_fields(match_id), event_date=date(year, 1, 1), gender=gender
            )
        )
        roster += roster_rows(document_fields(match_id), team, name)
    data_dir = write_tables(tmp_path, match_details=headers, match_players=roster)

    actual = defaultdict(set)
    for row in player_identity_resolution(spark, data_dir).collect():
        actual[row.person_id].add((row.team, row.player_name))
    expected = [{appearance[:2] for appearance in person} for person in people]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_identity_resolution_separates_different_name_tokens_and_undated_opponents(
    spark, tmp_path
):
    team_mates = ["A Shah", "AS Hah", "S Ali", "Sali"]
    headers = [
        header_row(document_fields(n), event_date=date(2001 + n, 1, 1))
        for n in range(3)
    ]
    headers.append(header_row(document_fields(3), event_date=None))
    roster = [
        *roster_rows(document_fields(0), "Avalon", "K Bral", *team_mates),
        *roster_rows(document_fields(1), "Borealis", "K Bral"),
        *roster_rows(document_fields(2), "Dunmore", "K Bral"),
        *roster_rows(document_fields(3), "Avalon", "K Bral", "A. S. Hah"),
        *roster_rows(document_fields(3), "Dunmore", "K Bral"),
    ]
    data_dir = write_tables(tmp_path, match_details=headers, match_players=roster)
    resolved = player_identity_resolution(spark, data_dir).collect()
    person_ids = {(row.team, row.player_name): row.person_id for row in resolved}
    assert person_ids.pop(("Avalon", "A. S. Hah")) == person_ids["Avalon", "AS Hah"]
    assert len(set(person_ids.values())) == len(person_ids) == 7
