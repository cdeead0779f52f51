"""Test the CLI end to end, from ingesting landing files to writing a report."""

from __future__ import annotations

import pytest

from stumpline.cli import REPORTS, build_parser, main
from stumpline.plans.revisions import CurrentMatches
from stumpline.sources.tables import Load
from stumpline.streaming import live_tables
from tests.builders import ball, innings, write_landing_file, record, values


def test_parser_resolves_every_report_name():
    parser = build_parser()
    for job in REPORTS:
        assert (
            parser.parse_args(["report", job.__name__.replace("_", "-"), "data"]).job
            is job
        )
    with pytest.raises(SystemExit):
        parser.parse_args(["report", "unknown", "data"])


def test_watch_rebuild_report_and_check(spark, warehouse, landing, tmp_path, capsys):
    root = warehouse.root.path

    def run_and_read_output(*command: str):
        output = str(tmp_path / command[0])
        main([*command, "--output", output], spark)
        return spark.read.parquet(output)

    unreconciled_ball = ball("A1", "A2", "B1", 1000) | {"extras": {"byes": 4}}
    write_landing_file(
        landing, "7.json", record(7, [innings("Avalon", [unreconciled_ball])])
    )
    main(["watch", str(landing), root, "--every", ""], spark)
    write_landing_file(landing, "6.json", record(7, []))
    main(["refresh", str(landing), root], spark)
    main(["rebuild", root], spark)
    assert values(warehouse.match_fact.read(), "match_id", "total_score_by_team_a") == [
        (7, 1000)
    ]

    main(["live", root, "--every", ""], spark)
    assert values(live_tables.scoreboard(warehouse).read(), "team", "score") == [
        ("Avalon", 1000)
    ]
    main(["merge-corrections", root], spark)
    assert values(CurrentMatches.of(warehouse).headers.read(), "stg_file_name") == [
        "7.json"
    ]

    main(["status", root], spark)
    assert "delivery_fact" in capsys.readouterr().out
    trace_df = run_and_read_output(
        "report", "match-trace-lookup", root, "--match-id", "7"
    )
    assert values(trace_df.where("runs > 0"), "stg_file_name", "player") == [
        ("7.json", "A1")
    ]

    invalid_player_df = spark.sql(
        "SELECT 1 AS player_id, 9 AS team_id, NULL AS player_name"
    )
    warehouse.player_dim.write(invalid_player_df, Load(9))
    assert values(run_and_read_output("check", root)) == [
        ("match_fact", "too_wide_total_score_by_team_a", 1),
        ("match_fact", "unreconciled_total_score", 1),
        ("player_dim", "duplicate_player_id", 2),
        ("player_dim", "missing_player_name", 1),
        ("player_dim", "orphan_team_id", 1),
    ]
