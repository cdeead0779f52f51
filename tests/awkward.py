"""Generate a synthetic data folder with a high rate of edge cases.

The JSON it contains is intentionally corrupted.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.builders import ball, innings, record, roster_rows, write_tables

_TEAMS = ["Avalon", "Avalon", "Avalon", "Borealis", "Borealis", "Cæsia", "Dunmore"]
_MISSPELLED_TEAMS = ["AVALON", "Borealis "]
_PLAYER_NAMES = [
    "A Reed",
    "B Moss",
    "C Ōtaki",
    "D O'Hara",
    "a reed",
    "B Moss ",
    "E 𝒱ale",
    "None",
]
_DISMISSAL_KINDS = [
    "bowled",
    "caught",
    "caught",
    "caught and bowled",
    "stumped",
    "run out",
    "retired hurt",
]
_FIELDERS = [
    '[{"name":"A Reed"},{"name":"A\\u0020Reed"},{"name":"B Moss","substitute":true}]',
    '[{"name":""},{"name":7},{"substitute":true},"B Moss",{"name":"C Ōtaki"}]',
    '{"name":"A Reed"}',
    '[{"name":"A Reed"}] and more',
    "[]",
    None,
]
_INVALID_VALUES = [
    None,
    "",
    "null",
    "\\n",
    "12",
    " 3",
    "four",
    2.5,
    True,
    [],
    {},
    ["x"],
    10**19,
]


def _inject_nulls(rng: Random, values: dict, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in values.items()
    }


def _random_header(rng: Random, teams: list[str]) -> dict:
    choose = rng.choice
    values = {
        "event_name": choose(["Harbour Cup", "Harbour Cup", "Lake Shield"]),
        "event_date": date(2011, 12, 25)
        + timedelta(choose([0, 0, 3, 9, 40, 66, 400, -300])),
        "match_type": choose(["ODI", "ODI", "T20"]),
        "season": choose(["2011/12", "2012"]),
        "overs": choose([50, 20]),
        "city": choose(["Northport", "Northport", "Southport"]),
        "venue": choose(
            ["North Oval", "north oval ", "North Oval, Northport", "Lake Ground"]
        ),
        "first_team": teams[0],
        "second_team": choose([teams[1]] * 20 + _MISSPELLED_TEAMS),
        "match_result": choose(
            ["Result Declared", "Result Declared", "Tie", "No Result"]
        ),
        "winner": choose([min(teams)] * 6 + [max(teams), "NA"]),
        "margin": choose(
            ["12 runs", "9 wickets", "10 wickets", "007 runs", "NA", "3 runs\n"]
        ),
        "toss_winner": choose(teams * 10 + _MISSPELLED_TEAMS),
        "toss_decision": choose(["Bat", "Field"]),
    }
    return _inject_nulls(rng, values, 0.04)


def _random_ball_rows(rng: Random, batters: list[str]) -> list[dict]:
    choose = rng.choice
    extras = rng.sample(
        ["byes", "noballs", "wides", "fine"], choose([0, 0, 0, 0, 1, 2])
    )
    wickets = rng.choices(_PLAYER_NAMES, k=choose([0] * 10 + [1, 1, 2]))
    runs = choose([0, 0, 0, 1, 4, 6, 6, 45, 70, -1])
    total_error = choose([0] * 9 + [1])
    run_counts = {
        "runs": runs,
        "extras": len(extras),
        "total": runs + len(extras) + total_error,
    }
    players = {"batter": choose(batters), "non_striker": choose(batters)}
    rows = []
    for (extra_pos, extra), (wicket_pos, player_out) in product(
        enumerate(extras or [None]), enumerate(wickets or [None])
    ):
        values = run_counts | {
            "extra_type": extra,
            "extra_runs": extra and 1,
            "player_out": player_out,
            "player_out_kind": player_out
            and choose([*_DISMISSAL_KINDS, "é" * 255, "x" * 255 + " "]),
            "player_out_fielders": player_out and choose(_FIELDERS),
        }
        positions = {"extra_pos": extra_pos, "wicket_pos": wicket_pos}
        rows.append(_inject_nulls(rng, values, 0.05) | players | positions)
    return rows


def _random_match_deliveries(rng: Random, teams: list[str]) -> list[dict]:
    rows = []
    for innings_pos in rng.choice([[], [0], [1], [0, 1], [0, 1], [0, 1], [0, 1, 2, 3]]):
        batters = rng.sample(_PLAYER_NAMES, 3)
        batting_teams = [teams[innings_pos % 2]] * 30 + _MISSPELLED_TEAMS + ["Dunmore"]
        for over_pos in rng.sample([0, 1, 2, 7, 8, 15, 41, 130], 4):
            over = {
                "innings_pos": innings_pos,
                "over_pos": over_pos,
                "over_no": over_pos + rng.choice([1, 1, 1, 1, 2, -2]),
                "country": rng.choice(batting_teams),
                "bowler": rng.choice(_PLAYER_NAMES),
            }
            maiden_overrides = (
                {"runs": 0, "extra_type": None} if rng.random() < 0.1 else {}
            )
            for ball_pos in range(rng.choice([1, 6, 6, 10])):
                shared_fields = over | maiden_overrides | {"ball_pos": ball_pos}
                rows += [row | shared_fields for row in _random_ball_rows(rng, batters)]
    return rows


def _random_curated_tables(rng: Random) -> dict[str, list[dict]]:
    tables = {"match_details": [], "match_players": [], "deliveries": []}
    for index in range(70):
        match_id = rng.choice(
            [None, 3813, 3813, 3800 + index // 2] + [3800 + index] * 9
        )
        file_index = index // 2
        document = {
            "match_type_number": match_id,
            "stg_file_name": f"json/{file_index} (copy).json",
            "stg_file_row_number": index % 2 + 1,
            "stg_file_hashkey": f"key {file_index % 20}",
            "stg_modified_ts": datetime(2009 + file_index % 6, 1, 1),
        }
        teams = rng.sample(_TEAMS, 2)
        rows_by_table = {"match_details": [_random_header(rng, teams)]}
        if match_id is not None:
            rows_by_table["deliveries"] = _random_match_deliveries(rng, teams)
            rows_by_table["match_players"] = []
            for team in teams:
                players = rng.choices(_PLAYER_NAMES, k=index % 7)
                rows_by_table["match_players"] += roster_rows(
                    {}, team, f"Debutant {index}", *players
                )
        for name, rows in rows_by_table.items():
            copies = rng.choice([0] + [1] * 12 + [2, 3])
            tables[name] += [document | row for row in rows] * copies
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
    return tables


def _corrupt(rng: Random, value, corruption_rate: float):
    if rng.random() < corruption_rate:
        return rng.choice(_INVALID_VALUES)
    if isinstance(value, dict):
        retained_keys = (key for key in value if rng.random() > corruption_rate / 2)
        return {
            key: _corrupt(rng, value[key], corruption_rate) for key in retained_keys
        }
    if isinstance(value, list):
        return [_corrupt(rng, item, corruption_rate) for item in value]
    return value


def _random_document(rng: Random, index: int) -> dict:
    wicket = {"player_out": "A1", "kind": "caught", "fielders": [{"name": "C Ōtaki"}]}
    over = [
        ball("A1", "A2", "B1", 4),
        ball("A1", "A2", "B1", 4),
        ball(
            "A1",
            "A2",
            "B1",
            1,
            extras={"penalty": 5, "noballs": 1},
            wickets=[wicket, wicket],
        ),
        ball("A2", "A1", "B1", 0, extras={}, wickets=[]),
    ]
    # Some opponents have a roster only in another document.
    opponent = f"Club {index % 20}"
    roster_team = f"Club {index * 3 % 19}"
    return record(
        rng.choice([index, str(index), index // 2]),
        [innings("Avalon", over, [], over), innings(opponent, over)],
        teams=["Avalon", opponent],
        players={"Avalon": ["A1", "A2"], roster_team: ["B1", "B1"]},
        dates=[
            rng.choice(["2020-02-29", "2021-02-29", "2021", "2021-3-4", "2021-03-04"])
        ],
        season=rng.choice([2020, "2020/21"]),
        overs=rng.choice([50, "20", "unlimited", 2**40]),
        event={
            "name": "Harbour Cup",
            "match_number": rng.choice([3, None]),
            "stage": "Final",
        },
        toss={
            "winner": "Avalon",
            "decision": rng.choice(["bat", "FIELD", "bat FIRST"]),
        },
        outcome=rng.choice(
            [
                {"winner": "Avalon", "by": {"runs": 20}},
                {"winner": f"Club {index % 7}", "by": {"wickets": "1"}},
                *({"result": result} for result in ("tie", "no result", "TIE", "draw")),
            ]
        ),
        Gender="male",
        **{"event.name": "a key with a dot"},
    )


def _random_json_tables(rng: Random) -> dict[str, list[dict]]:
    raw_rows = []
    file_texts = ["", " ", "[]", '{"meta": {', "7", "{} {}", "<html></html>"]
    modified_ts = datetime(2021, 3, 4)
    for index in range(60):
        document = _random_document(rng, index)
        corruption_rate = rng.choice([0, 0.02, 0.1])
        json_columns = {
            name: json.dumps(_corrupt(rng, document[name], corruption_rate))
            for name in document
        }
        lineage = {
            "stg_file_name": f"{index}.json",
            "stg_file_row_number": 1,
            "stg_file_hashkey": "key",
            "stg_modified_ts": modified_ts,
        }
        raw_rows += [lineage | json_columns] * rng.choice([1, 1, 1, 2])
        file_texts.append(
            json.dumps(
                _corrupt(rng, rng.choice([document, [document] * 3]), corruption_rate)
            )
        )
    file_rows = [
        {
            "file_name": f"{index + 40}.json",
            "file_text": text,
            "modified_ts": datetime(2005 + index * 7 % 17, 3, 9, 2, 30),
            "landed_ts": datetime(2006 + index * 5 % 16, 1, 1),
        }
        for index, text in enumerate(file_texts)
    ]
    return {"match_raw": raw_rows, "landed_files": file_rows}


def write(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return write_tables(
        folder,
        **_random_curated_tables(rng),
        **_random_json_tables(rng),
        stored_teams=[
            {"team_id": 7, "team_name": "Borealis"},
            {"team_id": 3, "team_name": "Gone"},
        ],
        stored_venues=[
            {"venue_id": 9, "venue_name": "Lake Ground", "city": None},
            {"venue_id": 4, "venue_name": "North Oval", "city": "Northport"},
        ],
        stored_players=[
            {"player_id": 5, "team_id": 7, "player_name": "A Reed"},
            {"player_id": 11, "team_id": 8, "player_name": "B Moss"},
        ],
    )
