"""Test data builders for rows, documents and files. All matches and names in the tests are fictional."""

from __future__ import annotations

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stumpline import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INPUT_TABLES = (
    schemas.LANDED_FILES,
    schemas.MATCH_RAW,
    schemas.MATCH_DETAILS,
    schemas.MATCH_PLAYERS,
    schemas.DELIVERIES,
    schemas.STORED_TEAMS,
    schemas.STORED_VENUES,
    schemas.STORED_PLAYERS,
)


def document_fields(
    match_id: int | None, file: str | None = None, year: int = 2010
) -> dict:
    """Return the match id and lineage columns shared by all curated rows of a document."""
    file_name = file or f"{match_id}.json"
    return {
        "match_type_number": match_id,
        "stg_file_name": file_name,
        "stg_file_row_number": 1,
        "stg_file_hashkey": f"key of {file_name}",
        "stg_modified_ts": datetime(year, 6, 1),
    }


def header_row(document: dict, **values) -> dict:
    defaults = {
        "event_date": date(2010, 5, 1),
        "match_type": "ODI",
        "overs": 50,
        "venue": "North Oval",
        "city": "Northport",
        "gender": "male",
        "first_team": "Avalon",
        "second_team": "Borealis",
        "match_result": "Result Declared",
        "winner": "Avalon",
        "toss_winner": "Avalon",
        "toss_decision": "Bat",
    }
    return defaults | document | values


def roster_rows(document: dict, team: str, *player_names: str) -> list[dict]:
    return [document | {"country": team, "player_name": name} for name in player_names]


def ball_row(document: dict, over_pos: int = 0, ball_pos: int = 0, **values) -> dict:
    defaults = {
        **dict.fromkeys(
            ("innings_pos", "extra_pos", "wicket_pos", "runs", "extras", "total"), 0
        ),
        **{"over_pos": over_pos, "ball_pos": ball_pos, "over_no": over_pos + 1},
        **{"country": "Avalon", "batter": "A1", "non_striker": "A2", "bowler": "B1"},
    }
    return defaults | document | values


def to_arrow_table(spec: schemas.TableSpec, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def to_dataframe(
    spark: SparkSession, spec: schemas.TableSpec, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows), spec.ddl)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for spec in _INPUT_TABLES:
        pq.write_table(
            to_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def ball(batter: str, non_striker: str, bowler: str, runs: int, **fields) -> dict:
    """Build one delivery for a JSON match document."""
    extras = sum(fields.get("extras", {}).values())
    run_counts = {"batter": runs, "extras": extras, "total": runs + extras}
    return {
        "batter": batter,
        "non_striker": non_striker,
        "bowler": bowler,
        "runs": run_counts,
        **fields,
    }


def innings(team: str, *overs: list[dict]) -> dict:
    return {
        "team": team,
        "overs": [{"over": n, "deliveries": o} for n, o in enumerate(overs)],
    }


def record(match_id, played: list[dict] | None = None, **info) -> dict:
    """Build a valid JSON match document. ``played`` defaults to one Avalon innings with a single four."""
    defaults = {
        "match_type_number": match_id,
        "match_type": "ODI",
        "dates": ["2023-01-01"],
        "venue": "North Oval",
        "city": "Northport",
        "teams": ["Avalon", "Borealis"],
        "toss": {"winner": "Avalon", "decision": "bat"},
        "outcome": {"winner": "Avalon"},
        "players": {"Avalon": ["A1", "A2"], "Borealis": ["B1", "B2"]},
    }
    if played is None:
        played = [innings("Avalon", [ball("A1", "A2", "B1", 4)])]
    return {"meta": {}, "info": defaults | info, "innings": played}


def write_landing_file(
    folder: Path, name: str, content, modified: datetime = datetime(2023, 2, 1)
) -> None:
    """Write a file to a landing folder. Content other than bytes is serialized as JSON."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else json.dumps(content).encode()
    )
    mtime = modified.replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def snapshot_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map every file and subfolder to its modification time, for asserting that nothing was written."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as scalars if only one column is named. Nulls sort last."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
