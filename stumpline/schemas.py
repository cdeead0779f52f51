"""Table definitions: columns, keys, not-null constraints and width limits.

Parquet does not enforce any of these. Writes cast to the declared types, and
``operators.constraints`` builds validation checks from the remaining declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``foreign_keys`` maps a column to the name of the table whose primary key it
    references. ``widths`` sets the maximum characters for strings and digits for integers.
    ``options`` are passed to the Parquet writer.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select the declared columns by name and cast them to their types."""
        return [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]


def columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    """Declare consecutive columns that share a data type."""
    return dict.fromkeys(names, dtype)


LINEAGE_COLUMNS = {
    "stg_file_name": "string",
    "stg_file_row_number": "bigint",
    "stg_file_hashkey": "string",
    "stg_modified_ts": "timestamp_ntz",
}

# Position of a delivery row within its source document, in order of play.
POSITION_COLUMNS = ("innings_pos", "over_pos", "ball_pos", "extra_pos", "wicket_pos")

# Per-side measures in the match fact table, with the maximum number of digits for each.
SIDE_MEASURE_DIGITS = {
    "overs_played": 2,
    "bowls_played": 3,
    "extra_bowls_played": 3,
    "extra_runs_scored": 3,
    "fours": 3,
    "sixes": 3,
    "total_score": 3,
    "wicket_lost": 2,
}
SIDES = {"a": "first_team", "b": "second_team"}


def side_column(measure: str, side: str) -> str:
    """Return the match fact column name for one side's measure."""
    return f"{measure}_by_team_{side}"


LANDED_FILES = TableSpec(
    "landing",
    "landed_files",
    {
        "file_name": "string",
        **columns_of_type("timestamp_ntz", "modified_ts", "landed_ts"),
        "file_text": "string",
    },
)

MATCH_RAW = TableSpec(
    "raw",
    "match_raw",
    {**LINEAGE_COLUMNS, **columns_of_type("string", "meta", "info", "innings")},
    # Spark reads up to 4096 rows of a row group per batch, which would be 300 MB for this table.
    options={"parquet.block.row.count.limit": "500"},
)

# Every file a load has read. ``rejected_ts`` is the file's timestamp if none of its records loaded.
SEEN_FILES = TableSpec(
    "raw", "seen_files", {"file_name": "string", "rejected_ts": "timestamp_ntz"}
)

WITHDRAWN_FILES = TableSpec("raw", "withdrawn_files", {"stg_file_name": "string"})

MATCH_DETAILS = TableSpec(
    "curated",
    "match_details",
    {
        "match_type_number": "bigint",
        **columns_of_type("string", "event_name", "match_stage"),
        "event_date": "date",
        **columns_of_type("int", "event_year", "event_month", "event_day"),
        **columns_of_type("string", "match_type", "season", "team_type"),
        "overs": "int",
        **columns_of_type(
            "string", "city", "venue", "gender", "first_team", "second_team"
        ),
        **columns_of_type(
            "string", "match_result", "winner", "margin", "toss_winner", "toss_decision"
        ),
        **LINEAGE_COLUMNS,
    },
    primary_key="match_type_number",
)

MATCH_PLAYERS = TableSpec(
    "curated",
    "match_players",
    {
        "match_type_number": "bigint",
        **columns_of_type("string", "country", "player_name"),
        **LINEAGE_COLUMNS,
    },
    foreign_keys={"match_type_number": "match_details"},
    required=("match_type_number", "country", "player_name"),
)

DELIVERIES = TableSpec(
    "curated",
    "deliveries",
    {
        "match_type_number": "bigint",
        **columns_of_type("int", *POSITION_COLUMNS),
        "country": "string",
        "over_no": "int",
        **columns_of_type("string", "bowler", "batter", "non_striker"),
        **columns_of_type("bigint", "runs", "extras", "total"),
        "extra_type": "string",
        "extra_runs": "bigint",
        **columns_of_type(
            "string", "player_out", "player_out_kind", "player_out_fielders"
        ),
        **LINEAGE_COLUMNS,
    },
    foreign_keys={"match_type_number": "match_details"},
    required=(
        "match_type_number",
        "country",
        "over_no",
        "bowler",
        "batter",
        "non_striker",
    ),
)

VENUE_DIM = TableSpec(
    "star",
    "venue_dim",
    {"venue_id": "bigint", **columns_of_type("string", "venue_name", "city")},
    primary_key="venue_id",
    required=("venue_name",),
)

TEAM_DIM = TableSpec(
    "star",
    "team_dim",
    {"team_id": "bigint", "team_name": "string"},
    primary_key="team_id",
    required=("team_name",),
)

PLAYER_DIM = TableSpec(
    "star",
    "player_dim",
    {**columns_of_type("bigint", "player_id", "team_id"), "player_name": "string"},
    primary_key="player_id",
    foreign_keys={"team_id": "team_dim"},
    required=("team_id", "player_name"),
)

MATCH_TYPE_DIM = TableSpec(
    "star",
    "match_type_dim",
    {"match_type_id": "bigint", "match_type": "string"},
    primary_key="match_type_id",
    required=("match_type",),
)

DATE_DIM = TableSpec(
    "star",
    "date_dim",
    {
        "date_id": "bigint",
        "full_dt": "date",
        **columns_of_type(
            "int",
            "day",
            "month",
            "year",
            "quarter",
            "dayofweek",
            "dayofmonth",
            "dayofyear",
        ),
        "dayofweekname": "string",
        "isweekend": "boolean",
    },
    primary_key="date_id",
    required=("full_dt",),
    widths={"dayofweekname": 3},
)

_MEASURE_WIDTHS = {
    side_column(measure, side): digits
    for side in SIDES
    for measure, digits in SIDE_MEASURE_DIGITS.items()
}

MATCH_FACT = TableSpec(
    "star",
    "match_fact",
    {
        "match_id": "bigint",
        **columns_of_type(
            "bigint", "date_id", "team_a_id", "team_b_id", "match_type_id", "venue_id"
        ),
        **columns_of_type("int", "total_overs", "balls_per_over"),
        **columns_of_type("bigint", *_MEASURE_WIDTHS),
        "toss_winner_team_id": "bigint",
        **columns_of_type("string", "toss_decision", "match_result"),
        "winner_team_id": "bigint",
    },
    primary_key="match_id",
    foreign_keys={
        "date_id": "date_dim",
        "team_a_id": "team_dim",
        "team_b_id": "team_dim",
        "match_type_id": "match_type_dim",
        "venue_id": "venue_dim",
        "toss_winner_team_id": "team_dim",
        "winner_team_id": "team_dim",
    },
    required=(
        "date_id",
        "team_a_id",
        "team_b_id",
        "match_type_id",
        "venue_id",
        "toss_winner_team_id",
        "toss_decision",
        "match_result",
    ),
    widths={"total_overs": 3, "balls_per_over": 1, **_MEASURE_WIDTHS},
)

DELIVERY_FACT = TableSpec(
    "star",
    "delivery_fact",
    {
        "match_id": "bigint",
        **columns_of_type("int", *POSITION_COLUMNS),
        **columns_of_type(
            "bigint", "team_id", "bowler_id", "batter_id", "non_striker_id"
        ),
        "over_no": "int",
        **columns_of_type("bigint", "runs", "extra_runs"),
        **columns_of_type("string", "extra_type", "player_out", "player_out_kind"),
    },
    foreign_keys={
        "match_id": "match_fact",
        "team_id": "team_dim",
        "bowler_id": "player_dim",
        "batter_id": "player_dim",
        "non_striker_id": "player_dim",
    },
    widths={"extra_type": 255, "player_out": 255, "player_out_kind": 255},
)

# Match header columns used to build the fact tables.
FACT_HEADER = {
    "event_date": "date",
    **columns_of_type(
        "string", "first_team", "second_team", "match_type", "venue", "city"
    ),
    **columns_of_type(
        "string", "toss_winner", "toss_decision", "match_result", "winner"
    ),
}

# Matches that could not be loaded into the fact tables, with the columns needed to retry them.
SKIPPED_MATCHES = TableSpec(
    "star",
    "skipped_matches",
    {
        "match_id": "bigint",
        "reasons": "array<string>",
        **FACT_HEADER,
        "source_load": "int",
        "stg_modified_ts": "timestamp_ntz",
        "stg_file_name": "string",
        "stg_file_row_number": "bigint",
    },
)

CURATED_VIOLATIONS = TableSpec(
    "curated",
    "key_violations",
    {
        **columns_of_type("string", "table_name", "column_name", "violation"),
        **columns_of_type("bigint", "key_value", "row_count"),
    },
)

# Dimensions migrated from a legacy warehouse. Their surrogate keys must be preserved.
STORED_TEAMS = replace(TEAM_DIM, name="stored_teams")
STORED_VENUES = replace(VENUE_DIM, name="stored_venues")
STORED_PLAYERS = replace(
    PLAYER_DIM, name="stored_players", foreign_keys={"team_id": "stored_teams"}
)
