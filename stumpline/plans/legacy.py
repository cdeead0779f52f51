"""Reproduce the legacy warehouse's fact tables as a baseline for validating a migration.

The legacy bugs are preserved on purpose:

* Matches with no winner, city or deliveries are dropped.
* Every header joins to every delivery row with the same match id, so duplicates and
  re-sent documents fan out, and a ball is counted once per extra type and wicket.
* Side a's extra balls and extra runs are swapped.
* Players are joined on name alone, so shared names fan out and unmatched names drop rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    struct,
    try_element_at,
    when,
)

from stumpline.functions.scoring import null_to_zero
from stumpline.operators.documents import (
    RECORD_KEY,
    filter_with_match_id,
    with_match_id,
)
from stumpline.operators.lookups import broadcast_if_small, collect_map, join_dimension
from stumpline.operators.stages import checkpoint, repartition_by_keys
from stumpline.plans.facts import MISSING_VALUE_PLACEHOLDER
from stumpline.schemas import FACT_HEADER, SIDES, side_column
from stumpline.warehouse import Curated, read_curated

_SIDE_SUMS = (
    "rows",
    "last_over",
    "rows_with_extras",
    "fours",
    "sixes",
    "outs",
    "runs",
    "extras",
    "extra_runs",
)
_PLAYER_ROLES = ("bowler", "batter", "non_striker")
# ``sending`` is a lineage hash used as a salt to spread out the documents of a skewed match id.
_SIDE_KEY = ("match_id", "sending", "country")


def _valid_headers(curated: Curated) -> DataFrame:
    """Return the distinct headers that pass every required lookup, with counts in ``copies``."""
    complete_headers = filter_with_match_id(curated.headers).dropna(
        subset=["event_date", "match_type", "venue", "city"]
    )
    headers = complete_headers.groupBy("match_id", *FACT_HEADER).agg(
        count("*").alias("copies")
    )
    teams = curated.roster.select("country").distinct()
    for role in ("first_team", "second_team", "toss_winner", "winner"):
        headers = headers.join(teams.toDF(role), role, "left_semi")
    return headers


def _side_measures(side: str) -> dict[str, Column]:
    """Return one side's measures as if every duplicate header were joined to every delivery row."""

    def side_aggregate(name: str) -> Column:
        return col(f"{name}_{side}")

    # Each row of the other side contributes a 0, so an otherwise all-null sum becomes 0.
    zero_if_other_rows = when(
        col("match_rows") > null_to_zero(side_aggregate("rows")), 0
    )

    def scaled_sum(name: str) -> Column:
        return col("copies") * coalesce(side_aggregate(name), zero_if_other_rows)

    extra_balls_column, extra_runs_column = (
        ("extras", "rows_with_extras")
        if side == "a"
        else ("rows_with_extras", "extra_runs")
    )
    return {
        "overs_played": greatest(side_aggregate("last_over"), zero_if_other_rows).cast(
            "bigint"
        ),
        "bowls_played": scaled_sum("rows"),
        "extra_bowls_played": scaled_sum(extra_balls_column),
        "extra_runs_scored": scaled_sum(extra_runs_column),
        "fours": scaled_sum("fours"),
        "sixes": scaled_sum("sixes"),
        "total_score": scaled_sum("runs") + scaled_sum("extra_runs"),
        "wicket_lost": scaled_sum("outs"),
    }


def legacy_match_fact(curated: Curated) -> DataFrame:
    """Build the legacy match fact, with names in place of ids.

    To avoid the many-to-many join of headers and deliveries, each side is aggregated
    once and multiplied by the header's duplicate count, which gives the same results.
    """
    side_aggregates = checkpoint(
        with_match_id(curated.deliveries)
        .groupBy("match_id", "country")
        .agg(
            count("*").alias("rows"),
            F.max("over_no").alias("last_over"),
            count_if(col("extras") != 0).alias("rows_with_extras"),
            count_if(col("runs") == 4).alias("fours"),
            count_if(col("runs") == 6).alias("sixes"),
            count("player_out").alias("outs"),
            *(F.sum(name).alias(name) for name in ("runs", "extras", "extra_runs")),
        )
    )
    match_row_counts = side_aggregates.groupBy("match_id").agg(
        F.sum("rows").alias("match_rows")
    )
    df = _valid_headers(curated).join(match_row_counts, "match_id")
    for side, team_column in SIDES.items():
        output_columns = {f"{name}_{side}": name for name in _SIDE_SUMS}
        df = join_dimension(
            df,
            side_aggregates,
            {"match_id": "match_id", team_column: "country"},
            output_columns,
        )
    measures = (
        value.alias(side_column(measure, side))
        for side in SIDES
        for measure, value in _side_measures(side).items()
    )
    return df.select("match_id", *FACT_HEADER, *measures)


def match_fact_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy match fact from curated tables, dropping and double counting as it did."""
    return legacy_match_fact(read_curated(spark, data_dir))


def _teams_by_name(curated: Curated, deliveries: DataFrame) -> DataFrame:
    """Map the player names in the deliveries to their ``teams``, per side and valid header."""
    players = checkpoint(curated.roster.select("player_name", "country").distinct())
    # Wrap in a struct to preserve null teams, which collect_list would otherwise drop.
    teams = collect_list(struct("country")).alias("teams")
    teams_by_player = checkpoint(players.groupBy("player_name").agg(teams))
    names = deliveries.select(
        *_SIDE_KEY, explode(array(*_PLAYER_ROLES)).alias("player_name")
    ).distinct()
    return (
        names.join(broadcast_if_small(teams_by_player), "player_name")
        .groupBy(*_SIDE_KEY)
        .agg(collect_map("player_name", "teams").alias("teams"))
        .join(players.select("country").distinct(), "country")
        .join(_valid_headers(curated).select("match_id"), "match_id")
    )


def delivery_fact_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy delivery fact from curated tables, with each matched player's team.

    Each side's distinct names are looked up once and joined to its deliveries in a single shuffle.
    """
    curated = read_curated(spark, data_dir)
    df = with_match_id(curated.deliveries).withColumn("sending", F.hash(*RECORD_KEY))
    df = repartition_by_keys(df, *_SIDE_KEY).join(
        checkpoint(_teams_by_name(curated, df)), list(_SIDE_KEY)
    )
    for role in _PLAYER_ROLES:
        df = df.withColumn(
            f"{role}_team", explode(try_element_at("teams", role).country)
        )

    player_columns = [name for role in _PLAYER_ROLES for name in (role, f"{role}_team")]
    label_columns = ["extra_type", "player_out", "player_out_kind"]
    return df.select(
        "match_id",
        col("country").alias("team"),
        *player_columns,
        "over_no",
        "runs",
        "extra_runs",
        *label_columns,
    ).fillna(
        {"extra_runs": 0, **dict.fromkeys(label_columns, MISSING_VALUE_PLACEHOLDER)}
    )
