"""Report the row loss, join fan-out and overflow that these matches would cause in a stricter warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from stumpline.functions.labels import all_matching_labels
from stumpline.functions.scoring import null_to_zero
from stumpline.operators.balls import tally
from stumpline.operators.constraints import exceeds_digits
from stumpline.operators.documents import DOCUMENT_KEY, first_headers
from stumpline.plans.facts import (
    teams_from_roster,
    match_rejection_rules,
    with_side_measures,
    with_team_ids,
)
from stumpline.schemas import FACT_HEADER, SIDE_MEASURE_DIGITS, SIDES, side_column
from stumpline.warehouse import read_curated

_PLAYER_ROLES = ("bowler", "batter", "non_striker")


def match_measure_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-side measures that exceed the precision declared in the match fact."""
    curated = read_curated(spark, data_dir)
    headers = first_headers(curated.headers, *SIDES.values())
    measures = (
        struct(
            lit(side).alias("side"),
            lit(measure).alias("measure"),
            col(side_column(measure, side)).alias("measure_value"),
            lit(max_digits).alias("max_digits"),
            exceeds_digits(col(side_column(measure, side)), max_digits).alias(
                "overflows"
            ),
        )
        for side in SIDES
        for measure, max_digits in SIDE_MEASURE_DIGITS.items()
    )
    return (
        with_side_measures(headers, curated.deliveries)
        .select("match_id", inline(array(*measures)))
        .where("overflows")
        .drop("overflows")
    )


def star_lookup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reason inner joins would drop a match, with the number of delivery rows lost.

    This project's star schema keeps matches that are only missing a city, a winner or deliveries.
    """
    curated = read_curated(spark, data_dir)
    headers = first_headers(curated.headers, *FACT_HEADER)
    matches = with_team_ids(headers, teams_from_roster(curated.roster))
    delivery_counts = (
        tally(curated.deliveries)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("n").alias("delivery_rows"))
    )

    drop_rules = match_rejection_rules()
    del drop_rules["no_toss_decision"], drop_rules["no_match_result"]
    drop_rules["no_city"] = col("city").isNull()
    drop_rules["unknown_winner"] = col("winner_team_id").isNull()
    drop_rules["no_balls"] = col("delivery_rows").isNull()
    return matches.join(delivery_counts, list(DOCUMENT_KEY), "left").select(
        "match_id",
        explode(all_matching_labels(drop_rules)).alias("reason"),
        null_to_zero("delivery_rows").alias("delivery_rows"),
    )


def namesake_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player names shared across teams, with counts of the delivery rows a name join would fan out."""
    curated = read_curated(spark, data_dir)
    ambiguous_names = (
        curated.roster.select("player_name", "country")
        .distinct()
        .groupBy("player_name")
        .agg(
            count("*").alias("team_count"),
            array_join(sort_array(collect_list("country")), " | ").alias("team_names"),
        )
        .where(col("team_count") > 1)
    )
    count_exprs = (
        count_if(col("role") == i).alias(f"{role}_rows")
        for i, role in enumerate(_PLAYER_ROLES)
    )
    role_counts = (
        curated.deliveries.select(
            posexplode(array(*_PLAYER_ROLES)).alias("role", "player_name")
        )
        .groupBy("player_name")
        .agg(*count_exprs)
    )
    return ambiguous_names.join(role_counts, "player_name", "left").fillna(0)
