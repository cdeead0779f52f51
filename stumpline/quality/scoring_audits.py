"""Audit scoring data for consistency with itself, team sheets, results and earlier documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    lower,
    regexp_extract,
    shiftright,
    struct,
    trim,
    try_add,
    when,
)

from stumpline.functions.labels import first_matching_label
from stumpline.functions.scoring import (
    PLAYER_ROLES,
    WICKETS_PER_INNINGS,
    ball_score,
    in_main_innings,
    is_ball,
    is_wicket,
    null_to_zero,
    total,
)
from stumpline.operators.balls import explode_roles, tally, unpack
from stumpline.operators.documents import (
    DOCUMENT_KEY,
    RECORD_KEY,
    VERSION_ORDER,
    join_by_document,
    filter_with_match_id,
    prefilter_by_headers,
)
from stumpline.operators.lookups import shuffle_hash_if_small
from stumpline.operators.stages import checkpoint
from stumpline.schemas import DELIVERIES, MATCH_DETAILS
from stumpline.sources.matches import Matches
from stumpline.sources.tables import read_table

_MARGIN_PATTERN = r"\A([0-9]{1,9}) (runs|wickets)\z"

_COMPARED_HEADER_COLUMNS = (
    "event_date",
    "venue",
    "city",
    "first_team",
    "second_team",
    "winner",
    "margin",
)
_COMPARED_BALL_COLUMNS = (
    "country",
    "batter",
    "bowler",
    "non_striker",
    "runs",
    "extras",
    "player_out",
)


def _arithmetic_violation(itemised_extras: Column) -> Column:
    runs = col("runs")
    extras = col("extras")
    declared_total = col("total")
    return first_matching_label(
        {
            "missing_count": runs.isNull() | extras.isNull() | declared_total.isNull(),
            "wrong_total": ~try_add(runs, extras).eqNullSafe(declared_total),
            "wrong_extras": extras != itemised_extras,
        }
    )


def ball_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balls, across all documents, whose run counts are null or do not add up."""
    run_columns = ("runs", "extras", "total")
    deliveries = read_table(spark, data_dir, DELIVERIES).where(col("wicket_pos") == 0)
    packed = tally(
        deliveries, *run_columns, null_to_zero("extra_runs").alias("extra_runs")
    ).repartition(*RECORD_KEY)

    # Only unpack balls whose main row is invalid or that have additional extras rows.
    word_window = Window.partitionBy(
        *RECORD_KEY, "innings_pos", "over_word", "ball_word"
    )
    is_candidate = ~is_ball() | _arithmetic_violation(col("extra_runs")).isNotNull()
    candidate_mask = bit_or(when(is_candidate, col("places"))).over(word_window)
    masked = packed.withColumn("places", col("places").bitwiseAND(candidate_mask))

    ball_key = [*RECORD_KEY, "innings_pos", "over_pos", "ball_pos"]
    return (
        unpack(masked.where(col("places") != 0))
        .withColumn(
            "itemised_extras", F.sum("extra_runs").over(Window.partitionBy(ball_key))
        )
        .withColumn("fault", _arithmetic_violation(col("itemised_extras")))
        .where(is_ball() & col("fault").isNotNull())
        .select(*ball_key, "match_id", "fault", *run_columns, "itemised_extras")
    )


def over_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of missing over numbers between 1 and the highest over of an innings."""
    innings_key = [*RECORD_KEY, "innings_pos"]
    over_no = col("over_no")
    # Pack the over numbers into a bitmask so that an innings is shuffled as a single row.
    overs = (
        read_table(spark, data_dir, DELIVERIES)
        .where(over_no >= 1)
        .groupBy(*innings_key, shiftright(over_no, 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, over_no & 63)) AS seen"))
        .repartition(*innings_key)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("bit_get(seen, bit) = 1")
        .selectExpr(*innings_key, "word * 64 + bit AS over_no")
    )
    prev_over_no = lag(over_no, default=0).over(
        Window.partitionBy(innings_key).orderBy(over_no)
    )
    return overs.select(
        *innings_key,
        (prev_over_no + 1).alias("first_missing"),
        (over_no - 1).alias("last_missing"),
    ).where("first_missing <= last_missing")


def unlisted_player_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batters and bowlers missing from their team sheet, with a suggested name if one matches."""
    matches = Matches.read(spark, data_dir)
    roles = {role: role for role in PLAYER_ROLES}
    appearances = (
        explode_roles(
            matches.tally(col("country").alias("batting_team"), *roles), **roles
        )
        .groupBy(
            *DOCUMENT_KEY, "batting_team", "role", col("player").alias("player_name")
        )
        .agg(F.sum("n").alias("delivery_rows"))
        .drop(*RECORD_KEY)
    )
    team_sheets = matches.team_sheets().selectExpr(
        "match_id AS sheet", "team", "player_name AS listed"
    )

    def normalize_name(column_name: str) -> Column:
        return lower(trim(column_name))

    join_condition = (
        (col("match_id") == col("sheet"))
        & (normalize_name("player_name") == normalize_name("listed"))
        & ((col("team") != col("batting_team")) == (col("role") == "bowler"))
    )
    return (
        appearances.join(shuffle_hash_if_small(team_sheets), join_condition, "left")
        .groupBy(*appearances.columns)
        .agg(
            F.min("listed").alias("suggested_name"),
            count_if(col("listed") == col("player_name")).alias("exact"),
        )
        .where(col("exact") == 0)
        .drop("exact")
    )


def result_margin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each declared winning margin with the margin computed from the two main innings."""
    matches = Matches.read(spark, data_dir, "winner", "margin").having("winner")
    declared_margins = matches.headers.where(col("margin").rlike(_MARGIN_PATTERN))
    deliveries = read_table(spark, data_dir, DELIVERIES).where(in_main_innings())
    team_totals = (
        tally(
            deliveries,
            "country",
            ball_score().alias("score"),
            is_wicket().alias("is_wicket"),
        )
        .groupBy(*DOCUMENT_KEY, "country")
        .agg(
            total(col("n") * col("score"), is_ball()).alias("score"),
            total("n", col("is_wicket")).alias("wickets"),
        )
    )
    is_winner = col("country") == col("winner")
    unit = regexp_extract("margin", _MARGIN_PATTERN, 2)
    computed_margin = when(
        unit == "runs", total("score", is_winner) - total("score", ~is_winner)
    ).otherwise(WICKETS_PER_INNINGS - total("wickets", is_winner))
    return (
        declared_margins.join(team_totals, list(DOCUMENT_KEY), "left")
        .groupBy(*DOCUMENT_KEY, "winner", "margin")
        .agg(
            unit.alias("unit"),
            regexp_extract("margin", _MARGIN_PATTERN, 1)
            .cast("bigint")
            .alias("declared"),
            computed_margin.alias("computed"),
        )
        .drop(*RECORD_KEY, "margin")
        .withColumn("agrees", col("declared") == col("computed"))
    )


def resent_match_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and latest documents of each resent match, ball by ball."""
    header = struct(*VERSION_ORDER, struct(*_COMPARED_HEADER_COLUMNS).alias("values"))
    resent_matches = checkpoint(
        filter_with_match_id(read_table(spark, data_dir, MATCH_DETAILS))
        .groupBy("match_id")
        .agg(
            count_distinct(*RECORD_KEY).alias("documents"),
            F.min(header).alias("first"),
            F.max(header).alias("last"),
        )
        .where(col("documents") > 1)
    )
    versions = resent_matches.unpivot(
        "match_id", ["first", "last"], "version", "header"
    ).select("match_id", "version", *(f"header.{name}" for name in RECORD_KEY))
    balls = prefilter_by_headers(
        read_table(spark, data_dir, DELIVERIES).where(is_ball()), resent_matches
    )
    packed = join_by_document(tally(balls, *_COMPARED_BALL_COLUMNS), versions)

    # ``places`` is a bitmask of the positions where the document has a ball with these exact values.
    word_key = ["match_id", "innings_pos", "over_word", "ball_word"]
    version_masks = packed.groupBy(*word_key, *_COMPARED_BALL_COLUMNS).agg(
        expr("bit_or(if(version = 'first', places, 0)) AS was"),
        expr("bit_or(if(version = 'last', places, 0)) AS now"),
    )
    change_masks = {
        "added": "bit_or(now) & ~bit_or(was)",
        "removed": "bit_or(was) & ~bit_or(now)",
        "changed": "bit_or(was) & bit_or(now) & ~bit_or(was & now)",
        "same": "bit_or(was & now)",
    }
    change_counts = (
        version_masks.groupBy(word_key)
        .agg(
            *(bit_count(expr(mask)).alias(name) for name, mask in change_masks.items())
        )
        .groupBy("match_id")
        .agg(*(F.sum(name).alias(name) for name in change_masks))
    )
    return resent_matches.join(change_counts, "match_id", "left").select(
        "match_id",
        "documents",
        col("first.stg_file_name").alias("first_file"),
        col("last.stg_file_name").alias("last_file"),
        *(null_to_zero(name).alias(f"balls_{name}") for name in change_masks),
        (col("first.values") != col("last.values")).alias("header_changed"),
    )
