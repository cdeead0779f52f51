"""Entity resolution for the player names listed on team sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    expr,
    md5,
    mode,
    regexp_replace,
    struct,
    to_json,
    trim,
    unix_date,
    when,
)

from stumpline.operators.graphs import connected_components
from stumpline.operators.stages import checkpoint
from stumpline.sources.matches import Matches

_NAME_MATCH_KEY = ["name_key", "gender"]


def _normalize_name(col_name: str) -> Column:
    """Build a match key that ignores case, accents, punctuation and extra whitespace.

    Initials are merged into one token, so ``A. S. Hah`` matches ``AS Hah`` but not ``A Shah``.
    """
    cleaned = trim(
        regexp_replace(regexp_replace(col_name, "['’]", ""), r"[\p{P}\p{Z}\s]+", " ")
    )
    normalized = regexp_replace(cleaned, r"(?<=^\p{L}| \p{L}) (?=\p{L} )", "")
    return collate(normalized, "UNICODE_CI_AI")


def _find_transfers(stints: DataFrame, max_gap_days: int) -> DataFrame:
    """Return pairs of stints that are each other's only candidate predecessor and successor.

    Start and end events are aggregated per name and day. This avoids a pairwise join of
    players with the same name and limits each window partition to one row per day.
    """
    events = stints.dropna(subset="first_date").selectExpr(
        *_NAME_MATCH_KEY,
        "stint",
        "stack(2, true, first_date, false, last_date) AS (starts, day)",
    )
    is_start = col("starts")
    daily_events = events.groupBy(*_NAME_MATCH_KEY, unix_date("day").alias("day")).agg(
        count_if(is_start).alias("starting"),
        count_if(~is_start).alias("ending"),
        F.min(when(is_start, col("stint"))).alias("started"),
        F.min(when(~is_start, col("stint"))).alias("ended"),
    )
    name_window = Window.partitionBy(_NAME_MATCH_KEY).orderBy("day")
    lookback = name_window.rangeBetween(-max_gap_days, -1)
    lookahead = name_window.rangeBetween(1, max_gap_days)
    ended_with_unique_successor = when(
        F.sum("starting").over(lookahead) == 1, col("ended")
    )
    unique_predecessor = when(
        F.sum("ending").over(lookback) == 1, F.min("ended").over(lookback)
    )
    return (
        daily_events.withColumn("ended", ended_with_unique_successor)
        .select(unique_predecessor.alias("predecessor"), "started")
        .dropna()
    )


def _split_conflicting_careers(members: DataFrame, team_sheets: DataFrame) -> DataFrame:
    """Split a career back into its stints if any two share a match, even an undated one."""
    transfer_flags = members.groupBy("component").agg(
        expr("min(stint) <> max(stint) AS moved")
    )
    multi_stint_members = members.join(
        transfer_flags.where("moved"), "component", "left_semi"
    )
    conflicts = (
        team_sheets.join(multi_stint_members, ["team", "player_name"])
        .groupBy("component", "match_id")
        .agg(expr("min(stint) <> max(stint) AS met"))
        .where("met")
        .select("component", "met")
        .distinct()
    )
    flagged_members = members.join(conflicts, "component", "left")
    return flagged_members.withColumn("component", expr("if(met, stint, component)"))


def player_identity_resolution(
    spark: SparkSession, data_dir: str, longest_break_days: int = 730
) -> DataFrame:
    """Assign a ``person_id`` to each (team, player name) pair to track careers across transfers.

    Within a team, spellings that differ only in case, accents, spacing or
    punctuation form one stint. Stints at different teams are linked if they have
    the same name and gender, one starts within ``longest_break_days`` after the
    other ends, the link is unambiguous, and no two stints of the career share a
    match. All other stints stay separate, because a false merge is worse than a
    missed one. ``person_name`` is the most frequent spelling and
    ``person_teams`` is the number of teams across the career.
    """
    team_sheets = Matches.read(spark, data_dir, "event_date", "gender").team_sheets()
    name_variants = team_sheets.groupBy("team", "player_name").agg(
        count("*").alias("matches"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        mode("gender", deterministic=True).alias("gender"),
    )
    stint_keys = {
        "name_key": _normalize_name("player_name"),
        "team_key": _normalize_name("team"),
    }
    name_variants = checkpoint(name_variants.withColumns(stint_keys))
    stints = checkpoint(
        name_variants.groupBy(*stint_keys).agg(
            F.min(md5(to_json(array("team", "player_name")))).alias("stint"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max(struct("matches", "gender"))["gender"].alias("gender"),
        )
    )
    components = connected_components(
        stints.select("stint"), _find_transfers(stints, longest_break_days)
    )
    members = checkpoint(
        name_variants.join(stints.select(*stint_keys, "stint"), list(stint_keys)).join(
            components, "stint"
        )
    )
    members = checkpoint(_split_conflicting_careers(members, team_sheets))
    persons = members.groupBy("component").agg(
        F.min("stint").alias("person_id"),
        F.min(struct(-col("matches"), "player_name"))["player_name"].alias(
            "person_name"
        ),
        count_distinct("stint").alias("person_teams"),
    )
    return members.join(persons, "component").select(
        "team",
        "player_name",
        "person_id",
        "person_name",
        "person_teams",
        "matches",
        "first_date",
        "last_date",
    )
