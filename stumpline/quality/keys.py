"""Jobs that check the declared constraints of the curated tables and return the violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from stumpline import schemas
from stumpline.operators.constraints import (
    key_violations,
    count_nulls,
    with_reject_reason,
)
from stumpline.operators.documents import RECORD_KEY
from stumpline.operators.stages import union_all
from stumpline.plans.curated import FLATTENERS
from stumpline.sources.tables import read_table
from stumpline.warehouse import read_curated


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the rows flattened from ``match_raw``."""
    raw = read_table(spark, data_dir, schemas.MATCH_RAW)
    null_counts = union_all(
        count_nulls(FLATTENERS[spec.name](raw), spec)
        for spec in (schemas.MATCH_PLAYERS, schemas.DELIVERIES)
    )
    return null_counts.withColumn("passed", col("null_count") == 0)


def curated_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected roster and delivery rows by raw record and reason, so records can be resent."""
    raw = read_table(spark, data_dir, schemas.MATCH_RAW)
    validated = union_all(
        with_reject_reason(FLATTENERS[spec.name](raw), spec).selectExpr(
            *RECORD_KEY, f"'{spec.name}' AS table_name", "reason"
        )
        for spec in (schemas.MATCH_PLAYERS, schemas.DELIVERIES)
    )
    rejected = validated.where(col("reason").isNotNull())
    return rejected.groupBy(rejected.columns).agg(count("*").alias("rejected_rows"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match ids that are null or duplicated in the match headers.

    A ``row_count`` above ``documents`` means a file was loaded twice. Multiple ``documents``
    mean the match was resent, and multiple ``contents`` mean its content changed.
    """
    key = col("match_type_number")
    document_counts = (
        read_table(spark, data_dir, schemas.MATCH_DETAILS)
        .groupBy(key, *schemas.LINEAGE_COLUMNS)
        .count()
    )
    key_stats = document_counts.groupBy(key).agg(
        when(key.isNull(), "null_key").otherwise("duplicate").alias("violation"),
        F.sum("count").alias("row_count"),
        count_distinct(*RECORD_KEY).alias("documents"),
        count_distinct("stg_file_hashkey").alias("contents"),
        F.min(struct("stg_modified_ts", "stg_file_name"))["stg_file_name"].alias(
            "first_file"
        ),
    )
    return key_stats.where(key.isNull() | (col("row_count") > 1))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan keys: match ids with no header, and stored players' team ids with no stored team."""
    specs = (
        schemas.MATCH_DETAILS,
        schemas.MATCH_PLAYERS,
        schemas.DELIVERIES,
        schemas.STORED_TEAMS,
        schemas.STORED_PLAYERS,
    )
    violations = key_violations(
        [(spec, read_table(spark, data_dir, spec)) for spec in specs]
    )
    return violations.where(col("violation") == "orphan").selectExpr(
        "table_name AS child_table",
        "key_value AS missing_key",
        "row_count AS orphan_rows",
    )


def match_trace_lookup(
    spark: SparkSession, data_dir: str, match_id: int = 3813
) -> DataFrame:
    """Return every curated row of one match, including duplicates, with its source file."""
    curated = read_curated(spark, data_dir)

    def select_match_rows(table_name: str, df: DataFrame, *columns: str) -> DataFrame:
        match_rows = df.where(col("match_type_number") == match_id)
        return match_rows.selectExpr(
            f"'{table_name}' AS source_table", *RECORD_KEY, *columns
        )

    ball_columns = ("innings_pos", "over_no", "ball_pos", "runs")
    return union_all(
        [
            select_match_rows("match_details", curated.headers, "first_team AS team"),
            select_match_rows(
                "match_players",
                curated.roster,
                "country AS team",
                "player_name AS player",
            ),
            select_match_rows(
                "deliveries",
                curated.deliveries,
                "country AS team",
                "batter AS player",
                *ball_columns,
            ),
        ]
    )
