"""Validate a stored star schema against its constraints and reconcile its two fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count_if, inline, lit, struct

from stumpline.functions.scoring import is_ball, null_to_zero
from stumpline.operators.constraints import key_violations, count_row_violations
from stumpline.operators.stages import union_all
from stumpline.plans.facts import MISSING_VALUE_PLACEHOLDER
from stumpline.plans.star import get_or_build_star
from stumpline.schemas import SIDES, side_column
from stumpline.warehouse import Warehouse


def _find_measure_mismatches(warehouse: Warehouse) -> DataFrame:
    """For each measure, count the sides whose match fact value differs from the delivery fact total."""
    measure_exprs = {
        "bowls_played": count_if(is_ball()),
        "total_score": F.sum(null_to_zero("runs") + col("extra_runs")),
        "wicket_lost": count_if(col("player_out") != MISSING_VALUE_PLACEHOLDER),
    }
    delivery_totals = (
        warehouse.delivery_fact.read()
        .groupBy("match_id", "team_id")
        .agg(*(expr.alias(f"recounted_{name}") for name, expr in measure_exprs.items()))
    )
    side_structs = (
        struct(
            col(f"team_{side}_id").alias("team_id"),
            *(col(side_column(name, side)).alias(name) for name in measure_exprs),
        )
        for side in SIDES
    )
    match_totals = warehouse.match_fact.read().select(
        "match_id", inline(array(*side_structs))
    )
    mismatch_counts = match_totals.join(
        delivery_totals, ["match_id", "team_id"], "left"
    ).agg(
        lit("match_fact").alias("table_name"),
        *(
            count_if(col(name) != null_to_zero(f"recounted_{name}")).alias(
                f"unreconciled_{name}"
            )
            for name in measure_exprs
        ),
    )
    return mismatch_counts.unpivot("table_name", None, "rule", "violations")


def find_integrity_violations(warehouse: Warehouse) -> DataFrame:
    """Return each violated not-null, width, key or reconciliation rule, with a row count.

    Loads store oversized values without truncating them, and incorrectly itemised
    extras make the two fact tables disagree. This check reports both cases.
    """
    tables = [(table.spec, table.read()) for table in warehouse.star_tables]
    key_checks = (
        key_violations(tables)
        .groupBy("table_name", concat_ws("_", "violation", "column_name").alias("rule"))
        .agg(F.sum("row_count").alias("violations"))
    )
    row_checks = (count_row_violations(df, spec) for spec, df in tables)
    return union_all(
        [key_checks, *row_checks, _find_measure_mismatches(warehouse)]
    ).where(col("violations") > 0)


def star_integrity_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report violations in the star schema at ``root``, or else in one built from the curated tables."""
    return find_integrity_violations(get_or_build_star(spark, data_dir, root))
