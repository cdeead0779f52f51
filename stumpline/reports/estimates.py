"""Approximate metrics from fixed-size sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from stumpline.functions.scoring import is_ball
from stumpline.operators.documents import DOCUMENT_KEY
from stumpline.operators.stages import union_all
from stumpline.reports.innings import over_totals
from stumpline.schemas import DELIVERIES, TableSpec, columns_of_type
from stumpline.sources.matches import Matches
from stumpline.sources.tables import FULL_LOAD, Load, read_table
from stumpline.warehouse import Warehouse

_SKETCH_KEYS = {
    "batters": ("batter",),
    "bowlers": ("bowler",),
    "matchups": ("batter", "bowler"),
}
# 2**13 registers give a standard error of about 1.2% in 8 KB.
_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

MATCHUP_SKETCHES = TableSpec(
    "summaries",
    "matchup_sketches",
    {"team": "string", **columns_of_type("binary", *_SKETCH_KEYS)},
)


def store_matchup_sketches(
    warehouse: Warehouse, deliveries_df: DataFrame, load: Load
) -> None:
    """Write one set of HyperLogLog sketches per team. Replayed rows do not affect the estimates."""
    hashed_df = deliveries_df.select(
        col("country").alias("team"),
        *(xxhash64(*columns).alias(name) for name, columns in _SKETCH_KEYS.items()),
    )
    sketch_aggs = (
        hll_sketch_agg(name, _REGISTER_BITS).alias(name) for name in _SKETCH_KEYS
    )
    # Sketches are partially aggregated in each task, so the raw rows are never shuffled.
    warehouse.table(MATCHUP_SKETCHES).write(
        hashed_df.groupBy("team").agg(*sketch_aggs), load
    )


def estimate_matchups(warehouse: Warehouse) -> DataFrame:
    """Merge the sketches of all loads and estimate distinct counts per team and overall.

    The overall row has a null team.
    """
    sketches_df = warehouse.table(MATCHUP_SKETCHES).read()
    estimate_aggs = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_KEYS
    ]
    return union_all(
        [
            sketches_df.groupBy("team").agg(*estimate_aggs),
            sketches_df.agg(*estimate_aggs),
        ]
    )


def approx_distinct_matchups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store sketches of all deliveries and estimate the distinct batters, bowlers and pairs."""
    warehouse = Warehouse(spark, root)
    store_matchup_sketches(
        warehouse, read_table(spark, data_dir, DELIVERIES), FULL_LOAD
    )
    return estimate_matchups(warehouse)


def approx_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 first-innings score after each over, per match type."""
    matches = Matches.read(spark, data_dir, "match_type").having("match_type")
    overs_df = over_totals(
        matches, "over_no", where=is_ball() & (col("innings_pos") == 0)
    )
    cumulative_score = F.sum("score").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("over_no")
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        "score", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        overs_df.withColumn("score", cumulative_score)
        .groupBy("match_type", "over_no")
        .agg(
            count("*").alias("innings"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_frequent_players(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the batters and bowlers who appear in at least 1 / ``one_in`` of the delivery rows.

    The counts are exact. A player's deliveries are clustered, so partial aggregation
    leaves little to shuffle, and a sketch would need a second scan for the same guarantee.
    """
    deliveries_df = read_table(spark, data_dir, DELIVERIES)
    return (
        deliveries_df.unpivot([], ["batter", "bowler"], "role", "player_name")
        .groupBy("role", "player_name")
        .agg(count("*").alias("row_estimate"))
        .where(col("row_estimate") * one_in >= deliveries_df.count())
    )
