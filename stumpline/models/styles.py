"""Cluster batters by scoring style."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stumpline.functions.scoring import is_ball, total
from stumpline.operators.stages import checkpoint, run_concurrently
from stumpline.sources.matches import Matches

_RUNS_BY_SHARE_COLUMN = {
    "dot_share": 0,
    "single_share": 1,
    "four_share": 4,
    "six_share": 6,
}
# k-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def batter_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4, least_balls: int = 120
) -> DataFrame:
    """Return each batter's shares of dots, singles, fours and sixes, and their k-means ``style``.

    Batters with fewer than ``least_balls`` balls are excluded. The shares are standardised
    before clustering; otherwise sixes, being rare, would barely affect the distances.
    """
    share_cols = (
        (total("n", col("runs") == runs) / F.sum("n")).alias(name)
        for name, runs in _RUNS_BY_SHARE_COLUMN.items()
    )
    batters = checkpoint(
        Matches.read(spark, data_dir)
        .tally("country", "batter", "runs", where=is_ball() & col("runs").isNotNull())
        .groupBy(col("country").alias("team"), "batter")
        .agg(F.sum("n").alias("balls"), *share_cols)
        .where(col("balls") >= least_balls)
        .drop("balls")
    )
    if batters.isEmpty():
        return batters.withColumn("style", lit(0))

    assembled_df = VectorAssembler(
        inputCols=list(_RUNS_BY_SHARE_COLUMN), outputCol="shares"
    ).transform(batters)
    scaler = StandardScaler(inputCol="shares", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    make_kmeans = partial(
        KMeans, k=styles, tol=0.01, solver="row", predictionCol="style"
    )
    models = run_concurrently(
        spark, *(partial(make_kmeans(seed=seed).fit, scaled_df) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("shares", "features")
