"""Fit linear models with Spark ML and return them as column expressions.

Scoring then runs as plain arithmetic in whole-stage codegen, without feature vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

from stumpline.operators.stages import checkpoint

# Minimal L2 regularization to keep coefficients finite on small or collinear data.
_REG_PARAM = 1e-4


def _build_weighted_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Collapse duplicate examples into weighted rows, so coarse features give a small training set."""
    feature_cols = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    labelled_df = df.withColumns({**feature_cols, "label": label.cast("double")})
    weighted_df = labelled_df.groupBy(*feature_cols, "label").count()
    return checkpoint(weighted_df).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return model.intercept + sum(
        weight * feature.cast("double") for weight, feature in terms
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the fitted probability that ``label`` is true, or 0.5 if ``df`` is empty."""
    training_df = _build_weighted_examples(df, features, label)
    if training_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-4).fit(
        training_df
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Predict ``label`` by least squares with no intercept; return 0 if the label does not vary."""
    training_df = _build_weighted_examples(df, features, label)
    if training_df.select("label").distinct().limit(2).count() < 2:
        return lit(0.0)
    estimator = LinearRegression(
        weightCol="count", regParam=_REG_PARAM, fitIntercept=False, solver="normal"
    )
    return _linear_predictor(estimator.fit(training_df), features)
