"""Fit MLlib models on a full table and expose them as plain column expressions.

Each fitted model has only a few parameters. As an expression, it is scored in generated code
and can fall back to a default when there is no training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike, as_column

# A small ridge penalty keeps the fit stable with constant or duplicate features.
_REG_PARAM = 1e-3
_CLUSTER_SEEDS = (1, 2, 3)


def fit_linear(
    df: DataFrame, features: Sequence[Column], label: ColumnLike, default: float
) -> Column:
    """Fit a least-squares model in one pass and return its prediction. Null features are treated as 0."""
    training_df = _build_training_data(df, features, label)
    if (constant := _get_constant_label(training_df, default)) is not None:
        return F.lit(constant)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: ColumnLike, default: float
) -> Column:
    """Fit a logistic regression and return the probability that the label is true. Null features are treated as 0."""
    training_df = _build_training_data(df, features, label)
    if (constant := _get_constant_label(training_df, default)) is not None:
        return F.lit(constant)
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-5).fit(
        training_df
    )
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def fit_kmeans_centres(
    points: DataFrame, features: Sequence[Column], k: int, weight: Column | None = None
) -> list[list[float]]:
    """Return up to ``k`` cluster centres in ascending order, from the best of several k-means runs."""
    training_df = points.select(
        _assemble_features(features),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    distinct_points = training_df.select("features").distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(point.features.tolist() for point in distinct_points) or [
            [0.0] * len(features)
        ]
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, weightCol="weight")
        for seed in _CLUSTER_SEEDS
    ]
    # Each fit is a series of short jobs, so running them concurrently improves cluster utilisation.
    with ThreadPoolExecutor(len(estimators)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(points.sparkSession)(estimator.fit),
                training_df,
            )
            for estimator in estimators
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the centre nearest to each row."""
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def smoothed_mean(value: ColumnLike, prior: float, prior_weight: float) -> Column:
    """Return an aggregate for the mean shrunk towards ``prior``, which counts as ``prior_weight`` extra rows."""
    return (F.zeroifnull(F.sum(value)) + prior * prior_weight) / (
        F.count(value) + prior_weight
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*map(_to_double_or_zero, features))).alias(
        "features"
    )


def _to_double_or_zero(feature: Column) -> Column:
    return F.zeroifnull(feature.cast("double"))


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: ColumnLike
) -> DataFrame:
    return df.select(
        _assemble_features(features), as_column(label).cast("double").alias("label")
    )


def _get_constant_label(training_df: DataFrame, default: float) -> float | None:
    """Return the label if it is constant, ``default`` if there are no labels, and None otherwise."""
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return float(default)
    return min_label if min_label == max_label else None


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (
            _to_double_or_zero(feature) * float(weight)
            for feature, weight in zip(features, weights)
        ),
        F.lit(intercept),
    )
