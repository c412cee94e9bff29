"""Robust Mahalanobis distances per group, from minimum covariance determinant (MCD) estimates.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with two deterministic initial estimates. Each
concentration step (C-step) refits a group on the subset of rows closest to its current estimate.
A step is one aggregation over all rows: moments are summed in narrow distance bins, and the closest
bins are combined. Only column expressions are used, and no group is collected onto a single node.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.lookup import join_lookup
from milepost.sources.scratch import materialize

# Features are rounded to this step, so that their sums are exact and independent of row order.
_GRID_STEP = 1 / 16
_RINGS_PER_DOUBLING = 8
# An estimate has converged when a C-step reduces its log-determinant by less than this.
_TOLERANCE = 0.02
# The final reweighted estimate uses the rows whose squared distance is within this chi-square quantile.
_REWEIGHTING_QUANTILE = 0.975


def with_robust_distance(
    df: DataFrame, feature_cols: list[str], support_fraction: float
) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each row from the robust centre of its ``group``.

    The estimate is based on the ``support_fraction`` of the group with the smallest covariance determinant.
    Each covariance is regularised by adding the identity, so every feature has a variance of at least 1 and
    constant features are safe. Rows with a null group are excluded from estimation and get a null distance.
    """
    estimator = _ScatterEstimator(feature_cols)
    df = df.withColumns(
        {name: F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP for name in feature_cols}
    )
    samples = df.where(F.col("group").isNotNull()).select("group", *feature_cols)
    estimates = estimator.starts(samples)
    converged = []
    while True:
        estimates = materialize(
            estimator.concentrate(samples, estimates, support_fraction)
        )
        converged.append(estimates.where("NOT shrinking"))
        estimates = estimates.where("shrinking")
        if estimates.isEmpty():
            break
    best = F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    raw_estimates = (
        functools.reduce(DataFrame.union, converged)
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
    )
    joined = join_lookup(
        df, estimator.reweight(samples, raw_estimates), ["group"], "left"
    )
    return joined.select(*df.columns, estimator.distance.alias("distance"))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 20.0 * dof + 200
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half, shape = value / 2, dof / 2
    terms = range(int(2 * half) + 60)
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


class _ScatterEstimator:
    """Per-group MCD estimator. Each estimate has a ``centre``, row-major ``precision`` and covariance ``log_det``."""

    def __init__(self, feature_cols: list[str]) -> None:
        self._axes = feature_cols
        self._size = len(feature_cols)
        pairs = list(itertools.combinations_with_replacement(range(self._size), 2))
        self._moments = {"n": "1D"} | {
            f"s{i}": name for i, name in enumerate(feature_cols)
        }
        self._moments |= {
            f"s{i}_{j}": f"{feature_cols[i]} * {feature_cols[j]}" for i, j in pairs
        }
        self._sums = [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]
        deviations = [f"({name} - centre[{i}])" for i, name in enumerate(feature_cols)]
        terms = (
            f"{1 + (i < j)} * precision[{i * self._size + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in pairs
        )
        self.distance = F.expr(" + ".join(terms))

    def starts(self, samples: DataFrame) -> DataFrame:
        """Return two initial estimates: empirical mean and covariance, and feature medians with identity covariance."""
        medians = F.array(*(F.median(F.rint(name)) for name in self._axes)).alias(
            "medians"
        )
        empirical_estimates = self._estimated(
            samples.groupBy("group").agg(*self._sums, medians), 1.0
        )
        identity = F.lit(
            [float(i == j) for i in range(self._size) for j in range(self._size)]
        ).alias("precision")
        initial_estimates = F.array(
            F.struct(F.lit("mean").alias("start"), "centre", "precision"),
            F.struct(
                F.lit("median").alias("start"),
                F.col("medians").alias("centre"),
                identity,
            ),
        )
        return empirical_estimates.select(
            "group", F.lit(math.inf).alias("log_det"), F.inline(initial_estimates)
        )

    def concentrate(
        self, samples: DataFrame, estimates: DataFrame, support_fraction: float
    ) -> DataFrame:
        keys = ["group", "start", "previous"]
        joined = join_lookup(
            samples, estimates.withColumnRenamed("log_det", "previous"), ["group"]
        )
        distance_bin = F.floor(
            F.log2(self.distance + _GRID_STEP) * _RINGS_PER_DOUBLING
        ).alias("ring")
        bin_moments = joined.groupBy(*keys, distance_bin).agg(*self._sums)
        window = Window.partitionBy(*keys)
        preceding_count = F.sum("n").over(window.orderBy("ring")) - F.col("n")
        # The bin that crosses the support threshold gets a fractional weight.
        weight = F.least(
            (support_fraction * F.sum("n").over(window) - preceding_count) / F.col("n"),
            F.lit(1.0),
        )
        support_bins = (
            bin_moments.withColumn("weight", weight).where("weight > 0").groupBy(*keys)
        )
        moments = support_bins.agg(
            *(F.expr(f"sum(weight * {name}) AS {name}") for name in self._moments)
        )
        return self._estimated(moments, support_fraction).selectExpr(
            "group",
            "start",
            "centre",
            "precision",
            "log_det",
            f"log_det < previous - {_TOLERANCE} AS shrinking",
        )

    def reweight(self, samples: DataFrame, estimates: DataFrame) -> DataFrame:
        threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        inliers = join_lookup(samples, estimates, ["group"]).where(
            self.distance <= threshold
        )
        moments = inliers.groupBy("group").agg(*self._sums)
        return self._estimated(moments, _REWEIGHTING_QUANTILE).select(
            "group", "centre", "precision"
        )

    def _estimated(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Compute the centre, precision and log-determinant from summed moments.

        A consistency factor corrects for the lower variance of the central ``fraction`` of a normal distribution.
        """
        consistency_factor = fraction / _chi_square_cdf(
            chi_square_quantile(fraction, self._size), self._size + 2
        )
        covariance_exprs = (
            f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
            for i, j in itertools.product(range(self._size), repeat=2)
        )
        centre_expr = (
            f"array({', '.join(f's{i} / n' for i in range(self._size))}) AS centre"
        )
        estimates = moments.selectExpr(
            "*", centre_expr, f"array({', '.join(covariance_exprs)}) AS covariance"
        )
        swept = estimates.withColumn("swept", self._swept())
        return swept.selectExpr(
            "*", "transform(swept.cells, cell -> -cell) AS precision", "swept.log_det"
        )

    def _swept(self) -> Column:
        """Apply the sweep operator to every pivot to get the covariance's negated inverse and log-determinant."""
        size = self._size
        pivot = f"m.cells[k * {self._size + 1}]"
        return F.expr(f"""
            aggregate(sequence(0, {size - 1}), named_struct('cells', covariance, 'log_det', 0D), (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, place) -> CASE
                    WHEN place = k * {size + 1} THEN -1 / cell
                    WHEN place div {size} = k OR place % {size} = k THEN cell / {pivot}
                    ELSE cell - m.cells[place - place % {size} + k] * m.cells[k * {size} + place % {size}] / {pivot}
                END),
                'log_det', m.log_det + ln({pivot})))""")
