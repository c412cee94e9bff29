"""Prediction of a vehicle's remaining travel time to the destination.

A baseline estimate divides the remaining distance by speed. The model is a calibration curve from
that baseline to observed travel times, fitted on medians to be robust to detours and GPS outliers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, seconds_between
from milepost.functions.columns import present
from milepost.functions.geo import DEFAULT_POINT
from milepost.functions.road import DESTINATION, SPEED, Destination, Range
from milepost.operators.lookup import join_lookup
from milepost.sources.tables import read_table

# Devices whose ID ends in one of these suffixes are held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("1", "5", "9")
HORIZON_S = Range(0, 2 * HOUR)

_PRIOR_SPEED = 45.0
# Knots are evenly spaced in the square root of the baseline, so they are densest near the destination.
_KNOTS = 24
_PRIOR_EXAMPLES = 3


def build_arrival_examples(
    ticks: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Return ticks with coordinates in the two hours before arrival, labelled with the remaining time ``actual_s``."""
    arrivals = (
        ticks.where(destination.holds())
        .groupBy("device_id")
        .agg(F.min("event_ts").alias("arrival_ts"))
    )
    remaining_s = seconds_between("event_ts", "arrival_ts")
    joined_df = join_lookup(
        ticks.where(present(*DEFAULT_POINT)), arrivals, ["device_id"]
    )
    return joined_df.where((remaining_s > 0) & HORIZON_S.holds(remaining_s)).withColumn(
        "actual_s", remaining_s
    )


def predict_arrival_times(
    ticks: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Return ``predicted_s`` for each example from a held-out device, using only that tick's features."""
    # Instantaneous speed is a weak predictor for the rest of the journey, so shrink it towards the prior.
    speed = (
        F.coalesce(SPEED.only("speed"), F.lit(_PRIOR_SPEED)) + 2 * _PRIOR_SPEED
    ) / 3
    baseline_s = HORIZON_S.clamp(destination.km_from() / speed * HOUR)
    examples = build_arrival_examples(ticks, destination).withColumn(
        "knot", F.sqrt(baseline_s / HORIZON_S.high) * _KNOTS
    )
    is_holdout = F.right("device_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    predicted_s = HORIZON_S.clamp(_fit_curve(examples.where(~is_holdout)))
    return examples.where(is_holdout).select(
        "tick_id", "device_id", "actual_s", predicted_s.alias("predicted_s")
    )


def _fit_curve(training_df: DataFrame) -> Column:
    """Fit remaining seconds as a piecewise linear function of ``knot``, shrinking sparse knots towards the baseline."""
    knot_seconds = (np.arange(_KNOTS + 2) / _KNOTS) ** 2 * HORIZON_S.high
    nearest_knot = F.round("knot").cast("int")
    medians = training_df.groupBy(nearest_knot).agg(
        F.percentile_approx("actual_s", 0.5, 1000), F.count("*")
    )
    for knot, median, num_examples in medians.collect():
        knot_seconds[knot] += (
            (median - knot_seconds[knot])
            * num_examples
            / (num_examples + _PRIOR_EXAMPLES)
        )
    curve = F.lit(knot_seconds.tolist())
    lower_knot = F.floor("knot").cast("int")
    return F.get(curve, lower_knot) + (
        F.get(curve, lower_knot + 1) - F.get(curve, lower_knot)
    ) * (F.col("knot") - lower_knot)


def arrival_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a vehicle's remaining travel time to the destination from a single tick."""
    return predict_arrival_times(read_table(spark, data_dir, "device_ticks"))
