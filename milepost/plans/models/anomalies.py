"""Multivariate anomaly detection on each tick's sensor readings.

The baseline is fitted on the ticks being scored: first each signal's median and scale, then the
signal correlations over ticks without extreme outliers. The score is the Mahalanobis distance,
so it also detects a plausible reading that is inconsistent with the other signals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.plans.inputs import combine_first_sent_records, select_tick_columns
from milepost.sources.scratch import materialize
from milepost.sources.tables import TICK_KEYS, read_table

# Typical ticks score about 3, the square root of the number of signals.
ANOMALY_THRESHOLD = 8.0

_OUTLIER_THRESHOLD = 5.0
# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_P5_P95_RANGE = 3.29
# Shrink correlations towards zero so that a missing signal alone doesn't make a tick anomalous.
_SHRINKAGE = 0.1


def build_tick_signals(
    vehicles: DataFrame, gps: DataFrame, traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per tick with the signals to score, without filtering out fault codes."""
    ticks = combine_first_sent_records(
        vehicle=select_tick_columns(vehicles, "speed", "fuel_level"),
        gps=select_tick_columns(gps, "speed"),
        traffic=select_tick_columns(traffic, "current_speed", "free_flow_speed"),
        weather=select_tick_columns(
            weather,
            "temperature",
            "humidity",
            "pressure",
            "wind_speed",
            "air_quality_index",
        ),
    )
    speed_gap = (F.col("gps.speed") - F.col("vehicle.speed")).alias("gps_speed_gap")
    return ticks.select(
        *TICK_KEYS, "vehicle.*", speed_gap, "traffic.*", "weather.*"
    ).drop("sent_ts", "record_id")


def compute_anomaly_scores(signals: DataFrame) -> DataFrame:
    """Return each tick's ``score``, ``anomalous`` flag and the signal with the largest absolute z-score."""
    signals = materialize(signals)
    signal_cols = signals.drop(*TICK_KEYS).columns
    scaled_df = signals.select(
        *TICK_KEYS,
        *(
            value.alias(name)
            for name, value in zip(signal_cols, _robust_scale(signals, signal_cols))
        ),
    )
    abs_z_scores = F.array(*map(F.abs, signal_cols))
    return scaled_df.withColumn(
        "score", _mahalanobis(signal_cols, _second_moments(scaled_df, signal_cols))
    ).select(
        *TICK_KEYS,
        sum(present(name).cast("int") for name in signal_cols).alias("signals"),
        "score",
        (F.col("score") > ANOMALY_THRESHOLD).alias("anomalous"),
        F.get(
            F.lit(signal_cols),
            F.array_position(abs_z_scores, F.array_max(abs_z_scores)).cast("int") - 1,
        ).alias("oddest_signal"),
    )


def _robust_scale(signals: DataFrame, signal_cols: list[str]) -> list[Column]:
    """Return a robust z-score per signal, centred on the median with the scale estimated from the P5-P95 range."""
    percentiles = signals.agg(
        *(F.percentile_approx(name, [0.05, 0.5, 0.95], 1000) for name in signal_cols)
    ).first()
    return [
        (F.col(name) - median) / ((p95 - p5) / _NORMAL_P5_P95_RANGE or 1.0)
        for name, (p5, median, p95) in zip(
            signal_cols, (values or (0, 0, 0) for values in percentiles)
        )
    ]


def _second_moments(scaled_df: DataFrame, signal_cols: list[str]) -> np.ndarray:
    """Estimate the second-moment matrix with shrinkage, excluding ticks with null signals or extreme outliers."""
    inliers = scaled_df.dropna(subset=signal_cols).where(
        F.greatest(*map(F.abs, signal_cols)) < _OUTLIER_THRESHOLD
    )
    upper_indices = np.triu_indices(len(signal_cols))
    mean_products = inliers.selectExpr(
        *(f"avg({signal_cols[i]} * {signal_cols[j]})" for i, j in zip(*upper_indices))
    ).first()
    moments = np.eye(len(signal_cols))
    if mean_products[0] is not None:
        moments[upper_indices] = moments.T[upper_indices] = mean_products
    return (1 - _SHRINKAGE) * moments + _SHRINKAGE * np.eye(len(signal_cols))


def _mahalanobis(signal_cols: list[str], moments: np.ndarray) -> Column:
    """Return the Euclidean norm of the whitened signals. Nulls are imputed as zero, the scaled median."""
    values = [F.zeroifnull(name) for name in signal_cols]
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(moments)).tolist()
    whitened = (
        sum(value * weight for value, weight in zip(values, weights[: i + 1]))
        for i, weights in enumerate(whitening_matrix)
    )
    return F.sqrt(sum(component**2 for component in whitened))


def sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline across four sensor streams and compute an anomaly score for each tick."""
    tables = ("vehicle_records", "gps_records", "traffic_records", "weather_records")
    return compute_anomaly_scores(
        build_tick_signals(*(read_table(spark, data_dir, table) for table in tables))
    )
