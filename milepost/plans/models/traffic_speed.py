"""One-hour-ahead forecast of mean traffic speed per camera.

The forecast is the camera's baseline speed, estimated from its earlier hours, multiplied by a
seasonal speed ratio for that time of the week. A linear regression combines two estimates of
the baseline with the previous hour's residual.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import (
    HOUR,
    timestamp_literal,
    is_weekend,
    period_start,
    utc_hour,
)
from milepost.functions.columns import present
from milepost.functions.road import SPEED, Range
from milepost.operators.learning import fit_linear, smoothed_mean
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

TRAIN_BEFORE = datetime(2024, 3, 4)

_FREE_FLOW_RANGE = Range(1, SPEED.high)
# Priors for a road's free-flow speed and the ratio of actual to free-flow speed.
_USUAL_FREE_FLOW, _USUAL_PACE = 60.0, 0.8
_PRIOR_HOURS = 5


def aggregate_camera_hours(traffic: DataFrame) -> DataFrame:
    """Return the mean ``actual_speed`` and ``free_flow`` speed per camera and hour."""
    readings = traffic.where(
        present("camera_id", "event_ts") & SPEED.holds("current_speed")
    ).select(
        "record_id",
        "camera_id",
        period_start("event_ts", HOUR).alias("hour_start"),
        "current_speed",
        "free_flow_speed",
    )
    return (
        readings.distinct()
        .groupBy("camera_id", "hour_start")
        .agg(
            F.avg("current_speed").alias("actual_speed"),
            F.avg(_FREE_FLOW_RANGE.only("free_flow_speed")).alias("free_flow"),
        )
    )


def forecast_speeds(
    traffic: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast speed per camera and hour from ``train_before`` onwards, using only earlier hours."""
    hourly_df = materialize(aggregate_camera_hours(traffic))
    is_training = F.col("hour_start") < timestamp_literal(train_before)
    actual = F.col("actual_speed")
    speed_ratio = F.col("pace")
    global_free_flow, global_ratio = (
        hourly_df.where(is_training)
        .agg(
            smoothed_mean("free_flow", _USUAL_FREE_FLOW, 1),
            smoothed_mean(actual / F.col("free_flow"), _USUAL_PACE, 1),
        )
        .first()
    )

    camera_window = Window.partitionBy("camera_id").orderBy(
        F.unix_seconds("hour_start")
    )
    history_window = camera_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_hour_window = camera_window.rangeBetween(-HOUR, -HOUR)
    mean_free_flow = F.coalesce(
        F.avg("free_flow").over(history_window), F.lit(global_free_flow)
    )
    deseasonalised_speed = F.coalesce(
        F.avg(actual / speed_ratio).over(history_window), mean_free_flow
    )
    features = {
        "by_road": speed_ratio * mean_free_flow,
        "by_history": speed_ratio * deseasonalised_speed,
        "surprise": speed_ratio
        * (F.avg(actual / speed_ratio).over(prev_hour_window) - mean_free_flow),
    }
    examples = hourly_df.withColumn(
        "pace", _seasonal_speed_ratio(hourly_df.where(is_training), global_ratio)
    ).withColumns(features)
    forecast = fit_linear(
        examples.where(is_training),
        list(map(F.col, features)),
        actual,
        global_free_flow * global_ratio,
    )
    return examples.where(~is_training).select(
        "camera_id",
        "hour_start",
        actual,
        SPEED.clamp(forecast).alias("predicted_speed"),
    )


def _seasonal_speed_ratio(training_df: DataFrame, global_ratio: float) -> Column:
    """Return the smoothed ratio of actual to free-flow speed for the row's hourly slot (24 weekday, 24 weekend)."""
    slot = utc_hour("hour_start") + is_weekend("hour_start").cast("int") * 24
    speed_ratio = smoothed_mean(
        F.col("actual_speed") / F.col("free_flow"), global_ratio, _PRIOR_HOURS
    )
    ratio_by_slot = dict(training_df.groupBy(slot).agg(speed_ratio).collect())
    return F.get(F.lit([ratio_by_slot.get(i, global_ratio) for i in range(48)]), slot)


def traffic_speed_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each camera's mean traffic speed one hour ahead."""
    return forecast_speeds(read_table(spark, data_dir, "traffic_records"), train_before)
