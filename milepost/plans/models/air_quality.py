"""Imputation of missing or invalid air quality readings.

A linear regression predicts the index from congestion and weather. Its residuals are averaged per
grid cell, then per coarser area and hour, to correct the estimate for location and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, is_weekend, period_index
from milepost.functions.columns import present
from milepost.functions.geo import grid_cell_columns, filter_valid_positions
from milepost.functions.road import AIR_QUALITY, PRECIPITATION, WIND_SPEED, slowdown
from milepost.operators.learning import fit_linear, smoothed_mean
from milepost.operators.lookup import join_lookup, salted_join, estimate_tasks_per_key
from milepost.plans.inputs import aggregate_max_per_tick
from milepost.sources.scratch import materialize
from milepost.sources.tables import TICK_KEYS, read_table

# Valid readings whose ID ends in one of these suffixes are held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

_PRIOR_AQI = 50.0
_PRIOR_READINGS = 2


def estimate_air_quality(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return ``predicted_index`` for weather records with a valid position and a missing or held-out index."""
    examples = materialize(_build_features(weather, traffic))
    is_training = F.col("row_kind") == "training"
    estimate = F.col("estimate")
    numeric_cols = ("slowdown", "wind_speed", "precipitation")
    features = [
        *map(F.col, numeric_cols),
        *map(F.isnull, numeric_cols),
        F.col("weekend"),
    ]
    base_prediction = fit_linear(
        examples.where(is_training), features, "actual_index", _PRIOR_AQI
    )

    examples = examples.withColumn("estimate", base_prediction)
    for keys in (["cell"], ["area", "hour"]):
        mean_residual = smoothed_mean(
            F.col("actual_index") - estimate, 0.0, _PRIOR_READINGS
        ).alias("offset")
        offsets = examples.where(is_training).groupBy(keys).agg(mean_residual)
        corrected_df = join_lookup(examples, offsets, keys, "left").withColumn(
            "estimate", estimate + F.zeroifnull("offset")
        )
        examples = corrected_df.drop("offset")
    return examples.where(~is_training).select(
        "record_id",
        "row_kind",
        "actual_index",
        AIR_QUALITY.clamp(estimate).alias("predicted_index"),
    )


def _build_features(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    aqi = AIR_QUALITY.only("air_quality_index")
    is_holdout = F.right("record_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    readings = filter_valid_positions(
        weather.where(present("event_ts")), "location"
    ).select(
        "record_id",
        *TICK_KEYS,
        F.when(aqi.isNull(), "missing")
        .when(is_holdout, "held_out")
        .otherwise("training")
        .alias("row_kind"),
        aqi.alias("actual_index"),
        F.struct(grid_cell_columns(16)).alias("cell"),
        F.struct(grid_cell_columns(4)).alias("area"),
        period_index("event_ts", HOUR).alias("hour"),
        is_weekend("event_ts").alias("weekend"),
        WIND_SPEED.only("wind_speed").alias("wind_speed"),
        PRECIPITATION.only("precipitation").alias("precipitation"),
    )
    congestion = aggregate_max_per_tick(
        traffic.select(*TICK_KEYS, slowdown().alias("slowdown"))
    )
    return salted_join(
        readings.distinct(),
        congestion,
        estimate_tasks_per_key(weather, TICK_KEYS),
        "left",
    )


def air_quality_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid air quality readings from weather, traffic, location and time."""
    weather, traffic = (
        read_table(spark, data_dir, name)
        for name in ("weather_records", "traffic_records")
    )
    return estimate_air_quality(weather, traffic)
