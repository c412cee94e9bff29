"""Air quality reports: rolling averages, spatial interpolation and correlation with congestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, period_start, utc_date
from milepost.functions.columns import present
from milepost.functions.geo import grid_cell_columns
from milepost.functions.road import AIR_QUALITY, has_valid_speeds, slowdown
from milepost.operators.lookup import salted_join, estimate_tasks_per_key
from milepost.plans.inputs import air_readings
from milepost.sources.tables import TICK_KEYS, read_table

INTERPOLATION_RADIUS_CELLS = 2
MIN_CORRELATED_PAIRS = 10

_CELL_KEYS = ["cell_y", "cell_x"]


def compute_rolling_air_quality(weather: DataFrame) -> DataFrame:
    """Compute hourly means per grid cell, plus the rolling 24-hour mean and maximum of those hourly means."""
    readings = air_readings(weather).select(
        "record_id",
        *grid_cell_columns(16),
        period_start("event_ts", HOUR).alias("hour_start"),
        "air_quality_index",
    )
    hourly_stats = (
        readings.distinct()
        .groupBy(*_CELL_KEYS, "hour_start")
        .agg(
            F.count("*").alias("readings"),
            F.avg("air_quality_index").alias("hour_mean"),
        )
    )
    rolling_window = (
        Window.partitionBy(_CELL_KEYS)
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-23 * HOUR, 0)
    )
    return hourly_stats.withColumns(
        {
            "hours_covered": F.count("*").over(rolling_window).cast("int"),
            "day_mean": F.avg("hour_mean").over(rolling_window),
            "day_peak": F.max("hour_mean").over(rolling_window),
        }
    )


def air_quality_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and trailing 24-hour air quality per grid cell."""
    return compute_rolling_air_quality(read_table(spark, data_dir, "weather_records"))


def interpolate_daily_air_quality(weather: DataFrame) -> DataFrame:
    """Interpolate the daily means of measured cells to nearby cells using inverse squared distance weighting."""
    readings = air_readings(weather).select(
        "record_id",
        utc_date("event_ts").alias("event_date"),
        *grid_cell_columns(64),
        "air_quality_index",
    )
    daily_means = (
        readings.distinct()
        .groupBy("event_date", *_CELL_KEYS)
        .agg(F.avg("air_quality_index").alias("mean"))
    )
    offsets = F.explode(
        F.sequence(
            F.lit(-INTERPOLATION_RADIUS_CELLS), F.lit(INTERPOLATION_RADIUS_CELLS)
        )
    )
    dy = F.col("dy")
    dx = F.col("dx")
    mean = F.col("mean")
    weight = F.try_divide(F.lit(1.0), dy * dy + dx * dx)
    measured_mean = F.max(F.when(weight.isNull(), mean))
    return (
        daily_means.withColumn("dy", offsets)
        .withColumn("dx", offsets)
        .groupBy(
            "event_date",
            (F.col("cell_y") + dy).alias("cell_y"),
            (F.col("cell_x") + dx).alias("cell_x"),
        )
        .agg(
            measured_mean.isNotNull().alias("measured"),
            F.count("*").cast("int").alias("sources"),
            F.coalesce(measured_mean, F.sum(mean * weight) / F.sum(weight)).alias(
                "air_quality"
            ),
        )
    )


def air_quality_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate roadside air quality readings onto a daily grid that also covers nearby unmeasured cells."""
    return interpolate_daily_air_quality(read_table(spark, data_dir, "weather_records"))


def regress_air_quality_on_congestion(
    traffic: DataFrame, weather: DataFrame
) -> DataFrame:
    """Fit a per-camera linear regression of air quality index (y) on slowdown (x), pairing records by tick."""
    n = F.col("n")
    camera_window = Window.partitionBy("camera_id")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(n * mean).over(camera_window) / F.sum(n).over(camera_window)

    moments = _compute_moments_by_weight(traffic, weather).withColumns(
        {
            "dx": subtract_pooled_mean(F.col("mean_x")),
            "dy": subtract_pooled_mean(F.col("mean_y")),
        }
    )
    dx, dy = F.col("dx"), F.col("dy")
    ss_xx = F.sum(n * (F.col("var_x") + dx * dx))
    ss_yy = F.sum(n * (F.col("var_y") + dy * dy))
    ss_xy = F.sum(n * (F.col("covariance") + dx * dy))
    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return (
        moments.groupBy("camera_id")
        .agg(
            F.sum(n).alias("pairs"),
            (F.sum(n * F.col("mean_y")) / F.sum(n)).alias("mean_air_quality"),
            F.when(has_variance, F.try_divide(ss_xy, F.sqrt(ss_xx * ss_yy))).alias(
                "correlation"
            ),
            F.when(has_variance, F.try_divide(ss_xy, ss_xx)).alias("slope"),
        )
        .where(F.col("pairs") >= MIN_CORRELATED_PAIRS)
    )


def _compute_moments_by_weight(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute statistical moments of paired traffic and weather records, per camera and ``weight``.

    Weather records are pre-aggregated per tick, so reissued ticks cannot cause join fan-out.
    ``weight`` is the tick's weather record count. It is constant within each group, so Spark's
    numerically stable, unweighted moment aggregates can be used directly.
    """
    aqi = F.col("air_quality_index")
    flow_readings = traffic.where(present("camera_id") & has_valid_speeds()).withColumn(
        "x", slowdown()
    )
    aqi_by_tick = (
        weather.where(AIR_QUALITY.holds(aqi))
        .select("record_id", *TICK_KEYS, aqi)
        .distinct()
        .groupBy(*TICK_KEYS)
        .agg(
            F.count("*").alias("weight"),
            F.avg(aqi).alias("y"),
            F.var_pop(aqi).alias("var_within"),
            F.min(aqi).alias("min_y"),
            F.max(aqi).alias("max_y"),
        )
    )
    return (
        salted_join(
            flow_readings.select("record_id", *TICK_KEYS, "camera_id", "x").distinct(),
            aqi_by_tick,
            estimate_tasks_per_key(traffic, TICK_KEYS),
        )
        .groupBy("camera_id", "weight")
        .agg(
            F.sum("weight").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.var_pop("x").alias("var_x"),
            (F.var_pop("y") + F.avg("var_within")).alias("var_y"),
            F.covar_pop("x", "y").alias("covariance"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            F.min("min_y").alias("min_y"),
            F.max("max_y").alias("max_y"),
        )
    )


def congestion_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between air quality and congestion at each camera."""
    traffic, weather = (
        read_table(spark, data_dir, name)
        for name in ("traffic_records", "weather_records")
    )
    return regress_air_quality_on_congestion(traffic, weather)
