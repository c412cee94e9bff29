"""Weather reports: hourly conditions per area, impact on driving speed, and temperature sensor bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, period_index, seconds_between
from milepost.functions.columns import label, coalesce_unknown, present
from milepost.functions.geo import grid_cell_columns, filter_valid_positions
from milepost.functions.road import AIR_QUALITY, PERCENT, SPEED, TEMPERATURE, zone
from milepost.operators.folds import max_of
from milepost.operators.lookup import join_lookup
from milepost.operators.quantiles import quantile, with_quantile_ranks
from milepost.operators.sequences import Sequences
from milepost.plans.inputs import union_all
from milepost.sources.scratch import materialize
from milepost.sources.tables import EVENT_ORDER, TICK_KEYS, read_table
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import deduplicate_stream, window_start

MAX_REPORT_AGE_S = 600
MIN_COMPARED_DEVICES = 3
SUSPECT_OFFSET_THRESHOLD = 3


def weather_windows(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated, geolocated readings per grid cell and hour, excluding invalid values per metric."""
    temperature = TEMPERATURE.only("temperature")
    return (
        readings.groupBy(*grid_cell_columns(8), F.window("event_ts", "1 hour"))
        .agg(
            window_start(),
            F.count("*").alias("readings"),
            F.avg(temperature).alias("mean_temperature"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(PERCENT.only("humidity")).alias("mean_humidity"),
            F.max("wind_speed").alias("max_wind"),
            F.avg(AIR_QUALITY.only("air_quality_index")).alias("mean_air_quality"),
        )
        .drop("window")
    )


def weather_monitor_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Monitor temperature, humidity, wind and air quality per area and hour."""
    run = run or StreamRun.fresh(spark)
    weather = filter_valid_positions(
        run.stream_table(spark, data_dir, "weather_records").where(present("event_ts")),
        "location",
    )
    windows = weather_windows(deduplicate_stream(weather, run))
    return run_to_keyed_table(
        windows, run, "weather_windows", ["cell_y", "cell_x", "window_start"]
    )


def compute_speeds_by_weather(vehicles: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean speed per zone and weather condition.

    Each reading is matched to its device's latest weather report within ``MAX_REPORT_AGE_S``. The
    as-of join is a single pass over both record types in event-time order, with reports first on ties.
    """
    readings = vehicles.where(SPEED.holds("speed")).select(
        "record_id", *TICK_KEYS, F.lit(True).alias("is_reading"), "location", "speed"
    )
    reports = weather.select(
        "record_id",
        *TICK_KEYS,
        F.lit(False).alias("is_reading"),
        label("weather_condition").alias("condition"),
    ).where(present("condition"))
    events = union_all([readings, reports]).where(present(*TICK_KEYS))
    timelines = Sequences.of(
        events, ["device_id"], ["event_ts", "is_reading", "record_id"]
    ).distinct()
    latest_report = max_of(F.struct(*EVENT_ORDER, "condition")).where(
        ~F.col("is_reading")
    )
    matched = timelines.with_totals(so_far={"report": latest_report}).rows.where(
        "is_reading"
    )

    report_age_s = seconds_between("report.event_ts", "event_ts")
    is_fresh = report_age_s <= MAX_REPORT_AGE_S
    zone_window = Window.partitionBy("zone")
    zone_mean = F.sum(F.sum("speed")).over(zone_window) / F.sum(F.count("*")).over(
        zone_window
    )
    return (
        filter_valid_positions(matched, "location")
        .withColumns(
            {
                "zone": zone(),
                "weather_condition": coalesce_unknown(
                    F.when(is_fresh, F.col("report.condition"))
                ),
            }
        )
        .groupBy("zone", "weather_condition")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_fresh & (report_age_s > 0)).alias("carried_over"),
            F.avg("speed").alias("mean_speed"),
            F.try_divide(F.avg("speed"), zone_mean).alias("speed_ratio"),
        )
    )


def weather_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driving speeds by weather."""
    vehicles, weather = (
        read_table(spark, data_dir, name)
        for name in ("vehicle_records", "weather_records")
    )
    return compute_speeds_by_weather(vehicles, weather)


def compute_thermometer_offsets(weather: DataFrame) -> DataFrame:
    """Compute each device's temperature offset from the median of device means per hour and one-degree cell."""
    group_keys = ["hour", "cell_y", "cell_x"]
    readings = filter_valid_positions(
        weather.where(present(*TICK_KEYS) & TEMPERATURE.holds("temperature")),
        "location",
    ).select(
        "record_id",
        "device_id",
        period_index("event_ts", HOUR).alias("hour"),
        *grid_cell_columns(1),
        "temperature",
    )
    device_means = materialize(
        readings.distinct()
        .groupBy(*group_keys, "device_id")
        .agg(F.avg("temperature").alias("mean"))
    )
    medians = (
        with_quantile_ranks(device_means, group_keys, "mean", "device_id")
        .groupBy(group_keys)
        .agg(quantile("mean", 0.5).alias("median"), F.count("*").alias("devices"))
        .where(F.col("devices") >= MIN_COMPARED_DEVICES)
    )
    offset = F.col("mean") - F.col("median")
    return (
        join_lookup(device_means, medians, group_keys)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("comparisons"),
            F.avg(offset).alias("mean_offset"),
            F.max(F.abs(offset)).alias("worst_offset"),
            (F.abs(F.avg(offset)) > SUSPECT_OFFSET_THRESHOLD).alias("suspect"),
        )
    )


def weather_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thermometers that consistently read higher or lower than those of nearby vehicles."""
    return compute_thermometer_offsets(read_table(spark, data_dir, "weather_records"))
