"""Travel time reports: delay at each camera and crossing times between consecutive cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import is_weekend, utc_hour
from milepost.functions.columns import present
from milepost.functions.road import gap_s, same_trip
from milepost.operators.quantiles import quantile, with_quantile_ranks
from milepost.operators.runs import collapse_runs
from milepost.plans.inputs import build_device_timelines, get_flow_readings
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

MIN_CROSSING_DEVICES = 2


def compute_delay_profiles(traffic: DataFrame) -> DataFrame:
    """Aggregate the travel time index (free-flow speed / current speed) per camera, day type and hour."""
    group_keys = ["camera_id", "day_kind", "hour_of_day"]
    travel_time_indexes = get_flow_readings(traffic).select(
        "record_id",
        "camera_id",
        F.when(is_weekend("event_ts"), "weekend")
        .otherwise("weekday")
        .alias("day_kind"),
        utc_hour("event_ts").alias("hour_of_day"),
        F.try_divide("free_flow_speed", "current_speed").alias("index"),
    )
    return (
        with_quantile_ranks(
            travel_time_indexes, group_keys, "index", "record_id", distinct=True
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.isnull("index")).alias("standstills"),
            F.avg("index").alias("mean_index"),
            quantile("index", 0.5).alias("median_index"),
            quantile("index", 0.95).alias("p95_index"),
        )
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each camera's typical and 95th-percentile delay by hour, for weekdays and weekends."""
    return compute_delay_profiles(read_table(spark, data_dir, "traffic_records"))


def crossings(traffic: DataFrame) -> DataFrame:
    """Return one row per transition between camera segments within a trip, with the entry-to-entry seconds."""
    camera_passes = collapse_runs(
        build_device_timelines(traffic.where(present("camera_id")), "camera_id"),
        lambda a, b: (a["camera_id"] == b["camera_id"]) & same_trip(a, b),
        ["camera_id"],
    )
    return camera_passes.where(same_trip(F.col("last"), F.col("following"))).select(
        F.col("first.camera_id").alias("from_camera"),
        F.col("following.camera_id").alias("to_camera"),
        "device_id",
        "first.record_id",
        gap_s(F.col("first"), F.col("following")).alias("seconds"),
    )


def compute_crossing_times(traffic: DataFrame) -> DataFrame:
    """Compute the median and 90th-percentile crossing time for each camera pair crossed by multiple devices."""
    pair_keys = ["from_camera", "to_camera"]
    return (
        with_quantile_ranks(
            materialize(crossings(traffic)), pair_keys, "seconds", "record_id"
        )
        .groupBy(pair_keys)
        .agg(
            F.count("*").alias("crossings"),
            F.count_distinct("device_id").alias("devices"),
            quantile("seconds", 0.5).alias("median_s"),
            quantile("seconds", 0.9).alias("p90_s"),
        )
        .where(F.col("devices") >= MIN_CROSSING_DEVICES)
    )


def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the travel time from entering one camera's road segment to entering the next."""
    return compute_crossing_times(read_table(spark, data_dir, "traffic_records"))
