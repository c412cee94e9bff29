"""Convoy detection: find vehicles that travel close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, period_index, utc_date
from milepost.functions.geo import DEFAULT_POINT, Point
from milepost.operators.proximity import TimeBand, join_within_radius
from milepost.plans.inputs import fixes
from milepost.sources.scratch import materialize
from milepost.sources.tables import TICK_KEYS, read_table

CONTACT_RADIUS_KM = 0.2
CONTACT_WINDOW_S = 30
MIN_CONVOY_MINUTES = 5


def contacts(gps_df: DataFrame) -> DataFrame:
    """Return one row per pair of fixes from different devices that are close in space and time.

    ``device_a`` is the smaller id, and its fix provides ``contact_ts``. The most frequent id may be shared
    by many unconfigured devices, so it is excluded from the right side of the self-join. This avoids
    comparing that hot key's fixes with each other.
    """
    points_df = materialize(
        fixes(gps_df)
        .select("record_id", *TICK_KEYS, *DEFAULT_POINT)
        .distinct()
        .drop("record_id")
    )
    device_counts_df = (
        points_df.groupBy("device_id").count().orderBy(F.desc("count"), "device_id")
    )
    hot_id = F.lit(next((row.device_id for row in device_counts_df.take(1)), None))

    left_id = F.col("device_id")
    right_id = F.col("other_id")
    right_point = Point("other_latitude", "other_longitude")
    right_df = points_df.where(left_id != hot_id).toDF(
        "other_id", "other_ts", *right_point
    )
    time_band = TimeBand("event_ts", "other_ts", -CONTACT_WINDOW_S, CONTACT_WINDOW_S)
    return join_within_radius(
        points_df,
        right_df,
        right_point,
        CONTACT_RADIUS_KM,
        time_band,
        only_if=(left_id < right_id) | (left_id == hot_id),
    ).select(
        F.least(left_id, right_id).alias("device_a"),
        F.greatest(left_id, right_id).alias("device_b"),
        F.when(left_id < right_id, F.col("event_ts"))
        .otherwise(F.col("other_ts"))
        .alias("contact_ts"),
    )


def detect_convoys(gps_df: DataFrame) -> DataFrame:
    """Return device pairs with contacts in at least five distinct minutes of a UTC day."""
    return (
        contacts(gps_df)
        .groupBy("device_a", "device_b", utc_date("contact_ts").alias("event_date"))
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct(period_index("contact_ts", MINUTE)).alias("minutes"),
            F.min("contact_ts").alias("first_ts"),
            F.max("contact_ts").alias("last_ts"),
        )
        .where(F.col("minutes") >= MIN_CONVOY_MINUTES)
    )


def convoy_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that travelled close together in at least five distinct minutes of a day."""
    return detect_convoys(read_table(spark, data_dir, "gps_records"))
