"""GPS track processing: outlier detection, resampling, simplification and geofence visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import (
    MINUTE,
    micros_between,
    period_index,
    seconds_between,
)
from milepost.functions.geo import DEFAULT_POINT, Point, distance_km, project_to_plane
from milepost.functions.road import TRIP_PAUSE_S, is_position_jump
from milepost.operators.boxes import join_boxes
from milepost.operators.folds import count_of, max_of
from milepost.operators.runs import collapse_runs
from milepost.operators.sequences import Sequences
from milepost.operators.simplify import MAX_TASK_POINTS, simplify_lines
from milepost.plans.inputs import fixes, build_tracks
from milepost.sources.scratch import materialize
from milepost.sources.scratch import materialize
from milepost.sources.tables import TICK_KEYS, read_table

MAX_INTERPOLATION_GAP_S = 300
SIMPLIFY_TOLERANCE_KM = 0.1


def find_outlier_fixes(gps_df: DataFrame) -> DataFrame:
    """Return fixes that are implausibly far from both the previous and the next fix, given the elapsed time."""
    distance_cols = {
        "km_from_previous": distance_km(Point.of("previous"), DEFAULT_POINT),
        "km_to_next": distance_km(DEFAULT_POINT, Point.of("following")),
    }
    distances_df = (
        build_tracks(gps_df)
        .with_neighbours(*DEFAULT_POINT)
        .rows.withColumns(distance_cols)
    )
    return distances_df.where(
        is_position_jump(
            F.col("km_from_previous"), seconds_between("previous.event_ts", "event_ts")
        )
        & is_position_jump(
            F.col("km_to_next"), seconds_between("event_ts", "following.event_ts")
        )
    ).select("record_id", *TICK_KEYS, *DEFAULT_POINT, *distance_cols)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag GPS fixes that are implausibly far from both of their neighbours."""
    return find_outlier_fixes(read_table(spark, data_dir, "gps_records"))


def resample_to_minutes(gps_df: DataFrame) -> DataFrame:
    """Return each device's position at minute boundaries, from an exact fix or linear interpolation across a short gap."""
    deduplicated_df = (
        fixes(gps_df)
        .groupBy(*TICK_KEYS)
        .agg(F.min_by(F.struct(*DEFAULT_POINT), "record_id").alias("fix"))
    )
    legs_df = (
        Sequences.of(materialize(deduplicated_df), ["device_id"], ["event_ts"])
        .with_neighbours("fix")
        .rows
    )

    start_ts = F.col("event_ts")
    end_ts = F.col("following.event_ts")
    minute_ts = F.col("minute_ts")
    gap_s = seconds_between(start_ts, end_ts)
    fill_end_ts = F.when(gap_s <= MAX_INTERPOLATION_GAP_S, end_ts).otherwise(start_ts)
    exploded_df = legs_df.withColumn(
        "minute",
        F.explode(
            F.sequence(
                period_index(start_ts, MINUTE), period_index(fill_end_ts, MINUTE)
            )
        ),
    )
    minutes_df = exploded_df.withColumn(
        "minute_ts", F.timestamp_seconds(F.col("minute") * MINUTE)
    )
    is_exact_match = minute_ts == start_ts

    def interpolate(coord: str) -> Column:
        start_value = F.col(f"fix.{coord}")
        end_value = F.col(f"following.fix.{coord}")
        fraction = micros_between(start_ts, minute_ts) / micros_between(
            start_ts, end_ts
        )
        return (
            F.when(is_exact_match, start_value)
            .otherwise(start_value + (end_value - start_value) * fraction)
            .alias(coord)
        )

    return minutes_df.where(
        is_exact_match | ((minute_ts > start_ts) & (minute_ts < fill_end_ts))
    ).select(
        "device_id",
        "minute_ts",
        *map(interpolate, DEFAULT_POINT),
        F.when(is_exact_match, 0.0).otherwise(gap_s).alias("gap_s"),
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular GPS tracks to one-minute intervals, interpolating across short gaps only."""
    return resample_to_minutes(read_table(spark, data_dir, "gps_records"))


def build_trip_points(gps_df: DataFrame) -> DataFrame:
    """Return deduplicated fixes with their ``trip_start_ts`` and sequence number within the trip (``point_no``)."""
    is_same_trip = seconds_between("previous.event_ts", "event_ts") <= TRIP_PAUSE_S
    trip_start = max_of(F.struct("fix_no", "event_ts")).where(
        ~F.coalesce(is_same_trip, F.lit(False))
    )
    numbered_tracks = build_tracks(gps_df).with_neighbours(
        so_far={"fix_no": count_of()}
    )
    if numbered_tracks.is_sliced:
        # A pass over slices reads its input twice, so materialize to avoid recomputing the previous pass.
        numbered_tracks = numbered_tracks.transform(materialize)
    return numbered_tracks.with_totals(so_far={"opening": trip_start}).rows.select(
        "record_id",
        "device_id",
        F.col("opening.event_ts").alias("trip_start_ts"),
        (F.col("fix_no") - F.col("opening.fix_no") + 1).alias("point_no"),
        *DEFAULT_POINT,
    )


def simplify_tracks(
    gps_df: DataFrame, max_task_points: int = MAX_TASK_POINTS
) -> DataFrame:
    """Simplify each trip's polyline with a 100-metre tolerance and return the retained fixes."""
    points_df = build_trip_points(gps_df).withColumns(project_to_plane())
    return simplify_lines(
        points_df,
        ["device_id", "trip_start_ts"],
        SIMPLIFY_TOLERANCE_KM,
        max_task_points,
    ).drop("x", "y")


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's GPS track while preserving its shape, for maps and long-term storage."""
    return simplify_tracks(read_table(spark, data_dir, "gps_records"))


def find_geofence_visits(gps_df: DataFrame, geofences_df: DataFrame) -> DataFrame:
    """Group a trip's consecutive fixes inside a geofence into visits. ``exit_ts`` is the time of the trip's next fix, if any."""
    next_trip_fix = F.when(
        seconds_between("event_ts", "following.event_ts") <= TRIP_PAUSE_S,
        F.col("following"),
    )

    def join_geofences(df: DataFrame) -> DataFrame:
        with_next_fix_df = df.withColumn("onward", next_trip_fix).drop(
            "previous", "following"
        )
        return join_boxes(
            with_next_fix_df, geofences_df.drop("fence_name", "fence_kind")
        )

    geofence_tracks = (
        build_tracks(gps_df)
        .with_neighbours()
        .transform(join_geofences, split_by=["fence_id"])
    )
    visits_df = collapse_runs(
        geofence_tracks,
        lambda prev, curr: prev["onward"]["record_id"] == curr["record_id"],
        ["onward"],
    )
    return visits_df.select(
        "fence_id",
        F.col("first.record_id").alias("first_record_id"),
        "device_id",
        F.col("first.event_ts").alias("enter_ts"),
        F.col("last.event_ts").alias("last_inside_ts"),
        F.col("last.onward.event_ts").alias("exit_ts"),
        F.col("rows").alias("fixes"),
    )


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's geofence visits, with entry and exit times."""
    return find_geofence_visits(
        read_table(spark, data_dir, "gps_records"),
        read_table(spark, data_dir, "geofences"),
    )
