"""Sessionize device records into trips, stops and speeding episodes. A gap of over ten minutes ends a trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import MICROS_PER_SECOND, micros_between, seconds_between
from milepost.functions.columns import present
from milepost.functions.geo import DEFAULT_POINT, Point, grid_cell_index, distance_km
from milepost.functions.road import (
    SPEED,
    TRIP_PAUSE_S,
    gap_s,
    is_position_jump,
    same_trip,
    zone_max_speed,
)
from milepost.operators.folds import count_of, max_of, sum_of
from milepost.operators.runs import collapse_runs
from milepost.plans.inputs import (
    build_device_timelines,
    build_located_timelines,
    build_tracks,
)
from milepost.sources.tables import TICK_KEYS, read_table
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import deduplicate_stream, window_start

MIN_STOP_S = 120
SPEEDING_GAP_S = 120
MIN_SPEEDING_READINGS = 3
AREAS_PER_DEGREE = 8


def trip_pieces(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated GPS records into partial sessions, one per device and 10-minute window.

    The window length equals the session gap, so all records in a partial session belong to the same trip.
    """
    valid_speed = SPEED.only("speed")
    return (
        readings_df.groupBy(
            "device_id", F.window("event_ts", f"{TRIP_PAUSE_S} seconds")
        )
        .agg(
            window_start(),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.count(valid_speed).alias("speeds"),
            F.sum(valid_speed).alias("speed_sum"),
            F.max(valid_speed).alias("max_speed"),
        )
        .drop("window")
    )


def merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge partial sessions into session windows. Each extends its session to ``TRIP_PAUSE_S`` after its last record."""
    session_gap_s = (
        micros_between("first_ts", "last_ts").cast("decimal(18)") / MICROS_PER_SECOND
        + TRIP_PAUSE_S
    )
    start_ts = F.min("first_ts")
    end_ts = F.max("last_ts")
    return (
        partial_sessions_df.groupBy(
            "device_id",
            F.session_window("first_ts", F.make_interval(secs=session_gap_s)),
        )
        .agg(
            start_ts.alias("start_ts"),
            end_ts.alias("end_ts"),
            seconds_between(start_ts, end_ts).alias("duration_s"),
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
        )
        .drop("session_window")
    )


def trip_sessions_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Sessionize each device's GPS stream into trips.

    The stream stores partial sessions rather than whole trips. A device has at most 144 per day,
    regardless of volume, and a late record can merge two trips without a retraction.
    """
    run = run or StreamRun.fresh(spark)
    readings_df = deduplicate_stream(
        run.stream_table(spark, data_dir, "gps_records").where(present(*TICK_KEYS)), run
    )
    return merge_partial_sessions(
        run_to_keyed_table(
            trip_pieces(readings_df), run, "trip_pieces", ["device_id", "window_start"]
        )
    )


def build_trip_log(vehicles_df: DataFrame) -> DataFrame:
    """Return one row per trip. Implausible legs are counted as position jumps and excluded from the distance."""

    def measure_leg(prev: Column, curr: Column) -> Column:
        return F.struct(
            distance_km(Point.of(prev), Point.of(curr)).alias("km"),
            gap_s(prev, curr).alias("seconds"),
        )

    is_jump = is_position_jump(F.col("leg.km"), F.col("leg.seconds"))
    trips_df = collapse_runs(
        build_located_timelines(vehicles_df, "location", "location", *DEFAULT_POINT),
        same_trip,
        ["location", *DEFAULT_POINT],
        leg=measure_leg,
        leg_totals={"jumps": count_of(is_jump), "km": sum_of("leg.km").where(~is_jump)},
    )
    return trips_df.select(
        "device_id",
        F.col("first.event_ts").alias("start_ts"),
        F.col("last.event_ts").alias("end_ts"),
        F.col("first.location").alias("start_location"),
        F.col("last.location").alias("end_location"),
        F.col("rows").alias("points"),
        F.zeroifnull("jumps").alias("jumps"),
        F.zeroifnull("km").alias("distance_km"),
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip log: start, end and distance driven for each trip."""
    return build_trip_log(read_table(spark, data_dir, "vehicle_records"))


def count_trips_between_areas(gps_df: DataFrame) -> DataFrame:
    """Count trips by origin and destination grid cell, excluding single-fix trips."""
    trips_df = collapse_runs(build_tracks(gps_df), same_trip, DEFAULT_POINT).where(
        F.col("rows") > 1
    )
    endpoint_cells = [
        grid_cell_index(f"{fix}.{coord}", AREAS_PER_DEGREE).alias(f"{prefix}_{axis}")
        for prefix, fix in (("from", "first"), ("to", "last"))
        for axis, coord in zip("yx", DEFAULT_POINT)
    ]
    return (
        trips_df.groupBy(endpoint_cells)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("device_id").alias("devices"),
            F.avg(seconds_between("first.event_ts", "last.event_ts")).alias(
                "mean_duration_s"
            ),
        )
        .withColumn(
            "origin_share",
            F.col("trips")
            / F.sum("trips").over(Window.partitionBy("from_y", "from_x")),
        )
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between areas, for transport planning."""
    return count_trips_between_areas(read_table(spark, data_dir, "gps_records"))


def stops(vehicles_df: DataFrame) -> DataFrame:
    """Return runs of consecutive zero-speed readings lasting at least two minutes, with the time spent idling."""
    timelines = build_device_timelines(
        vehicles_df.where(SPEED.holds("speed")),
        (F.col("speed") == 0).alias("standing"),
        (F.col("engine_status") == "Idle").alias("idling"),
        F.when(F.col("speed") == 0, F.col("location")).alias("location"),
    )
    runs_df = collapse_runs(
        timelines,
        lambda prev, curr: (prev["standing"] == curr["standing"])
        & same_trip(prev, curr),
        ["standing", "idling", "location"],
        leg=lambda prev, curr: F.when(
            prev["idling"], micros_between(prev["event_ts"], curr["event_ts"])
        ),
        leg_totals={"idle_micros": sum_of("leg")},
    )
    return runs_df.where(
        F.col("first.standing") & (gap_s(F.col("first"), F.col("last")) >= MIN_STOP_S)
    ).select(
        F.col("first.record_id").alias("first_record_id"),
        "device_id",
        F.col("first.event_ts").alias("start_ts"),
        F.col("last.event_ts").alias("end_ts"),
        "first.location",
        F.col("rows").alias("readings"),
        (F.zeroifnull("idle_micros") / MICROS_PER_SECOND).alias("idle_s"),
    )


def idle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle stops, with their location and engine idle time."""
    return stops(read_table(spark, data_dir, "vehicle_records"))


def detect_speeding(gps_df: DataFrame) -> DataFrame:
    """Return runs of three or more consecutive fixes above the zone speed limit, at most ``SPEEDING_GAP_S`` apart."""
    excess_speed = F.col("speed") - zone_max_speed()
    timelines = build_located_timelines(
        gps_df.where(SPEED.holds("speed")),
        "coordinates",
        "speed",
        excess_speed.alias("excess"),
    )
    runs_df = collapse_runs(
        timelines,
        lambda prev, curr: ((prev["excess"] > 0) == (curr["excess"] > 0))
        & (gap_s(prev, curr) <= SPEEDING_GAP_S),
        ["excess"],
        totals={"max_speed": max_of("speed"), "excess_sum": sum_of("excess")},
    )
    return runs_df.where(
        (F.col("first.excess") > 0) & (F.col("rows") >= MIN_SPEEDING_READINGS)
    ).select(
        F.col("first.record_id").alias("first_record_id"),
        "device_id",
        F.col("first.event_ts").alias("start_ts"),
        F.col("last.event_ts").alias("end_ts"),
        F.col("rows").alias("readings"),
        "max_speed",
        (F.col("excess_sum") / F.col("rows")).alias("mean_excess"),
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a vehicle stayed above its zone's speed limit."""
    return detect_speeding(read_table(spark, data_dir, "gps_records"))
