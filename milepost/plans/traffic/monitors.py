"""Streaming traffic monitors per camera, using five-minute tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.road import (
    SPEED,
    TRAFFIC_LEVELS,
    is_heavy_traffic,
    reported_level,
)
from milepost.plans.inputs import get_flow_readings
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import deduplicate_stream, window_start

WINDOW = "5 minutes"
MIN_EPISODE_WINDOWS = 2

_CAMERA_WINDOW_KEYS = ["camera_id", "window_start"]


def camera_windows(readings: DataFrame) -> DataFrame:
    """Compute traffic level counts and speed statistics per camera and window. Expects deduplicated records."""
    return (
        readings.withColumns(
            {"level": reported_level(), "speed": SPEED.only("current_speed")}
        )
        .groupBy("camera_id", F.window("event_ts", WINDOW))
        .agg(
            window_start(),
            F.count("*").alias("readings"),
            *(
                F.count_if(F.col("level") == level).alias(level.lower())
                for level in TRAFFIC_LEVELS
            ),
            F.count_if("road_closure").alias("closure_reports"),
            F.avg("speed").alias("mean_speed"),
            F.min("speed").alias("min_speed"),
        )
        .drop("window")
    )


def traffic_monitor_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Monitor congestion and speeds at each camera in five-minute windows."""
    run = run or StreamRun.fresh(spark)
    traffic = run.stream_table(spark, data_dir, "traffic_records").where(
        present("camera_id", "event_ts")
    )
    return run_to_keyed_table(
        camera_windows(deduplicate_stream(traffic, run)),
        run,
        "camera_windows",
        _CAMERA_WINDOW_KEYS,
    )


def jam_windows(readings: DataFrame) -> DataFrame:
    """Flag camera windows where over half the readings show heavy traffic. Expects deduplicated flow readings."""
    return (
        readings.groupBy("camera_id", F.window("event_ts", WINDOW))
        .agg(
            window_start(),
            F.count("*").alias("readings"),
            F.sum("current_speed").alias("speed_sum"),
            (F.count_if(is_heavy_traffic()) * 2 > F.count("*")).alias("jammed"),
        )
        .drop("window")
    )


def find_jam_episodes(windows: DataFrame) -> DataFrame:
    """Sessionize two or more consecutive jammed windows into episodes.

    A camera has at most 288 windows per day regardless of its record volume, which limits skew.
    """
    return (
        windows.where("jammed")
        .groupBy("camera_id", F.session_window("window_start", WINDOW))
        .agg(
            F.count("*").alias("windows"),
            F.sum("readings").alias("readings"),
            (F.sum("speed_sum") / F.sum("readings")).alias("mean_speed"),
        )
        .where(F.col("windows") >= MIN_EPISODE_WINDOWS)
        .select(
            "camera_id",
            F.col("session_window.start").alias("start_ts"),
            F.col("session_window.end").alias("end_ts"),
            "readings",
            "mean_speed",
        )
    )


def congestion_episodes_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Detect sustained congestion at each camera.

    The stream stores each window's ``jammed`` flag, so a late record can start, split or merge episodes.
    """
    run = run or StreamRun.fresh(spark)
    readings = deduplicate_stream(
        get_flow_readings(run.stream_table(spark, data_dir, "traffic_records")), run
    )
    return find_jam_episodes(
        run_to_keyed_table(
            jam_windows(readings), run, "jam_windows", _CAMERA_WINDOW_KEYS
        )
    )
