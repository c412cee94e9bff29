"""Per-camera traffic reports: congestion, road closures, speed anomalies and device reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, utc_date
from milepost.functions.columns import with_columns_evaluated_once, present
from milepost.functions.road import SPEED, is_heavy_traffic
from milepost.functions.sketches import distinct_sketch
from milepost.operators.folds import min_of
from milepost.operators.moments import count_mean_stddev, moment_folds
from milepost.operators.sequences import Sequences
from milepost.operators.trailing import assign_periods, compute_trailing_totals
from milepost.plans.inputs import get_flow_readings
from milepost.sources.scratch import materialize
from milepost.sources.tables import EVENT_ORDER, read_table

MIN_READINGS = 10
ANOMALY_Z_THRESHOLD = -3


def rank_congested_cameras(traffic: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top cameras by share of heavy-traffic readings, among those with at least ``MIN_READINGS``."""
    heavy_count = F.count_if(is_heavy_traffic())
    daily_stats = (
        get_flow_readings(traffic)
        .select(
            "record_id", "camera_id", "event_ts", "current_speed", "free_flow_speed"
        )
        .distinct()
        .groupBy(utc_date("event_ts").alias("event_date"), "camera_id")
        .agg(
            F.count("*").alias("readings"),
            heavy_count.alias("heavy_readings"),
            (heavy_count / F.count("*")).alias("heavy_share"),
            F.avg(F.col("current_speed") / F.col("free_flow_speed")).alias(
                "mean_ratio"
            ),
        )
        .where((F.col("readings") >= MIN_READINGS) & (F.col("heavy_readings") > 0))
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("heavy_share"), F.desc("heavy_readings"), "camera_id"
    )
    ranking = daily_stats.select(
        "event_date",
        F.row_number().over(rank_window).alias("rank_no"),
        *daily_stats.columns[1:],
    )
    return ranking.where(F.col("rank_no") <= top_n)


def top_congested_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most congested cameras."""
    return rank_congested_cameras(read_table(spark, data_dir, "traffic_records"))


def find_closure_periods(traffic: DataFrame) -> DataFrame:
    """Group each camera's consecutive closure reports into periods, keyed by the record that reopens the road."""
    is_closed = F.col("road_closure")
    closure_flags = traffic.where(present("camera_id", "event_ts", is_closed)).select(
        "camera_id",
        *EVENT_ORDER,
        is_closed,
        F.when(is_closed, F.col("device_id")).alias("reporter"),
    )
    camera_sequences = Sequences.of(
        closure_flags, ["camera_id"], EVENT_ORDER
    ).distinct()
    with_reopening = camera_sequences.with_totals(
        from_here={"reopening": min_of(F.struct(*EVENT_ORDER)).where(~is_closed)}
    )
    return (
        with_reopening.rows.where(is_closed)
        .groupBy("camera_id", "reopening")
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("first"),
            F.max("event_ts").alias("last_report_ts"),
            F.count("*").alias("reports"),
            F.count_distinct("reporter").alias("devices"),
        )
        .select(
            F.col("first.record_id").alias("first_record_id"),
            "camera_id",
            F.col("first.event_ts").alias("closed_ts"),
            "last_report_ts",
            F.col("reopening.event_ts").alias("reopened_ts"),
            "reports",
            "devices",
        )
    )


def road_closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closure flags into the periods during which each camera's road was reported closed."""
    return find_closure_periods(read_table(spark, data_dir, "traffic_records"))


def detect_speed_anomalies(traffic: DataFrame) -> DataFrame:
    """Return readings more than three standard deviations below the camera's mean speed over the prior 24 hours."""
    speed = F.col("current_speed")
    ts = F.col("event_ts")
    readings = traffic.where(present("camera_id", ts) & SPEED.holds(speed)).select(
        "record_id", "camera_id", ts, speed
    )
    with_periods = assign_periods(
        readings, DAY, reading_ts=ts, probe_ts=ts, include_end=False
    )
    count, mean, stddev = count_mean_stddev()
    baseline = {
        "baseline_readings": count,
        "baseline_mean": mean,
        "baseline_sd": stddev,
    }
    totals = compute_trailing_totals(
        with_periods, ["camera_id"], "record_id", moment_folds(speed)
    )
    z_score = F.try_divide(speed - F.col("baseline_mean"), "baseline_sd")
    return (
        with_columns_evaluated_once(
            totals.where((count >= MIN_READINGS) & (speed < mean)), baseline
        )
        .where(z_score < ANOMALY_Z_THRESHOLD)
        .select(*readings.columns, *baseline, z_score.alias("z_score"))
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose speed is far below the camera's trailing 24-hour baseline."""
    return detect_speed_anomalies(read_table(spark, data_dir, "traffic_records"))


def build_daily_sketches(traffic: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of device IDs per camera and day. Duplicates do not affect the result."""
    return (
        traffic.where(present("camera_id", "device_id", "event_ts"))
        .groupBy("camera_id", utc_date("event_ts").alias("event_date"))
        .agg(distinct_sketch("device_id").alias("devices"))
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 3) -> DataFrame:
    """Merge daily sketches to estimate distinct devices per camera over a rolling window ending on each date."""
    rolling_window = (
        Window.partitionBy("camera_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "camera_id",
        "event_date",
        F.count("*").over(rolling_window).cast("int").alias("days_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(rolling_window)).alias(
            "approx_devices"
        ),
    )


def approx_camera_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily per-camera sketches to the new directory ``output_dir`` and estimate three-day reach from them."""
    return estimate_rolling_reach(
        materialize(
            build_daily_sketches(read_table(spark, data_dir, "traffic_records")),
            output_dir,
        )
    )
