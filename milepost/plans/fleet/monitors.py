"""Windowed aggregations for monitoring the vehicle and GPS streams."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, period_start, add_seconds
from milepost.functions.columns import coalesce_unknown, present
from milepost.functions.geo import (
    DEFAULT_POINT,
    grid_cell_columns,
    filter_valid_positions,
    with_position,
)
from milepost.functions.road import PERCENT, SPEED, zone
from milepost.functions.sketches import distinct_sketch
from milepost.plans.inputs import fixes, last_non_null
from milepost.sources.tables import TICK_KEYS
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import parquet_sink, run_to_keyed_table, upsert_sink
from milepost.streaming.state import (
    deduplicate_stream,
    with_optional_watermark,
    window_start,
)

TUMBLING_WINDOW_S = 5 * MINUTE
ALLOWED_LATENESS_S = 2 * MINUTE

logger = logging.getLogger(__name__)


def vehicle_windows(readings_df: DataFrame) -> DataFrame:
    """Aggregate speed, fuel and last known position per device and 15-minute window. Expects deduplicated vehicle records."""
    return (
        with_position(readings_df, "location")
        .groupBy("device_id", F.window("event_ts", "15 minutes"))
        .agg(
            window_start(),
            F.count("*").alias("readings"),
            F.avg(SPEED.only("speed")).alias("mean_speed"),
            F.max(SPEED.only("speed")).alias("max_speed"),
            F.min(PERCENT.only("fuel_level")).alias("min_fuel"),
            *(last_non_null(coord).alias(f"last_{coord}") for coord in DEFAULT_POINT),
        )
        .drop("window")
    )


def fleet_monitor_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Monitor each vehicle's speed, fuel and position in 15-minute windows."""
    run = run or StreamRun.fresh(spark)
    readings_df = deduplicate_stream(
        run.stream_table(spark, data_dir, "vehicle_records").where(present(*TICK_KEYS)),
        run,
    )
    return run_to_keyed_table(
        vehicle_windows(readings_df),
        run,
        "vehicle_windows",
        ["device_id", "window_start"],
    )


def sliding_speeds(readings_df: DataFrame) -> DataFrame:
    """Aggregate speed per zone and vehicle type over 10-minute windows that slide every 2 minutes.

    Expects deduplicated GPS records with valid positions.
    """
    window = F.window("event_ts", "10 minutes", "2 minutes")
    return (
        readings_df.groupBy(
            window,
            zone().alias("zone"),
            coalesce_unknown("vehicle_type").alias("vehicle_type"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
        .select(
            window_start(),
            "zone",
            "vehicle_type",
            "readings",
            "mean_speed",
            "max_speed",
        )
    )


def speed_sliding_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Track the moving average speed per road zone and vehicle type."""
    run = run or StreamRun.fresh(spark)
    gps_df = run.stream_table(spark, data_dir, "gps_records").where(
        present("event_ts") & SPEED.holds("speed")
    )
    speeds_df = sliding_speeds(
        deduplicate_stream(filter_valid_positions(gps_df, "coordinates"), run)
    )
    return run_to_keyed_table(
        speeds_df, run, "sliding_speeds", ["window_start", "zone", "vehicle_type"]
    )


def active_devices(fixes_df: DataFrame) -> DataFrame:
    """Estimate the distinct device count per quarter-degree cell and hour. Duplicates do not affect the result."""
    return (
        fixes_df.groupBy(*grid_cell_columns(4), F.window("event_ts", "1 hour"))
        .agg(
            window_start(),
            F.max("event_ts").alias("last_ts"),
            F.hll_sketch_estimate(distinct_sketch("device_id")).alias("approx_devices"),
        )
        .drop("window")
    )


def approx_active_devices_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Estimate distinct vehicles per area and hour, using one HyperLogLog sketch per group to keep state small."""
    run = run or StreamRun.fresh(spark)
    device_counts_df = active_devices(
        with_optional_watermark(
            fixes(run.stream_table(spark, data_dir, "gps_records")), run
        )
    )
    return run_to_keyed_table(
        device_counts_df, run, "active_devices", ["cell_y", "cell_x", "window_start"]
    )


def is_late_record() -> Column:
    """Return whether a record was sent after its window closed. Unlike a watermark, this is independent of batch boundaries."""
    cutoff_ts = add_seconds(
        period_start("event_ts", TUMBLING_WINDOW_S),
        TUMBLING_WINDOW_S + ALLOWED_LATENESS_S,
    )
    return F.col("sent_ts") > cutoff_ts


def closing_windows(readings_df: DataFrame) -> DataFrame:
    """Count on-time and late records per window, and average the on-time speeds.

    Expects deduplicated records. Records without an event time are grouped under a null window.
    """
    is_late = is_late_record()
    return readings_df.groupBy(
        period_start("event_ts", TUMBLING_WINDOW_S).alias("window_start")
    ).agg(
        F.count_if(~is_late).alias("on_time"),
        F.count_if(is_late).alias("late"),
        F.avg(F.when(~is_late, SPEED.only("speed"))).alias("mean_speed"),
        F.count_if(F.isnull("event_ts")).alias("untimed"),
    )


def late_data_windows_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Aggregate 5-minute tumbling windows with 2 minutes of allowed lateness, counting late records separately.

    Late records are written to ``<root>/data/late_records``. The number of records without an
    event time is logged, and stored in the sink table's null-window row.
    """
    run = run or StreamRun.fresh(spark)
    vehicles_df = run.stream_table(spark, data_dir, "vehicle_records")
    windows_df = closing_windows(deduplicate_stream(vehicles_df, run, "sent_ts"))
    late_df = deduplicate_stream(vehicles_df.where(is_late_record()), run, "sent_ts")
    windows_sink, table = upsert_sink(
        windows_df, run, "closing_windows", ["window_start"]
    )
    run_concurrently(windows_sink, parquet_sink(late_df, run, "late_records"))

    stored_df = table.read()
    null_window_row = stored_df.where(F.isnull("window_start")).first()
    logger.info(
        "%d vehicle records have no event time",
        null_window_row.untimed if null_window_row else 0,
    )
    return stored_df.where(present("window_start")).drop("untimed")
