"""Append-mode window aggregates computed directly from the bus, finalized by the two-minute ingest watermark.

The monitors keep every window open and update it when late data arrives. This job makes the opposite
trade-off: each row is appended once and never updated, state covers only the last few minutes, and
records that arrive after their window has closed are dropped. The progress log counts those records,
along with readings whose event time is missing or in the future (clock skew). The watermark advances
between micro-batches, so which records are late depends on the run's batch limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.geo import filter_valid_positions
from milepost.functions.road import SPEED, zone
from milepost.functions.wire import record_columns, with_parsed_record
from milepost.plans.ingest.landing import WATERMARK_DELAY_S
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import ARRIVAL_ORDER
from milepost.streaming.progress import logging_progress
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_parquet
from milepost.streaming.state import window_start, with_watermark


def aggregate_zone_windows(readings: DataFrame) -> DataFrame:
    """Aggregate speeds by road zone and five-minute window, keeping each record's earliest arrival per window."""
    first_reading = F.min(
        F.struct(*ARRIVAL_ORDER, zone().alias("zone"), "speed")
    ).alias("first")
    return (
        readings.groupBy(F.window("event_ts", "5 minutes"), "record_id")
        .agg(first_reading)
        .select("window", "first.zone", "first.speed")
        .groupBy("window", "zone")
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
        .select(window_start(), "zone", "readings", "mean_speed", "max_speed")
    )


def closed_zone_windows_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Append each road zone's five-minute speed aggregates once the watermark closes the window."""
    run = run or StreamRun.fresh(spark)
    topic = deployment.topic("vehicle")
    messages = deployment.bus(data_dir).subscribe(spark, [topic.name], run.batch_limit)
    fields = [
        field
        for field in topic.fields
        if field.column in ("record_id", "event_ts", "location", "speed")
    ]
    records = with_parsed_record(messages, fields).select(
        *ARRIVAL_ORDER, *record_columns(fields)
    )
    readings = filter_valid_positions(
        records.where(present("record_id") & SPEED.holds("speed")), "location"
    )
    watermark_delay = run.max_lateness or f"{WATERMARK_DELAY_S} seconds"
    windows = aggregate_zone_windows(
        with_watermark(
            readings.withColumn("sent_ts", F.col("broker_ts")), watermark_delay
        )
    )
    with logging_progress(spark, run):
        return run_to_parquet(windows, run, "closed_zone_windows")
