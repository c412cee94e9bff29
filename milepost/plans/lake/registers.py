"""Streaming current-state tables with one row per device or incident.

Every column is an aggregate that is independent of arrival order, so late records update the
state where relevant and never overwrite newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.geo import DEFAULT_POINT, filter_valid_positions
from milepost.plans.inputs import first_non_null, get_incident_reports, last_non_null
from milepost.sources.tables import EVENT_ORDER, TICK_KEYS
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import deduplicate_stream


def device_states(vehicles: DataFrame) -> DataFrame:
    """Return each device's latest record and first-seen time, considering only records with a valid position."""
    state = F.struct(
        "record_id",
        "event_ts",
        *DEFAULT_POINT,
        "speed",
        "direction",
        "fuel_level",
        "engine_status",
    )
    return (
        filter_valid_positions(vehicles.where(present(*TICK_KEYS)), "location")
        .groupBy("device_id")
        .agg(
            F.max_by(state, F.struct(*EVENT_ORDER)).alias("latest"),
            F.min("event_ts").alias("first_seen_ts"),
        )
        .select("device_id", "latest.*", "first_seen_ts")
    )


def device_state_upsert(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert each device's last known position and state into a keyed table."""
    run = run or StreamRun.fresh(spark)
    states = device_states(run.stream_table(spark, data_dir, "vehicle_records"))
    return run_to_keyed_table(states, run, "device_states", ["device_id"])


def incident_states(reports: DataFrame) -> DataFrame:
    """Aggregate deduplicated reports into each incident's state. A later report can reopen a resolved incident."""
    return (
        reports.groupBy("incident_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("reports"),
            *(
                first_non_null(name).alias(name)
                for name in ("incident_type", "location")
            ),
            *(
                last_non_null(name).alias(name)
                for name in ("incident_status", "severity")
            ),
        )
        .withColumn("is_open", ~F.col("incident_status").eqNullSafe("Resolved"))
    )


def incident_state_upsert(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert each incident's current status into a keyed table."""
    run = run or StreamRun.fresh(spark)
    reports = deduplicate_stream(
        get_incident_reports(run.stream_table(spark, data_dir, "emergency_records")),
        run,
    )
    return run_to_keyed_table(
        incident_states(reports), run, "incident_states", ["incident_id"]
    )
