"""Streaming jobs on incident reports: hourly counts, follow-up metrics and proximity warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, add_seconds
from milepost.functions.columns import coalesce_unknown, present
from milepost.functions.geo import DEFAULT_POINT, Point, filter_valid_positions
from milepost.functions.road import SPEED
from milepost.operators.folds import count_of, min_of, sum_of
from milepost.operators.proximity import TimeBand, join_within_radius
from milepost.operators.trailing import PERIOD, assign_periods, compute_trailing_totals
from milepost.plans.inputs import fixes, get_incident_reports, union_all
from milepost.sources.tables import TICK_KEYS
from milepost.sources.versioned import KeyedTable
from milepost.streaming.run import DEFAULT_SALTS, StreamRun
from milepost.streaming.sinks import transform_and_append, run_to_keyed_table
from milepost.streaming.state import (
    deduplicate_stream,
    recompute_affected_groups,
    window_start,
)

FOLLOWUP_WINDOW_S = 10 * MINUTE
WARNING_RADIUS_KM = 1
WARNING_WINDOW_S = 5 * MINUTE


def report_tallies(records: DataFrame) -> DataFrame:
    """Count deduplicated emergency records by hour, type, status and incident id.

    Type, status and incident id are null for records that report no incident. Including the
    incident id in the grouping key avoids storing a set of ids in each state entry.
    """
    is_report = F.col("has_incident")
    keyed_records = records.withColumns(
        {
            "incident_type": F.when(is_report, coalesce_unknown("incident_type")),
            "incident_status": F.when(is_report, coalesce_unknown("incident_status")),
            "incident_id": F.when(is_report, F.col("incident_id")),
        }
    )
    return (
        keyed_records.groupBy(
            F.window("event_ts", "1 hour"),
            "incident_type",
            "incident_status",
            "incident_id",
        )
        .agg(
            window_start(),
            F.count("*").alias("records"),
            F.count_if(F.col("severity") == "High").alias("high"),
        )
        .drop("window")
    )


def aggregate_hourly_reports(report_counts: DataFrame) -> DataFrame:
    """Aggregate reports by hour, type and status, with a rate per 1,000 emergency records in that hour."""
    total_reports = F.sum("records")
    return (
        report_counts.groupBy("window_start", "incident_type", "incident_status")
        .agg(
            total_reports.alias("reports"),
            F.count("incident_id").alias("incidents"),
            F.sum("high").alias("high_severity"),
            (
                total_reports
                * 1000
                / F.sum(total_reports).over(Window.partitionBy("window_start"))
            ).alias("per_1000_records"),
        )
        .where(present("incident_type"))
    )


def incident_monitor_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Monitor incident reports per hour by type and status."""
    run = run or StreamRun.fresh(spark)
    records = deduplicate_stream(
        run.stream_table(spark, data_dir, "emergency_records").where(
            present("event_ts")
        ),
        run,
    )
    keys = ["window_start", "incident_type", "incident_status", "incident_id"]
    return aggregate_hourly_reports(
        run_to_keyed_table(report_tallies(records), run, "report_tallies", keys)
    )


def followups(placed: DataFrame) -> DataFrame:
    """Aggregate the reporting device's vehicle records over the ten minutes starting at each report."""
    speed = F.col("speed")
    totals = compute_trailing_totals(
        placed,
        ["device_id"],
        "record_id",
        {
            "followups": count_of(),
            "speeds": count_of(present(speed)),
            "speed_sum": sum_of(speed),
            "min_speed": min_of(speed),
            "first_stop_ts": min_of("event_ts").where(speed == 0),
        },
    )
    return totals.select(
        "record_id",
        "incident_id",
        *TICK_KEYS,
        F.zeroifnull("followups").alias("followups"),
        "min_speed",
        F.try_divide("speed_sum", "speeds").alias("mean_speed"),
        "first_stop_ts",
    )


def incident_followup_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Correlate each incident report with the same vehicle's readings over the next ten minutes.

    For a hot device id, an interval join would pair every report with every record in its window.
    Instead, each micro-batch recomputes the running totals of the affected (device, period) groups.
    """
    run = run or StreamRun.fresh(spark)
    emergency, vehicles = (
        run.stream_table(spark, data_dir, table).where(present(*TICK_KEYS))
        for table in ("emergency_records", "vehicle_records")
    )
    reports = deduplicate_stream(emergency.where("has_incident"), run).select(
        "record_id", *TICK_KEYS, "incident_id", F.lit(True).alias("is_report")
    )
    readings = deduplicate_stream(vehicles, run).select(
        "record_id",
        *TICK_KEYS,
        SPEED.only("speed").alias("speed"),
        F.lit(False).alias("is_report"),
    )
    period_rows = assign_periods(
        union_all([reports, readings]),
        FOLLOWUP_WINDOW_S,
        reading_ts=F.when(~F.col("is_report"), F.col("event_ts")),
        probe_ts=F.when(F.col("is_report"), add_seconds("event_ts", FOLLOWUP_WINDOW_S)),
        include_end=True,
    )
    return recompute_affected_groups(
        period_rows,
        run,
        "followup_rows",
        groups=["device_id", PERIOD],
        period=PERIOD,
        period_s=FOLLOWUP_WINDOW_S,
        compute=followups,
        results=KeyedTable(spark, run.data("followups"), ["record_id"]),
        only_with=F.col("is_report"),
    )


def find_fixes_near_incidents(
    gps_fixes: DataFrame, reports: DataFrame, num_salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Join GPS fixes to other devices' geolocated reports within one kilometre and the preceding five minutes."""
    incident_point = Point("scene_latitude", "scene_longitude")
    nearby_fixes = join_within_radius(
        gps_fixes.select("record_id", *TICK_KEYS, *DEFAULT_POINT),
        reports.select("incident_id", *TICK_KEYS, *DEFAULT_POINT).toDF(
            "incident_id", "reporter", "report_ts", *incident_point
        ),
        incident_point,
        WARNING_RADIUS_KM,
        TimeBand("event_ts", "report_ts", 0, WARNING_WINDOW_S),
        only_if=F.col("device_id") != F.col("reporter"),
        stream_salts=num_salts,
    )
    return nearby_fixes.select("incident_id", *TICK_KEYS, "record_id", "distance_km")


def _min_distance_per_fix(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("incident_id", *TICK_KEYS, "record_id").agg(
        F.min("distance_km").alias("distance_km")
    )


def incident_warning_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit warnings for other vehicles near a recently reported active incident.

    Each matching GPS fix is appended to ``<root>/data/warnings`` in the micro-batch that finds it,
    once per incident regardless of how many of that incident's reports it matches.
    """
    run = run or StreamRun.fresh(spark)
    reports = get_incident_reports(
        run.stream_table(spark, data_dir, "emergency_records")
    )
    active_reports = filter_valid_positions(
        reports.where(present("device_id") & (F.col("incident_status") == "Active")),
        "location",
    )
    gps_fixes = fixes(run.stream_table(spark, data_dir, "gps_records"))
    pairs = find_fixes_near_incidents(
        deduplicate_stream(gps_fixes, run),
        deduplicate_stream(active_reports, run),
        run.salts,
    )
    warnings = transform_and_append(pairs, run, "warnings", _min_distance_per_fix)
    return warnings.groupBy("incident_id", "device_id").agg(
        F.min("event_ts").alias("warned_ts"),
        F.count_distinct("record_id").alias("fixes"),
        F.min("distance_km").alias("closest_km"),
    )
