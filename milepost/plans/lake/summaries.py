"""Derived tables: the daily traffic summary and each device's vehicle profile history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, utc_date
from milepost.functions.columns import normalize_text, present
from milepost.functions.road import SPEED
from milepost.operators.folds import count_of
from milepost.operators.runs import collapse_runs
from milepost.operators.sequences import Sequences
from milepost.plans.inputs import build_device_timelines
from milepost.sources.scratch import make_scratch_path, materialize
from milepost.sources.tables import read_table
from milepost.sources.versioned import KeyedTable

_CAMERA_DAY_KEYS = ["camera_id", "event_date"]
_CAMERA_DAY_LOAD_KEYS = [*_CAMERA_DAY_KEYS, "load_date"]
_EPOCH = date(1970, 1, 1)


def merge_daily_loads(
    summary: KeyedTable, traffic: DataFrame, through: date | None = None
) -> None:
    """Upsert daily loads up to and including ``through``, oldest first. A load is the records sent on one UTC day.

    The summary stores aggregates and source row counts per camera, event date and load date. Any load
    whose row count has grown is re-aggregated, regardless of age; the others are only counted, which
    avoids shuffling their records. Only changed aggregates are written.
    """
    traffic = traffic.where(present("camera_id", "event_ts")).withColumn(
        "load_date", utc_date("sent_ts")
    )
    if through is not None:
        traffic = traffic.where(
            F.col("sent_ts") < _start_of_day(through + timedelta(days=1))
        )
    summary.declare(_aggregate_loads(traffic).schema)
    existing_df = summary.read()
    row_deltas = traffic.selectExpr("load_date", "1L AS rows").union(
        existing_df.selectExpr("load_date", "-rows_read")
    )
    pending_dates = sorted(
        day
        for day, delta in row_deltas.groupBy("load_date").sum("rows").collect()
        if delta > 0
    )
    if not pending_dates:
        return
    is_pending = F.col("load_date").isin(pending_dates)
    # Aggregate all pending loads in one pass. Duplicates share a sent_ts, so they fall in the same load.
    load_totals = _aggregate_loads(
        traffic.where(
            is_pending & (F.col("sent_ts") >= _start_of_day(pending_dates[0]))
        )
    )
    changed_df = materialize(
        load_totals.join(
            existing_df.where(is_pending), [*_CAMERA_DAY_LOAD_KEYS, "rows_read"], "anti"
        )
    )
    for load_date in pending_dates:
        summary.write(
            summary.next_version(), changed_df.where(F.col("load_date") == load_date)
        )


def _start_of_day(day: date) -> Column:
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * DAY))


def _aggregate_loads(traffic: DataFrame) -> DataFrame:
    readings = traffic.groupBy(
        "record_id",
        "camera_id",
        utc_date("event_ts").alias("event_date"),
        "load_date",
        SPEED.only("current_speed").alias("speed"),
        "road_closure",
    ).count()
    return readings.groupBy(_CAMERA_DAY_LOAD_KEYS).agg(
        F.min("speed").alias("min_speed"),
        F.count("*").alias("readings"),
        F.count_if("road_closure").alias("closure_reports"),
        F.count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
        F.sum("count").alias("rows_read"),
    )


def traffic_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally refresh the daily per-camera summary at ``target``. Late records update earlier days."""
    summary = KeyedTable(
        spark,
        target or make_scratch_path(spark, "traffic-summary"),
        _CAMERA_DAY_LOAD_KEYS,
    )
    merge_daily_loads(summary, read_table(spark, data_dir, "traffic_records"), through)
    camera_days = summary.read().groupBy(_CAMERA_DAY_KEYS)
    return camera_days.agg(
        F.sum("readings").alias("readings"),
        F.sum("closure_reports").alias("closure_reports"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        F.min("min_speed").alias("min_speed"),
        F.count("*").alias("loads"),
        F.max("load_date").alias("last_load_date"),
    )


def build_profile_versions(vehicles: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per contiguous period in which a device reported the same vehicle profile."""
    profile = F.struct(
        normalize_text("make").alias("make"), "model", "model_year", "fuel_type"
    ).alias("profile")
    complete_df = vehicles.where(present("make", "model", "model_year", "fuel_type"))
    runs = collapse_runs(
        build_device_timelines(complete_df, profile),
        lambda a, b: a["profile"] == b["profile"],
        ["profile"],
    )
    versions = Sequences.of(materialize(runs), ["device_id"], ["first"]).with_totals(
        so_far={"version_no": count_of()}
    )
    return versions.rows.select(
        "device_id",
        "version_no",
        "first.profile.*",
        F.col("first.event_ts").alias("valid_from"),
        F.col("following.event_ts").alias("valid_to"),
        F.col("rows").alias("records"),
    )


def vehicle_profile_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each device's vehicle profile history to the new directory ``target``."""
    return materialize(
        build_profile_versions(read_table(spark, data_dir, "vehicle_records")), target
    )
