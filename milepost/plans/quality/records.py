"""Record-level audits: delivery delays, clock skew, invalid values, congestion levels and position strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, MINUTE, seconds_between, utc_date
from milepost.functions.columns import present
from milepost.functions.geo import DEFAULT_POINT, is_well_formed_position, with_position
from milepost.functions.road import (
    PERCENT,
    SPEED,
    TEMPERATURE,
    congestion_level,
    reported_level,
)
from milepost.operators.quantiles import quantile, with_quantile_ranks
from milepost.plans.inputs import union_all
from milepost.sources.tables import TICK_KEYS, read_records, read_table
from milepost.topics import GPS, VEHICLE, Topic

# Range checks applied to every table that has these columns.
_VALID_RANGES = {
    "speed": SPEED,
    "fuel_level": PERCENT,
    "current_speed": SPEED,
    "temperature": TEMPERATURE,
    "humidity": PERCENT,
}


def _position_column(records: DataFrame) -> str:
    return "location" if "location" in records.columns else "coordinates"


def compute_delivery_delays(tables: Mapping[Topic, DataFrame]) -> DataFrame:
    """Summarize event-to-send delay in seconds per table and send date, without correcting for clock skew."""
    group_keys = ["table_name", "sent_date"]
    delay = F.col("delay_s")
    delays = union_all(
        records.where(present("event_ts")).select(
            F.lit(topic.table).alias("table_name"),
            utc_date("sent_ts").alias("sent_date"),
            "record_id",
            seconds_between("event_ts", "sent_ts").alias("delay_s"),
        )
        for topic, records in tables.items()
    )
    return (
        with_quantile_ranks(delays, group_keys, "delay_s", "record_id", distinct=True)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay < 0).alias("clock_ahead"),
            F.count_if(delay > 2 * MINUTE).alias("over_two_minutes"),
            quantile("delay_s", 0.5).alias("median_s"),
            quantile("delay_s", 0.99).alias("p99_s"),
            F.max(delay).alias("max_s"),
        )
    )


def delivery_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between event time and send time, per stream and day."""
    return compute_delivery_delays(read_records(spark, data_dir))


def compute_clock_skew(records: DataFrame) -> DataFrame:
    """Estimate each device's clock skew from its deduplicated records.

    A record cannot be sent before it is measured, so ``max_lead_s`` is a lower bound on how far ahead
    the clock is. A clock more than a day behind the send time is assumed to have been reset.
    """
    skew = seconds_between("sent_ts", "event_ts")
    ahead_count = F.count_if(skew > 0)
    reset_count = F.count_if(skew < -DAY)
    return (
        records.where(present(*TICK_KEYS))
        .select("record_id", *TICK_KEYS, "sent_ts")
        .distinct()
        .groupBy("device_id")
        .agg(
            F.count("*").alias("records"),
            ahead_count.alias("ahead"),
            reset_count.alias("reset"),
            F.greatest(F.max(skew), F.lit(0.0)).alias("max_lead_s"),
            F.max(F.when((skew > 0) | (skew < -DAY), F.col("sent_ts"))).alias(
                "last_wrong_ts"
            ),
            F.when(ahead_count > 0, "fast")
            .when(reset_count > 0, "reset")
            .otherwise("sound")
            .alias("verdict"),
        )
    )


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices whose clocks run fast or were reset, and whose records a watermark would drop."""
    return compute_clock_skew(read_table(spark, data_dir, VEHICLE.table))


def profile_column_quality(records: DataFrame) -> DataFrame:
    """Return one row per checked column of a record table, with counts of null, invalid and valid values."""
    position_col = _position_column(records)
    checks: dict[str, Column] = {
        "device_id": F.trim("device_id") != "",
        "event_ts": F.abs(seconds_between("event_ts", "sent_ts")) <= DAY,
        position_col: F.when(present(position_col), present("latitude")),
        **{
            name: valid_range.holds(name)
            for name, valid_range in _VALID_RANGES.items()
            if name in records.columns
        },
    }
    # Select only the record ID and validity flags to keep the deduplication shuffle small.
    flags = with_position(records, position_col).select(
        "record_id", *(check.alias(name) for name, check in checks.items())
    )
    column_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("records"),
            F.count_if(F.isnull(name)).alias("null_values"),
            F.count_if(~F.col(name)).alias("invalid_values"),
            F.count_if(name).alias("good_values"),
        )
        for name in checks
    ]
    return (
        flags.distinct()
        .agg(F.array(*column_counts).alias("tallies"))
        .select(F.inline("tallies"))
    )


def record_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values in the key columns and measures of all five record tables."""
    return union_all(
        profile_column_quality(records).select(
            F.lit(topic.table).alias("table_name"), "*"
        )
        for topic, records in read_records(spark, data_dir).items()
    )


def compare_congestion_levels(traffic: DataFrame) -> DataFrame:
    """Count records for each combination of reported and speed-derived congestion level."""
    unknown = F.lit("UNKNOWN")
    levels = traffic.select(
        "record_id",
        "camera_id",
        F.coalesce(reported_level(), unknown).alias("reported_level"),
        F.coalesce(congestion_level(), unknown).alias("derived_level"),
    )
    return (
        levels.distinct()
        .groupBy("reported_level", "derived_level")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("camera_id").alias("cameras"),
        )
        .withColumn(
            "share",
            F.col("records")
            / F.sum("records").over(Window.partitionBy("reported_level")),
        )
    )


def traffic_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the records' reported congestion levels with the levels derived from their speeds."""
    return compare_congestion_levels(read_table(spark, data_dir, "traffic_records"))


def validate_positions(records: DataFrame) -> DataFrame:
    """Parse each record's position string and classify it as valid, missing, out of range or malformed."""
    position_col = _position_column(records)
    status = (
        F.when(present("latitude"), "valid")
        .when(F.isnull(position_col), "missing")
        .when(is_well_formed_position(position_col), "out_of_range")
        .otherwise("malformed")
    )
    parsed = with_position(
        records.select("record_id", position_col).distinct(), position_col
    )
    return parsed.select("record_id", status.alias("verdict"), *DEFAULT_POINT)


def coordinate_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vehicle and GPS position strings into numeric coordinates, reporting the reason for any failure."""
    return union_all(
        validate_positions(read_table(spark, data_dir, topic.table)).select(
            F.lit(topic.table).alias("table_name"), "*"
        )
        for topic in (VEHICLE, GPS)
    )
