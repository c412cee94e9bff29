"""Input filters and helpers for the record tables, shared across subject areas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike, present
from milepost.functions.geo import DEFAULT_POINT, filter_valid_positions
from milepost.functions.road import AIR_QUALITY, has_valid_speeds
from milepost.operators.sequences import Sequences
from milepost.sources.tables import EVENT_ORDER, TICK_KEYS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_device_timelines(records: DataFrame, *columns: ColumnLike) -> Sequences:
    """Return each device's distinct, timestamped records in event order, with the given extra columns."""
    return _sequence_by_device(records).select(*columns).distinct()


def build_located_timelines(
    records: DataFrame, position_column: str, *columns: ColumnLike
) -> Sequences:
    """Build device timelines from records with a valid position. ``columns`` may use its latitude and longitude."""
    return (
        _sequence_by_device(records)
        .transform(lambda df: filter_valid_positions(df, position_column))
        .select(*columns)
        .distinct()
    )


def _sequence_by_device(records: DataFrame) -> Sequences:
    return Sequences.of(records.where(present(*TICK_KEYS)), ["device_id"], EVENT_ORDER)


def fixes(gps: DataFrame) -> DataFrame:
    """Return GPS records with a device id, an event time and a valid position."""
    return filter_valid_positions(gps.where(present(*TICK_KEYS)), "coordinates")


def build_tracks(gps: DataFrame) -> Sequences:
    """Return each device's distinct GPS fixes in event order."""
    return build_located_timelines(gps, "coordinates", *DEFAULT_POINT)


def get_flow_readings(traffic: DataFrame) -> DataFrame:
    """Return traffic records with a camera id, an event time, and valid current and free-flow speeds."""
    return traffic.where(present("camera_id", "event_ts") & has_valid_speeds())


def air_readings(weather: DataFrame) -> DataFrame:
    """Return weather records with an event time, a valid position and an in-range air quality index."""
    return filter_valid_positions(
        weather.where(present("event_ts") & AIR_QUALITY.holds("air_quality_index")),
        "location",
    )


def get_incident_reports(emergency: DataFrame) -> DataFrame:
    """Return emergency records that report an incident and have an incident id and an event time."""
    return emergency.where(F.col("has_incident") & present("incident_id", "event_ts"))


def get_incident_onsets(located_reports: DataFrame) -> DataFrame:
    """Return one row per incident with the event time and position of its first report."""
    first_report = F.min(F.struct(*EVENT_ORDER, *DEFAULT_POINT)).alias("first")
    return (
        located_reports.groupBy("incident_id")
        .agg(first_report)
        .select("incident_id", "first.*")
        .drop("record_id")
    )


def first_non_null(column: str) -> Column:
    """Return an aggregate expression for the column's first non-null value in event order."""
    return F.min_by(column, F.when(present(column), F.struct(*EVENT_ORDER)))


def last_non_null(column: str) -> Column:
    """Return an aggregate expression for the column's last non-null value in event order."""
    return F.max_by(column, F.when(present(column), F.struct(*EVENT_ORDER)))


def combine_first_sent_records(**tables: DataFrame) -> DataFrame:
    """Combine record tables into one row per tick, with one struct per table named after its keyword argument.

    Each struct holds that table's earliest-sent record for the tick, or null if there is none.
    Aggregating over a union takes a single shuffle, whereas outer joins would take several.
    """
    send_order = ("sent_ts", "record_id")
    combined = union_all(
        records.where(present(*TICK_KEYS)).select(
            *TICK_KEYS,
            F.struct(*send_order, *records.drop(*TICK_KEYS, *send_order).columns).alias(
                name
            ),
        )
        for name, records in tables.items()
    )
    return combined.groupBy(*TICK_KEYS).agg(
        *(F.min(name).alias(name) for name in tables)
    )


def select_tick_columns(records: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select the given columns plus those required by :func:`combine_first_sent_records`."""
    return records.select(*TICK_KEYS, "sent_ts", "record_id", *columns)


def aggregate_max_per_tick(*measures: DataFrame) -> DataFrame:
    """Return the per-tick maximum of every non-key column in the inputs. Duplicates do not affect the result."""
    combined = union_all(measures).where(present(*TICK_KEYS))
    return combined.groupBy(*TICK_KEYS).agg(
        *(F.max(name).alias(name) for name in combined.drop(*TICK_KEYS).columns)
    )
