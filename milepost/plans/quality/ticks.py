"""Combine the five records of each tick into a wide row and report ticks with missing records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date
from milepost.functions.columns import any_of, present
from milepost.plans.inputs import (
    combine_first_sent_records,
    select_tick_columns,
    union_all,
)
from milepost.sources.tables import TICK_KEYS, read_records
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_keyed_table
from milepost.streaming.state import with_optional_watermark
from milepost.topics import TOPICS, Topic

# Per record kind, maps each source column to its name in the wide row.
_WIDE_COLUMNS = {
    "vehicle": {name: name for name in ("location", "speed", "fuel_level")},
    "gps": {"speed": "gps_speed"},
    "traffic": {name: name for name in ("camera_id", "traffic_level", "current_speed")},
    "weather": {
        name: name for name in ("temperature", "weather_condition", "air_quality_index")
    },
    "emergency": {name: name for name in ("has_incident", "incident_id")},
}


def wide_ticks(tables: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return one row per tick with its records' main columns; ``streams`` counts the tables containing the tick."""
    tables_by_kind = {topic.kind: records for topic, records in tables.items()}
    ticks = combine_first_sent_records(
        **{
            kind: select_tick_columns(records, *_WIDE_COLUMNS[kind])
            for kind, records in tables_by_kind.items()
        }
    )
    return ticks.select(
        *TICK_KEYS,
        sum(present(kind).cast("int") for kind in tables_by_kind).alias("streams"),
        *(
            F.col(f"{kind}.{column}").alias(name)
            for kind in tables_by_kind
            for column, name in _WIDE_COLUMNS[kind].items()
        ),
    )


def tick_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the five records of each tick into one wide row."""
    return wide_ticks(read_records(spark, data_dir))


def tick_fan_in_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain a table of wide ticks, upserting each row as the tick's five records arrive.

    All streams feed a single aggregation, so each tick needs one state entry instead of the eight
    that four stream-stream joins would keep, and a missing record does not block output.
    """
    run = run or StreamRun.fresh(spark)
    streams = {
        topic: with_optional_watermark(
            run.stream_table(spark, data_dir, topic.table), run
        )
        for topic in TOPICS
    }
    return run_to_keyed_table(wide_ticks(streams), run, "wide_ticks", TICK_KEYS)


def compute_completeness(tables: Mapping[Topic, DataFrame]) -> DataFrame:
    """Count ticks per device and day: total, complete, missing from each table, and reissued under multiple IDs."""
    kinds = [topic.kind for topic in tables]
    record_ids = union_all(
        records.where(present(*TICK_KEYS)).select(
            *TICK_KEYS, F.col("record_id").alias(topic.kind)
        )
        for topic, records in tables.items()
    )
    # One flag per table: null if the tick is missing, otherwise whether it has multiple record IDs.
    ticks = record_ids.groupBy(*TICK_KEYS).agg(
        *((F.min(kind) != F.max(kind)).alias(kind) for kind in kinds)
    )
    return ticks.groupBy("device_id", utc_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("ticks"),
        F.count_if(present(*kinds)).alias("complete"),
        *(F.count_if(F.isnull(kind)).alias(f"no_{kind}") for kind in kinds),
        F.count_if(any_of(*map(F.col, kinds))).alias("reissued"),
    )


def tick_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the five streams by counting missing and reissued ticks."""
    return compute_completeness(read_records(spark, data_dir))
