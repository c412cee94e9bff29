"""Journeys: a device's ticks in event-time order, up to its first tick at the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import seconds_between
from milepost.functions.geo import DEFAULT_POINT
from milepost.functions.road import DESTINATION, Destination
from milepost.operators.folds import count_of
from milepost.operators.lookup import join_lookup
from milepost.operators.sequences import Sequences
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table
from milepost.sources.versioned import VersionedTable
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink

EN_ROUTE = "en_route"
ARRIVING = "arriving"
AFTERWARDS = "afterwards"


def with_journey_stage(
    ticks: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Add each tick's per-device sequence number ``seq_no`` and journey ``stage``."""
    at_destination = destination.holds()
    sequences = Sequences.of(ticks, ["device_id"], ["event_ts", "tick_id"]).with_totals(
        so_far={"seq_no": count_of(), "_times_there": count_of(at_destination)}
    )
    destination_tick_count = F.col("_times_there")
    stage = (
        F.when(destination_tick_count == 0, EN_ROUTE)
        .when(at_destination & (destination_tick_count == 1), ARRIVING)
        .otherwise(AFTERWARDS)
    )
    return sequences.rows.withColumn("stage", stage).drop("_times_there")


def filter_before_arrival(
    ticks: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Return the ticks before each device first reaches the destination, with their ``seq_no``."""
    return (
        with_journey_stage(ticks, destination)
        .where(F.col("stage") == EN_ROUTE)
        .drop("stage")
    )


def journeys(ticks: DataFrame, destination: Destination = DESTINATION) -> DataFrame:
    """Summarise each device's journey through its arrival tick, or its latest tick if it has not arrived."""
    in_journey = F.col("stage") != AFTERWARDS
    start = F.min("event_ts")
    end = F.max(F.when(in_journey, F.col("event_ts")))
    return (
        with_journey_stage(ticks, destination)
        .groupBy("device_id")
        .agg(
            F.bool_or(F.col("stage") == ARRIVING).alias("arrived"),
            start.alias("start_ts"),
            end.alias("end_ts"),
            seconds_between(start, end).alias("duration_s"),
            F.count_if(in_journey).alias("journey_ticks"),
            F.count_if(~in_journey).alias("ticks_after"),
        )
    )


def journey_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's journey duration and whether it reached the destination."""
    return journeys(read_table(spark, data_dir, "device_ticks"))


def commit_tick_batch(
    ticks: DataFrame, table: VersionedTable, version: int, destination: Destination
) -> None:
    """Drop ticks after their device's earliest known arrival and commit the rest of the batch with its ``stage``.

    Arrival ticks are stored in the same commit, and later batches read back only those for their own
    devices. Dropped ticks are never needed again, because late data can only move an arrival earlier.
    """
    stage = F.col("stage")
    known_ticks = ticks.withColumn("is_new", F.lit(True))
    if table.last_version() is not None:
        known_ticks = materialize(known_ticks)
        known_ticks = known_ticks.unionByName(
            get_device_arrivals(known_ticks, table.read())
            .drop("stage")
            .withColumn("is_new", F.lit(False))
        )
    classified_ticks = with_journey_stage(known_ticks, destination)
    table.write(
        version,
        classified_ticks.where(F.col("is_new") & (stage != AFTERWARDS)).select(
            *ticks.columns, stage
        ),
    )


def get_device_arrivals(ticks: DataFrame, committed_ticks: DataFrame) -> DataFrame:
    """Return the arrival ticks in ``committed_ticks`` for the devices present in ``ticks``."""
    in_range = F.col("device_id").between(
        *ticks.agg(F.min("device_id"), F.max("device_id")).first()
    )
    arrivals = committed_ticks.where((F.col("stage") == ARRIVING) & in_range)
    return join_lookup(arrivals, ticks.select("device_id").distinct(), ["device_id"])


def with_after_arrival_flag(ticks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add an ``overtaken`` flag that is true for ticks after their device's earliest arrival."""
    sort_key = F.struct("event_ts", "tick_id")
    first_arrivals = arrivals.groupBy("device_id").agg(
        F.min(sort_key).alias("_arrival")
    )
    is_after_arrival = F.coalesce(sort_key > F.col("_arrival"), F.lit(False))
    return join_lookup(ticks, first_arrivals, ["device_id"], "left").select(
        *ticks.columns, is_after_arrival.alias("overtaken")
    )


def committed_ticks_table(ticks: DataFrame, path: str) -> VersionedTable:
    """Return the target table for :func:`commit_tick_batch`, with the schema of ``ticks`` plus ``stage``."""
    table = VersionedTable(
        ticks.sparkSession, path, partition_by=["stage"], sort_by=["device_id"]
    )
    table.declare(ticks.withColumn("stage", F.lit(EN_ROUTE)).schema)
    return table


def arrival_cut_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    destination: Destination = DESTINATION,
) -> DataFrame:
    """Ingest an out-of-order tick stream and return each device's ticks before its first arrival.

    When a late tick moves an arrival earlier, committed ticks after it are filtered out at read time.
    """
    run = run or StreamRun.fresh(spark)
    ticks = run.stream_table(spark, data_dir, "device_ticks").select(
        "tick_id", "device_id", "event_ts", *DEFAULT_POINT
    )
    table = committed_ticks_table(ticks, run.data("journey_ticks"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_tick_batch(batch_df, table, batch_id, destination)

    run_concurrently(foreach_batch_sink(ticks, run, "journey_ticks", process_batch))
    return filter_before_arrival(table.read().drop("stage"), destination)
