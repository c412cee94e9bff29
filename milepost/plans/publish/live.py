"""Streaming publication of device ticks.

Sent messages can't be retracted when a late tick shows that a device arrived earlier, so the stream
only writes to a staging table. Ticks are published later, after re-filtering against known arrivals.
"""

from __future__ import annotations

import time
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.road import DESTINATION, Destination
from milepost.plans.publish.journeys import (
    ARRIVING,
    EN_ROUTE,
    commit_tick_batch,
    committed_ticks_table,
    with_after_arrival_flag,
)
from milepost.plans.publish.messages import build_tick_messages
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import decode_messages, encode_messages
from milepost.sources.files import StoragePath
from milepost.sources.tables import TICK_KEYS, read_table
from milepost.sources.versioned import KeyedTable, VersionedTable
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink

BUFFER_DELAY_S = 120


def overtaken_ticks(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of published ticks that a later batch showed to be after their device's arrival."""
    return KeyedTable(spark, run.data("overtaken_ticks"), ["tick_id"])


def publish_journey_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
    destination: Destination = DESTINATION,
    hold_back_s: float = BUFFER_DELAY_S,
) -> DataFrame:
    """Publish each device's incoming ticks until it arrives, and return the messages produced so far.

    With a trigger, ticks are buffered for ``hold_back_s`` seconds after ingestion. Without one, they are
    published once the whole backlog is read, so the batch limit doesn't affect the result. Messages are
    committed to ``<root>/data/outbox``, then sent if a broker is configured. After a crash between these
    steps, byte-identical messages are resent. Ticks are enriched with the provider responses logged by
    publish time. See also ``overtaken_ticks``.
    """
    run = run or StreamRun.fresh(spark)
    ticks = run.stream_table(spark, data_dir, "device_ticks")
    stage = F.col("stage")
    batch = F.col("batch")
    staging_table = committed_ticks_table(
        ticks.withColumn("batch", F.lit(0).cast("long")), run.data("staged_ticks")
    )
    outbox = VersionedTable(spark, run.data("outbox"), partition_by=["topic"])
    after_arrival_table = overtaken_ticks(spark, run)
    after_arrival_table.declare(ticks.select("tick_id", *TICK_KEYS).schema)
    pending_batches = deque([(time.monotonic(), staging_table.last_version())])

    def build_messages(ready_ticks: DataFrame) -> DataFrame:
        # Tick IDs increase over time, so a range filter lets the scan skip most of the provider response log.
        in_batch = F.col("tick_id").between(
            *ready_ticks.agg(F.min("tick_id"), F.max("tick_id")).first()
        )
        responses = read_table(spark, data_dir, "provider_responses").where(in_batch)
        return encode_messages(
            build_tick_messages(ready_ticks, responses, deployment.topics)
        )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_tick_batch(
            batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
            staging_table,
            batch_id,
            destination,
        )
        pending_batches.append((time.monotonic(), batch_id))

    def flush_outbox() -> None:
        if deployment.broker and (version := outbox.last_version()) is not None:
            sent_marker = StoragePath(spark, f"{run.data('sent')}/{version}")
            if not sent_marker.exists():
                deployment.broker.send(outbox.changes(version))
                sent_marker.write_once()

    def publish_batches(last_batch_id: int | None) -> None:
        flush_outbox()
        if last_batch_id is None or outbox.has(last_batch_id):
            return
        first_batch_id = outbox.next_version()
        arrivals = staging_table.read().where(
            (stage == ARRIVING) & (batch >= first_batch_id)
        )
        if (
            first_batch_id
            and (
                min_arrival_us := arrivals.agg(
                    F.min(F.unix_micros("event_ts"))
                ).first()[0]
            )
            is not None
        ):
            since_first_arrival = F.col("event_ts") >= F.timestamp_micros(
                F.lit(min_arrival_us)
            )
            processed_ticks = (
                staging_table.read()
                .where(
                    (stage == EN_ROUTE) & (batch < first_batch_id) & since_first_arrival
                )
                .select("tick_id", *TICK_KEYS)
            )
            after_arrival_ticks = (
                with_after_arrival_flag(processed_ticks, arrivals)
                .where("overtaken")
                .drop("overtaken")
            )
            in_id_range = F.col("tick_id").between(
                *after_arrival_ticks.agg(F.min("tick_id"), F.max("tick_id")).first()
            )
            after_arrival_table.write(
                last_batch_id,
                after_arrival_ticks.join(
                    outbox.read().where(in_id_range), "tick_id", "semi"
                ),
            )
        buffered_ticks = staging_table.read().where(
            (stage == EN_ROUTE) & batch.between(first_batch_id, last_batch_id)
        )
        outbox.write(
            last_batch_id,
            build_messages(
                with_after_arrival_flag(buffered_ticks, arrivals).where("NOT overtaken")
            ),
        )
        flush_outbox()

    def publish_ready_batches() -> None:
        ready_batch_ids = []
        while (
            run.trigger
            and pending_batches
            and time.monotonic() - pending_batches[0][0] >= hold_back_s
        ):
            ready_batch_ids.append(pending_batches.popleft()[1])
        if ready_batch_ids:
            publish_batches(ready_batch_ids[-1])

    run_concurrently(
        foreach_batch_sink(ticks, run, "staged_ticks", stage_batch),
        meanwhile=publish_ready_batches,
    )
    if not run.look_only and not run.trigger:
        publish_batches(staging_table.last_version())
    return decode_messages(
        build_messages(staging_table.read().limit(0))
        if outbox.last_version() is None
        else outbox.read()
    )
