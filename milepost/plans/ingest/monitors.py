"""Ingestion monitoring: stream progress and heavy-hitter device detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import add_seconds
from milepost.functions.columns import present
from milepost.functions.wire import record_columns, with_parsed_record
from milepost.plans.ingest.landing import WATERMARK_DELAY_S
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import BUS_POSITION_COLUMNS
from milepost.streaming.frequent import track_frequent_items
from milepost.streaming.progress import logging_progress
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import transform_and_append, run_to_keyed_table
from milepost.topics import DEVICE_ID, EVENT_TS

# With this many counters, estimates undercount by less than 0.25% of a topic's messages. A 1.5%
# threshold therefore reports every device above 2% and none below 1%.
HEAVY_HITTER_COUNTERS = 400
HEAVY_HITTER_SHARE = 0.015


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Consume the bus in micro-batches of ``run.batch_limit``, log each, and aggregate the log per partition.

    Each batch's partition statistics are written to ``<root>/data/partition_progress``; its input
    row count, duration, watermark and dropped row count are written to ``<root>/progress``.
    """
    run = run or StreamRun.fresh(spark)
    messages = (
        with_parsed_record(
            deployment.subscribe(spark, data_dir, run.batch_limit), [EVENT_TS]
        )
        .select(
            *BUS_POSITION_COLUMNS,
            F.octet_length("msg_value").alias("value_bytes"),
            *record_columns([EVENT_TS]),
        )
        .withWatermark("event_ts", f"{WATERMARK_DELAY_S} seconds")
    )
    with logging_progress(spark, run):
        progress_log = transform_and_append(
            messages, run, "partition_progress", _aggregate_partition_stats
        )

    topic_max_event_ts = F.max(F.max("newest_ts")).over(Window.partitionBy("topic"))
    return progress_log.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        add_seconds(topic_max_event_ts, -WATERMARK_DELAY_S).alias("watermark_ts"),
        F.count("*").alias("batches"),
    )


def _aggregate_partition_stats(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "partition_no").agg(
        F.count("*").alias("messages"),
        F.zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("event_ts").alias("newest_ts"),
    )


def heavy_hitter_devices_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Detect heavy-hitter device ids using a fixed number of counters per topic."""
    run = run or StreamRun.fresh(spark)
    messages = with_parsed_record(
        deployment.subscribe(spark, data_dir, run.batch_limit), [DEVICE_ID]
    )
    device_messages = messages.select("topic", *record_columns([DEVICE_ID])).where(
        present("device_id")
    )
    return (
        run_to_keyed_table(
            track_frequent_items(
                device_messages, "topic", "device_id", HEAVY_HITTER_COUNTERS
            ),
            run,
            "busy_devices",
            ["topic"],
        )
        .select(
            "topic",
            "total",
            F.inline(F.arrays_zip("items", "counts")).alias(
                "device_id", "approx_messages"
            ),
        )
        .where(F.col("approx_messages") > F.col("total") * HEAVY_HITTER_SHARE)
        .select(
            "topic",
            "device_id",
            F.col("total").alias("topic_messages"),
            "approx_messages",
        )
    )
