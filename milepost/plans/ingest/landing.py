"""The main ingestion job: stream five topics into five checkpointed Parquet sinks.

No filtering is applied. Duplicate and late messages are retained, and a message that is not a JSON
object is written as a row of nulls, so the lake has exactly one row per message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.wire import with_parsed_record
from milepost.plans.inputs import union_all
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import BUS_POSITION_COLUMNS, MessageBus
from milepost.streaming.progress import logging_progress
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import parquet_sink, read_committed_output
from milepost.topics import EVENT_TS, IDENTITY_FIELDS, TOPICS, Topic

# How far the watermark lags the latest event time. Ingestion is stateless, so no late rows are dropped.
WATERMARK_DELAY_S = 120


def parse_topic_records(
    messages: DataFrame, topic: Topic, run_no: int | None = None
) -> DataFrame:
    """Parse a topic's messages using its declared schema and add an event-time watermark.

    If ``run_no`` is given, each record also includes its bus position and run number for provenance.
    """
    provenance_columns = (
        [] if run_no is None else [*BUS_POSITION_COLUMNS, F.lit(run_no).alias("run_no")]
    )
    records = with_parsed_record(messages, topic.declared).select(
        "record.*", *provenance_columns
    )
    return records.withWatermark(EVENT_TS.wire, f"{WATERMARK_DELAY_S} seconds")


def land_topics(
    spark: SparkSession,
    bus: MessageBus,
    run: StreamRun,
    topics: Sequence[Topic] = TOPICS,
    run_no: int | None = None,
) -> dict[Topic, DataFrame]:
    """Ingest the topics concurrently into ``<root>/data/<topic>`` and return each one's committed output.

    Each topic has its own streaming query and checkpoint. If one query fails, all are stopped.
    """
    streams = {
        topic: parse_topic_records(
            bus.subscribe(spark, [topic.name], run.batch_limit), topic, run_no
        )
        for topic in topics
    }
    run_concurrently(
        *(parquet_sink(stream, run, topic.name) for topic, stream in streams.items())
    )
    return {
        topic: read_committed_output(stream, run, topic.name)
        for topic, stream in streams.items()
    }


def get_landed_messages(records_by_topic: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return each message's bus position, identity and run number. Requires records ingested with a ``run_no``."""
    identity_columns = [
        F.col(field.wire).alias(field.column) for field in IDENTITY_FIELDS
    ]
    return union_all(
        records.select(*BUS_POSITION_COLUMNS, *identity_columns, "run_no")
        for records in records_by_topic.values()
    )


def summarise_landed(records_by_topic: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return one row of summary statistics per ingested topic."""

    def build_topic_rows(topic: Topic, records: DataFrame) -> DataFrame:
        rows = records.select(
            *(field.wire for field in IDENTITY_FIELDS), F.lit(True).alias("is_landed")
        )
        # Add a metadata row so that a topic with no records is still reported.
        metadata_row = records.sparkSession.range(1, numPartitions=1).select(
            F.lit(len(records.columns)).alias("fields")
        )
        return union_all([rows, metadata_row]).withColumn("topic", F.lit(topic.name))

    return (
        union_all(
            build_topic_rows(topic, records)
            for topic, records in records_by_topic.items()
        )
        .groupBy("topic")
        .agg(
            F.count("is_landed").alias("landed_rows"),
            (F.count("is_landed") - F.count("id")).alias("rows_without_id"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("deviceId").alias("distinct_devices"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.max("fields").alias("field_count"),
        )
    )


def ingest_all_topics(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest the five telemetry topics concurrently and summarise the output per topic."""
    run = run or StreamRun.fresh(spark)
    with logging_progress(spark, run):
        return summarise_landed(
            land_topics(spark, deployment.bus(data_dir), run, deployment.topics)
        )


def ingest_live_broker(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig | None = None,
) -> DataFrame:
    """Ingest all five topics using the broker, lake and limits from the deployment configuration.

    If no broker is configured, replay the archive in ``data_dir``. The ``source`` column shows which was used.
    """
    deployment = deployment or DeploymentConfig.of(spark)
    summary = ingest_all_topics(
        spark, data_dir, run or deployment.run(spark), deployment
    )
    return summary.withColumn(
        "source", F.lit("kafka" if deployment.broker else "archive")
    )


def ingest_vehicle_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest vehicle telemetry using the topic's declared schema."""
    return _land_single_topic(
        spark, deployment.bus(data_dir), run, deployment.topic("vehicle")
    )


def ingest_gps_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest GPS readings using the topic's declared schema."""
    return _land_single_topic(
        spark, deployment.bus(data_dir), run, deployment.topic("gps")
    )


def ingest_traffic_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest traffic camera records using the topic's declared schema."""
    return _land_single_topic(
        spark, deployment.bus(data_dir), run, deployment.topic("traffic")
    )


def ingest_weather_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest weather readings using the topic's declared schema."""
    return _land_single_topic(
        spark, deployment.bus(data_dir), run, deployment.topic("weather")
    )


def ingest_emergency_topic(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Ingest emergency reports using the topic's declared schema."""
    return _land_single_topic(
        spark, deployment.bus(data_dir), run, deployment.topic("emergency")
    )


def _land_single_topic(
    spark: SparkSession, bus: MessageBus, run: StreamRun | None, topic: Topic
) -> DataFrame:
    return land_topics(spark, bus, run or StreamRun.fresh(spark), [topic])[topic]
