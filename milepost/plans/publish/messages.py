"""Build keyed JSON messages and publish them to the message bus.

Messages are first written to an outbox, a Parquet directory partitioned by topic. Sends read from
the outbox, so a retry sends identical bytes and can skip messages that are already on the bus.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import format_iso_timestamp
from milepost.functions.columns import present
from milepost.functions.road import DESTINATION, Destination
from milepost.functions.wire import serialize_record, name_based_uuid
from milepost.plans.inputs import union_all
from milepost.plans.publish import records
from milepost.plans.publish.journeys import filter_before_arrival
from milepost.plans.publish.providers import PROVIDERS, read_ticks_and_responses
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import Broker, decode_messages, encode_messages
from milepost.sources.scratch import make_scratch_path, materialize
from milepost.sources.tables import read_table
from milepost.topics import EVENT_TS, RECORD_ID, TOPICS, Topic

_MESSAGE_KEYS = ["topic", "msg_key"]
_RECORD_BUILDERS = {
    "vehicle": records.vehicle_record,
    "gps": records.gps_record,
    "traffic": records.traffic_record,
    "weather": records.weather_record,
    "emergency": records.emergency_record,
}

logger = logging.getLogger(__name__)


def build_tick_messages(
    ticks: DataFrame, responses: DataFrame, topics: Sequence[Topic] = TOPICS
) -> DataFrame:
    """Build one message per tick and topic, with a deterministic key derived from the tick and record kind."""
    enriched = records.enrich_ticks(ticks, responses, PROVIDERS)
    key_columns = {
        f"_{topic.kind}_id": name_based_uuid(
            F.concat_ws("/", F.lit(topic.kind), "tick_id", "wire_timestamp")
        )
        for topic in topics
    }

    def build_message(topic: Topic, key: Column) -> Column:
        computed = _RECORD_BUILDERS[topic.kind]()
        values = {
            field: computed.get(field.column, F.col(field.column))
            for field in topic.fields
        }
        return F.struct(
            F.lit(topic.name).alias("topic"),
            computed.get("origin", F.lit(None).cast("string")).alias("origin"),
            key.alias("msg_key"),
            serialize_record(
                {**values, RECORD_ID: key, EVENT_TS: F.col("wire_timestamp")}
            ).alias("msg_value"),
        )

    exploded = F.inline(
        F.array(
            *(
                build_message(topic, F.col(key))
                for topic, key in zip(topics, key_columns)
            )
        )
    )
    return (
        enriched.withColumns(key_columns)
        .select("tick_id", "device_id", "wire_timestamp", exploded)
        .select(
            "tick_id",
            "topic",
            "device_id",
            "wire_timestamp",
            "origin",
            "msg_key",
            "msg_value",
        )
    )


def build_replay_messages(tables: Mapping[Topic, DataFrame]) -> DataFrame:
    """Build one message per distinct stored record, serializing every field losslessly."""

    def build_topic_messages(topic: Topic, df: DataFrame) -> DataFrame:
        values = {field: F.col(field.column) for field in topic.fields}
        return (
            df.select(*values.values())
            .distinct()
            .withColumn("wire_timestamp", format_iso_timestamp("event_ts"))
            .select(
                F.lit(topic.name).alias("topic"),
                F.col("record_id").alias("msg_key"),
                serialize_record({**values, EVENT_TS: F.col("wire_timestamp")}).alias(
                    "msg_value"
                ),
                "wire_timestamp",
                sum(present(value).cast("int") for value in values.values()).alias(
                    "field_count"
                ),
            )
        )

    return union_all(build_topic_messages(topic, df) for topic, df in tables.items())


def write_outbox(messages: DataFrame, outbox_path: str | None = None) -> DataFrame:
    """Write UTF-8 encoded messages to a new directory partitioned by topic, and read them back as strings."""
    spark = messages.sparkSession
    encoded = encode_messages(messages)
    outbox_path = outbox_path or make_scratch_path(spark, "outbox")
    encoded.write.partitionBy("topic").parquet(outbox_path)
    return decode_messages(
        spark.read.schema(encoded.schema).parquet(outbox_path).select(messages.columns)
    )


def deliver(
    messages: DataFrame,
    broker: Broker,
    topics: Sequence[Topic] = TOPICS,
    attempts: int = 3,
    mark: int | None = None,
) -> DataFrame:
    """Send the messages and report each one's partition and offset, or its failure reason.

    The end of each topic is marked before the first attempt. Only messages after that mark are read back,
    both to find what a retry must resend and to build the report. To resume an interrupted delivery,
    pass the ``mark`` it logged. A task that is lost mid-send can still produce duplicates, which are
    reported in ``copies``.
    """
    spark = messages.sparkSession
    topic_names = [topic.name for topic in topics]
    is_resumed = mark is not None
    within_size_limit = (
        F.octet_length("msg_key") + F.octet_length("msg_value")
        <= broker.max_message_bytes
    )
    mark = mark if is_resumed else broker.mark()
    logger.info("delivering from mark %d", mark)

    def read_delivered() -> DataFrame:
        return decode_messages(broker.read_since(spark, topic_names, mark))

    failure_reason = "sent, but not found on the bus"
    pending = messages.where(within_size_limit).select(*_MESSAGE_KEYS, "msg_value")
    for attempt in range(1, attempts + 1):
        if is_resumed or attempt > 1:
            pending = materialize(pending.join(read_delivered(), _MESSAGE_KEYS, "anti"))
        try:
            broker.send(pending)
            break
        except (PySparkException, Py4JJavaError) as error:
            failure_reason = str(getattr(error, "java_exception", error)).partition(
                "\n"
            )[0]
            logger.warning(
                "attempt %d of %d to send failed: %s", attempt, attempts, failure_reason
            )

    first_position = F.min(F.struct("partition_no", "msg_offset")).alias("place")
    receipts = (
        read_delivered()
        .groupBy(_MESSAGE_KEYS)
        .agg(first_position, F.count("*").alias("copies"))
    )
    submitted = messages.withColumn("fits", within_size_limit).drop("msg_value")
    is_delivered = present("place")
    return submitted.join(receipts, _MESSAGE_KEYS, "left").select(
        *messages.drop("msg_value").columns,
        is_delivered.alias("delivered"),
        "place.*",
        F.zeroifnull("copies").alias("copies"),
        F.when(
            ~is_delivered,
            F.when(F.col("fits"), failure_reason).otherwise("too large to send"),
        ).alias("failure"),
    )


def publish_journey_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    topics: Sequence[Topic] | None = None,
    destination: Destination = DESTINATION,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Write five keyed JSON messages to the outbox at ``target`` for each tick before its device's arrival.

    The messages are then sent if a broker is configured.
    """
    ticks, responses = read_ticks_and_responses(spark, data_dir)
    messages = build_tick_messages(
        filter_before_arrival(ticks, destination),
        responses,
        topics or deployment.topics,
    )
    messages = write_outbox(messages, target)
    if deployment.broker:
        deployment.broker.send(messages)
    return messages


def publish_delivery_report(
    spark: SparkSession, data_dir: str, deployment: DeploymentConfig | None = None
) -> DataFrame:
    """Send the journey messages and report each one's partition and offset, or its failure reason.

    If no broker is configured, every message is reported as not sent.
    """
    deployment = deployment or DeploymentConfig.of(spark)
    messages = publish_journey_messages(spark, data_dir, topics=deployment.topics)
    if deployment.broker:
        return deliver(
            messages.select("tick_id", *_MESSAGE_KEYS, "msg_value"),
            deployment.broker,
            deployment.topics,
        )
    return messages.select(
        "tick_id",
        *_MESSAGE_KEYS,
        F.lit(False).alias("delivered"),
        F.lit(None).cast("int").alias("partition_no"),
        F.lit(None).cast("long").alias("msg_offset"),
        F.lit(0).cast("long").alias("copies"),
        F.lit("not sent: no broker is configured").alias("failure"),
    )


def lake_replay_to_topics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Write stored records as keyed JSON to the outbox at ``target``, and send them if a broker is configured."""
    tables = {
        topic: read_table(spark, data_dir, topic.table) for topic in deployment.topics
    }
    messages = write_outbox(build_replay_messages(tables), target)
    if deployment.broker:
        deployment.broker.send(messages)
    return messages
