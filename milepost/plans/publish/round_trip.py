"""End-to-end pipeline: publish pending ticks to the bus, land them in the lake and reconcile the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.road import DESTINATION, Destination
from milepost.plans.ingest.landing import land_topics
from milepost.plans.inputs import union_all
from milepost.plans.publish.messages import deliver, publish_journey_messages
from milepost.settings import DeploymentConfig
from milepost.sources.bus import ArchiveBus, MessageBus, encode_messages
from milepost.sources.files import StoragePath
from milepost.streaming.progress import logging_progress
from milepost.streaming.run import StreamRun

# Maximum messages per topic read from a broker in one micro-batch, unless the run overrides it.
BROKER_BATCH_LIMIT = 100


class LandingMismatchError(RuntimeError):
    """Raised when the lake does not contain each sent message exactly once."""


def journey_to_lake(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig | None = None,
    destination: Destination = DESTINATION,
) -> DataFrame:
    """Publish pending ticks, land the sent messages, and verify that each landed exactly once.

    If no broker is configured, topics, keys and values go to a file-backed bus at ``<root>/data/bus``.
    The job is idempotent: rerunning it with the same root sends and lands only the missing messages.
    """
    deployment = deployment or DeploymentConfig.of(spark)
    run = replace(run or deployment.run(spark), trigger=None)
    if deployment.broker:
        run = replace(run, batch_limit=run.batch_limit or BROKER_BATCH_LIMIT)
    messages = publish_journey_messages(
        spark, data_dir, topics=deployment.topics, destination=destination
    )
    bus = _send_missing(
        messages.select("topic", "msg_key", "msg_value"), run, deployment
    )
    with logging_progress(spark, run):
        tables = land_topics(spark, bus, run, deployment.topics)
    landed = union_all(
        records.select(F.lit(topic.name).alias("topic"), "*")
        for topic, records in tables.items()
    )
    sent = messages.select("tick_id", "topic", F.col("msg_key").alias("id"))
    verify_landed(sent, landed)
    return landed.join(sent, ["topic", "id"]).select("tick_id", *landed.columns)


def verify_landed(sent: DataFrame, landed: DataFrame) -> None:
    """Raise ``LandingMismatchError`` if the sent and landed row counts differ for any ``(topic, id)``."""
    signed_dfs = (
        df.select("topic", "id", F.lit(sign).alias("sign"))
        for df, sign in ((sent, 1), (landed, -1))
    )
    mismatched = (
        union_all(signed_dfs)
        .groupBy("topic", "id")
        .agg(F.sum("sign").alias("balance"))
        .where("balance != 0")
    )
    if mismatch_counts := dict(mismatched.groupBy("topic").count().collect()):
        raise LandingMismatchError(
            f"ids that were not landed as often as they were sent: {mismatch_counts}"
        )


def _send_missing(
    messages: DataFrame, run: StreamRun, deployment: DeploymentConfig
) -> MessageBus:
    spark = messages.sparkSession
    bus = deployment.broker or ArchiveBus(run.data("bus"))
    if run.look_only:
        return bus
    if deployment.broker:
        mark_path = StoragePath(spark, run.data("bus_mark"))
        mark_path.write_once(str(bus.mark()))
        deliver(messages, bus, deployment.topics, mark=int(mark_path.read_text()))
        return bus
    missing = encode_messages(messages)
    if StoragePath(spark, bus.path).exists():
        existing = bus.read(spark, [topic.name for topic in deployment.topics])
        missing = missing.join(existing, ["topic", "msg_key"], "anti")
    missing.write.mode("append").parquet(bus.path)
    return bus
