"""Full-schema, validating and deduplicating ingest variants, each with one subscription and one checkpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import any_of, present
from milepost.functions.wire import with_topic_records, with_parsed_record
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import ARRIVAL_ORDER, BUS_POSITION_COLUMNS
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import run_to_parquet, run_to_keyed_table
from milepost.topics import (
    IDENTITY_FIELDS,
    RECORD_ID,
    TOPICS,
    Topic,
    get_distinct_fields,
)

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def full_records(messages: DataFrame, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Parse all declared and undeclared fields of each message's topic. Fields of other topics are null."""
    field_columns = [
        F.coalesce(
            *(f"{topic.kind}.{field.wire}" for topic in topics if field in topic.fields)
        ).alias(field.wire)
        for field in get_distinct_fields(topics)
    ]
    return with_topic_records(
        messages, {topic: topic.fields for topic in topics}
    ).select(*BUS_POSITION_COLUMNS, *field_columns)


def ingest_full_schema(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Land every field of all five topics and return the fields that the declared schemas omit."""
    run = run or StreamRun.fresh(spark)
    records = full_records(
        deployment.subscribe(spark, data_dir, run.batch_limit), deployment.topics
    )
    landed = run_to_parquet(records, run, "full_records", ["topic"])
    return landed.select(
        *BUS_POSITION_COLUMNS,
        "id",
        *(field.wire for field in get_distinct_fields(TOPICS) if not field.declared),
    )


def judged_messages(
    messages: DataFrame,
    topics: Sequence[Topic] = TOPICS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Validate each message against its topic's declared schema, adding a ``verdict`` and a target ``output``.

    Accepted messages hold their parsed record in the struct named after the topic's kind. Quarantined
    messages keep their raw key and value in ``original`` instead.
    """
    kinds = [topic.kind for topic in topics]
    parsed = with_topic_records(messages, {topic: topic.declared for topic in topics})
    has_content = F.col("msg_value").cast("string").rlike(r"[^ \t\r\n]")
    validation_result = (
        F.when(F.col("has_wrong_type"), "wrong_type")
        .when(
            any_of(
                *(
                    present(*(f"{kind}.{field.wire}" for field in IDENTITY_FIELDS))
                    for kind in kinds
                )
            ),
            ACCEPTED,
        )
        .when(any_of(*map(present, kinds)), "missing_field")
        .when(has_content, "malformed")
        .otherwise("empty")
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return parsed.withColumn("verdict", validation_result).select(
        F.when(is_accepted, ACCEPTED).otherwise(QUARANTINE).alias("output"),
        *BUS_POSITION_COLUMNS,
        "broker_ts",
        "verdict",
        F.coalesce(*(f"{kind}.id" for kind in kinds)).alias("record_id"),
        F.zeroifnull(F.octet_length("msg_value")).alias("value_bytes"),
        *(F.when(is_accepted, F.col(kind)).alias(kind) for kind in kinds),
        F.when(~is_accepted, F.struct("msg_key", "msg_value")).alias("original"),
        *passthrough_columns,
    )


def land_validated_messages(
    spark: SparkSession, data_dir: str, run: StreamRun, deployment: DeploymentConfig
) -> DataFrame:
    """Validate and land new messages from the broker or the tables in ``data_dir``, and return all results so far."""
    validated = judged_messages(
        deployment.subscribe(spark, data_dir, run.batch_limit), deployment.topics
    )
    return run_to_parquet(validated, run, "judged_messages", ["output", "topic"])


def ingest_quarantine(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Land valid messages and quarantine invalid ones with the failure reason.

    The partitions ``output=accepted`` and ``output=quarantine`` are committed atomically,
    so every message ends up in exactly one of them.
    """
    landed = land_validated_messages(
        spark, data_dir, run or StreamRun.fresh(spark), deployment
    )
    return landed.select(*BUS_POSITION_COLUMNS, "verdict", "record_id", "value_bytes")


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Return an update-mode stream with the earliest message, in broker order, per topic and record id.

    A micro-batch emits a record only if it contains that record's earliest message. ``dropDuplicates``
    would keep whichever duplicate is read first, which may not be the earliest when partitions are
    consumed at different rates.
    """
    parsed = with_parsed_record(messages, [RECORD_ID]).select(
        "topic", *ARRIVAL_ORDER, "msg_value", "record.id"
    )
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped = parsed.where(present("id")).withColumn(
        "batch_ts", F.current_timestamp()
    )
    return (
        timestamped.groupBy("topic", "id")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "batch_ts", "msg_value")).alias("first"),
            F.max("batch_ts").alias("last_seen"),
        )
        .where(F.col("first.batch_ts") == F.col("last_seen"))
        .select("topic", *(f"first.{name}" for name in (*ARRIVAL_ORDER, "msg_value")))
    )


def ingest_dedup_resends(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Land each record once, deduplicating publisher resends no matter how late they arrive.

    ``<root>/data/first_arrivals`` holds every field of each record's first message.
    """
    run = run or StreamRun.fresh(spark)
    deduplicated = full_records(
        first_arrivals(deployment.subscribe(spark, data_dir, run.batch_limit)),
        deployment.topics,
    )
    landed = run_to_keyed_table(deduplicated, run, "first_arrivals", ["topic", "id"])
    identity_columns = [
        F.col(field.wire).alias(field.column) for field in IDENTITY_FIELDS
    ]
    return landed.select("topic", *identity_columns, "partition_no", "msg_offset")
