"""Ingest bus messages into the five record tables read by the audits, analyses and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.wire import record_columns, with_parsed_record
from milepost.plans.ingest.variants import first_arrivals
from milepost.plans.inputs import union_all
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.tables import TICK_KEYS, folder_name
from milepost.sources.versioned import KeyedTable
from milepost.streaming.run import QueryStarter, StreamRun, run_concurrently
from milepost.streaming.sinks import upsert_sink
from milepost.topics import IDENTITY_FIELDS, Topic


def to_record_rows(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse messages into record table rows, dropping those without an id. ``sent_ts`` is the broker timestamp."""
    payload_fields = [field for field in topic.fields if field not in IDENTITY_FIELDS]
    records = with_parsed_record(messages, topic.fields).select(
        *record_columns(IDENTITY_FIELDS),
        F.col("broker_ts").alias("sent_ts"),
        *record_columns(payload_fields),
    )
    return records.where(present("record_id"))


def ingest_record_tables(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Upsert the five topics into record tables, so that downstream jobs can read from ``<root>/data``.

    Those jobs assume rows with the same id are exact duplicates, but resent messages may differ. The
    message with the earliest broker timestamp is therefore kept for each id, replacing any later one
    that was read first. A downstream stream that has already counted the replaced row treats the
    correction as a duplicate.
    """
    run, bus = run or StreamRun.fresh(spark), deployment.bus(data_dir)

    def build_sink(topic: Topic) -> tuple[QueryStarter, KeyedTable]:
        records = to_record_rows(
            first_arrivals(bus.subscribe(spark, [topic.name], run.batch_limit)), topic
        )
        return upsert_sink(records, run, folder_name(topic.table), ["record_id"])

    query_starters, tables = zip(*map(build_sink, deployment.topics))
    run_concurrently(*query_starters)
    return union_all(
        table.read().select(
            F.lit(topic.table).alias("table_name"), "record_id", *TICK_KEYS, "sent_ts"
        )
        for topic, table in zip(deployment.topics, tables)
    )
