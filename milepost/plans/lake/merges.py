"""Idempotent merges of new data into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.wire import json_type, record_columns, with_parsed_record
from milepost.plans.publish.providers import PLACES_PROVIDER, with_parsed_response
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import ARRIVAL_ORDER
from milepost.sources.scratch import make_scratch_path
from milepost.sources.tables import read_table
from milepost.sources.versioned import KeyedTable, VersionedTable
from milepost.topics import Topic

_NODE_VALUE_COLUMNS = ("latitude", "longitude", "amenity", "emergency")
_NODE_SCHEMA = (
    "id bigint, lat double, lon double, tags struct<amenity string, emergency string>"
)
_OBSERVATION_ORDER = ("requested_ts", "tick_id", "place")


def merge_messages(table: VersionedTable, messages: DataFrame, topic: Topic) -> None:
    """Insert the topic's records that are not yet in the table, using the earliest message for each record."""
    existing = table.read()
    incoming = with_parsed_record(messages, topic.fields).select(
        *ARRIVAL_ORDER,
        *record_columns(topic.fields),
        F.col("broker_ts").alias("sent_ts"),
        F.lit("bus").alias("origin"),
    )
    record = F.struct(*existing.drop("record_id").columns)
    deduplicated = (
        incoming.where(present("record_id"))
        .groupBy("record_id")
        .agg(F.min_by(record, F.struct(*ARRIVAL_ORDER)).alias("first"))
    )
    inserts = deduplicated.join(existing, "record_id", "anti").select(
        "record_id", "first.*"
    )
    table.write(table.next_version(), inserts)


def lake_merge_backlog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Merge the backlog of vehicle messages on the bus into the vehicle table at ``target``.

    A new target is initialized with the deduplicated stored vehicle records.
    """
    table = VersionedTable(spark, target or make_scratch_path(spark, "vehicles"))
    topic = deployment.topic("vehicle")
    if table.last_version() is None:
        table.write(
            0,
            read_table(spark, data_dir, topic.table)
            .distinct()
            .withColumn("origin", F.lit("lake")),
        )
    merge_messages(table, deployment.bus(data_dir).read(spark, [topic.name]), topic)
    return table.read()


def get_latest_observations(responses: DataFrame) -> DataFrame:
    """Return each map node's latest values from the places provider as a ``sighting`` struct."""
    node = F.col("node")
    values = (
        node["lat"],
        node["lon"],
        node["tags"]["amenity"],
        node["tags"]["emergency"],
    )
    value_columns = [
        value.alias(name) for value, name in zip(values, _NODE_VALUE_COLUMNS)
    ]
    # Filtering on parsed fields would re-parse the node for each field, so the filter uses casts only.
    # Values that cast but fail to parse, such as quoted numbers, get a null sort key and are never selected.
    is_candidate = present(
        *(
            F.try_variant_get(node, f"$.{name}", "double")
            for name in ("id", "lat", "lon")
        )
    )
    sort_key = F.when(
        present("node_id", "latitude", "longitude"), F.struct(*_OBSERVATION_ORDER)
    )
    return (
        with_parsed_response(responses, [PLACES_PROVIDER])
        .select(
            "requested_ts",
            "tick_id",
            F.posexplode("answer.elements").alias("place", "node"),
        )
        .where((json_type(node) == "object") & is_candidate)
        .withColumn("node", F.from_json(F.to_json(node), _NODE_SCHEMA))
        .select(*_OBSERVATION_ORDER, node["id"].alias("node_id"), *value_columns)
        .groupBy("node_id")
        .agg(F.max_by(F.struct(*_NODE_VALUE_COLUMNS), sort_key).alias("sighting"))
        .where(present("sighting"))
    )


def upsert_observations(service_table: KeyedTable, observations: DataFrame) -> None:
    """Upsert new or changed nodes. Tags missing from an observation keep their existing values."""
    merged_columns = [
        F.coalesce(f"sighting.{name}", name).alias(name) for name in _NODE_VALUE_COLUMNS
    ]
    changed = observations.join(service_table.read(), "node_id", "left").where(
        F.struct(*merged_columns) != F.struct(*_NODE_VALUE_COLUMNS)
    )
    outcome = (
        F.when(present("outcome"), "updated").otherwise("inserted").alias("outcome")
    )
    service_table.write(
        service_table.next_version(),
        changed.select("node_id", *merged_columns, "place_name", outcome),
    )


def service_directory_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the nodes from the places provider's responses into the service directory at ``target``.

    A new target is initialized from the service points. ``outcome`` records each node's most recent change.
    """
    service_table = KeyedTable(
        spark, target or make_scratch_path(spark, "services"), ["node_id"]
    )
    if service_table.last_version() is None:
        service_table.write(
            0,
            read_table(spark, data_dir, "service_points").withColumn(
                "outcome", F.lit("kept")
            ),
        )
    upsert_observations(
        service_table,
        get_latest_observations(read_table(spark, data_dir, "provider_responses")),
    )
    return service_table.read()
