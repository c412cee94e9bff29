"""Redrive quarantined messages by repairing their original payloads where possible.

A JSON array is exploded into one item per element. Within an object, a missing field falls back to
the last case-insensitive key match, quoted numbers in numeric fields are unquoted, and a missing id
defaults to the message key. Repaired items then go through the same validation as any other message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import with_columns_evaluated_once, present
from milepost.functions.wire import json_type, with_parsed_json
from milepost.plans.ingest.variants import (
    ACCEPTED,
    QUARANTINE,
    judged_messages,
    land_validated_messages,
)
from milepost.settings import OFFLINE_DEPLOYMENT, DeploymentConfig
from milepost.sources.bus import ARRIVAL_ORDER, BUS_POSITION_COLUMNS
from milepost.sources.scratch import materialize
from milepost.sources.versioned import VersionedTable
from milepost.streaming.run import StreamRun
from milepost.topics import (
    IDENTITY_FIELDS,
    RECORD_ID,
    Field,
    Topic,
    get_distinct_fields,
)

RECOVERED = "recovered"
DUPLICATE = "duplicate"
REJECTED = "rejected"

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_RECORD_KEYS = ["topic", "record_id"]


def repair_message_items(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Explode messages into items with an ``item_no`` and a repaired ``msg_value`` (null for non-objects)."""
    parsed = with_parsed_json(
        with_parsed_json(messages, "texts", "msg_value", "array<string>"),
        "own",
        "msg_value",
        "array<variant>",
    )
    item_texts = F.when(F.array_size("texts") > 0, F.col("texts")).otherwise(
        F.array(F.col("msg_value").cast("string"))
    )
    items = parsed.select("*", F.posexplode(item_texts).alias("item_no", "item"))
    non_string_item = F.when(
        json_type(F.get("own", "item_no")) != "string", F.col("item")
    )
    fields = [field for field in get_distinct_fields(topics) if field.declared]
    entries = {f"sent_{field.wire}": _lookup_field_entry(field) for field in fields}
    json_members = F.concat_ws(
        ",",
        *(
            F.concat(F.lit(f'"{field.wire}":'), _repaired_value(field))
            for field in fields
        ),
    )
    repaired = F.when(
        present("sent"), F.concat(F.lit("{"), json_members, F.lit("}"))
    ).cast("binary")
    items = with_columns_evaluated_once(
        with_parsed_json(items, "sent", non_string_item, "map<string, string>"), entries
    )
    return items.withColumn("msg_value", repaired).select(*messages.columns, "item_no")


def redriven_items(spark: SparkSession, run: StreamRun) -> VersionedTable:
    """Return the redrive table: the validated messages' columns and two outputs, plus each item's ``outcome``."""
    return VersionedTable(
        spark, run.data("redriven_items"), partition_by=["output", "topic"]
    )


def get_accepted_records(
    validated: DataFrame, redrive_table: VersionedTable
) -> DataFrame:
    """Return the records accepted at ingest together with those recovered by a redrive."""
    combined = (
        validated
        if redrive_table.last_version() is None
        else validated.unionByName(redrive_table.read().select(validated.columns))
    )
    return combined.where(F.col("output") == ACCEPTED)


def redrive(
    validated: DataFrame, redrive_table: VersionedTable, topics: Sequence[Topic]
) -> None:
    """Redrive pending quarantined messages, writing their outcomes and recovered records in a single commit."""
    pending = validated.where(F.col("output") == QUARANTINE)
    if redrive_table.last_version() is not None:
        pending = pending.join(redrive_table.read(), list(BUS_POSITION_COLUMNS), "anti")
    messages = pending.select(
        *BUS_POSITION_COLUMNS,
        "broker_ts",
        "original.*",
        F.col("original").alias("as_sent"),
    )
    items = materialize(
        judged_messages(
            materialize(repair_message_items(messages, topics)),
            topics,
            ["item_no", "as_sent"],
        )
    )
    is_valid = F.col("verdict") == ACCEPTED
    arrival_key = F.struct(*ARRIVAL_ORDER, "item_no")
    first_arrivals = (
        items.where(is_valid)
        .groupBy(_RECORD_KEYS)
        .agg(F.min(arrival_key).alias("first"))
    )
    first_arrivals = materialize(
        first_arrivals.join(
            get_accepted_records(validated, redrive_table), _RECORD_KEYS, "anti"
        )
    )
    is_new = is_valid & arrival_key.eqNullSafe(F.col("first"))
    outcome_columns = {
        "outcome": F.when(is_new, RECOVERED)
        .when(is_valid, DUPLICATE)
        .otherwise(REJECTED),
        "output": F.when(is_new, ACCEPTED).otherwise(QUARANTINE),
        "original": F.when(~is_new, F.col("as_sent")),
        **{topic.kind: F.when(is_new, F.col(topic.kind)) for topic in topics},
    }
    outcomes = items.join(first_arrivals, _RECORD_KEYS, "left").withColumns(
        outcome_columns
    )
    redrive_table.write(redrive_table.next_version(), outcomes.drop("first", "as_sent"))


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    deployment: DeploymentConfig = OFFLINE_DEPLOYMENT,
) -> DataFrame:
    """Repair quarantined messages where possible and land the recovered records, skipping duplicates."""
    run = run or StreamRun.fresh(spark)
    topics = deployment.topics
    validated = land_validated_messages(spark, data_dir, run, deployment)
    redrive_table = redriven_items(spark, run)
    if not run.look_only:
        redrive(validated, redrive_table, topics)
    identity_columns = [
        F.coalesce(*(f"{t.kind}.{field.wire}" for t in topics)).alias(field.column)
        for field in IDENTITY_FIELDS
    ]
    non_null_count = sum(
        present(f"{topic.kind}.{field.wire}").cast("int")
        for topic in topics
        for field in topic.declared
    )
    filled_fields = F.when(F.col("outcome") == RECOVERED, non_null_count).alias(
        "filled_fields"
    )
    return redrive_table.read().select(
        *BUS_POSITION_COLUMNS, "item_no", "outcome", *identity_columns, filled_fields
    )


def _lookup_field_entry(field: Field) -> Column:
    """Return the field's last entry in the ``sent`` map, falling back to a case-insensitive key match."""

    def get_last_match(pattern: str) -> Column:
        return F.try_element_at(
            F.filter(F.map_entries("sent"), lambda entry: entry["key"].rlike(pattern)),
            F.lit(-1),
        )

    return F.coalesce(
        get_last_match(rf"\A{field.wire}\z"), get_last_match(rf"(?i)\A{field.wire}\z")
    )


def _repaired_value(field: Field) -> Column:
    """Return the field's value encoded as JSON, or null. The map entries store all values as unquoted strings."""
    key = F.col(f"sent_{field.wire}.key")
    raw_value = F.col(f"sent_{field.wire}.value")
    if field == RECORD_ID:
        raw_value = F.coalesce(raw_value, F.col("msg_key").cast("string"))
    quoted = F.btrim(F.to_json(F.array(raw_value)), F.lit("[]"))
    is_number = (
        F.lit(False) if field.type == "string" else raw_value.rlike(_JSON_NUMBER)
    )
    if field.type == "timestamp":
        # Timestamps are not numeric fields, so quoted epoch seconds stay quoted.
        is_number &= ~F.regexp_like(
            "item",
            F.concat(F.lit('"'), key, F.lit(r'"\s*:\s*"\Q'), raw_value, F.lit('"')),
        )
    return F.when(is_number, raw_value).when(present(raw_value), quoted)
