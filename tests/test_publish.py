"""Tests for message serialization, verified with Python's JSON parser, and for delivery under broker failures."""

from __future__ import annotations

import json
import time
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import functions as F

from milepost.functions.road import Destination
from milepost.functions.wire import record_columns, with_parsed_record
from milepost.plans.lake.merges import service_directory_merge
from milepost.plans.publish import sql
from milepost.plans.publish.live import overtaken_ticks, publish_journey_stream
from milepost.plans.publish.messages import (
    deliver,
    lake_replay_to_topics,
    publish_delivery_report,
    publish_journey_messages,
)
from milepost.plans.sql_parts import records
from milepost.settings import DeploymentConfig
from milepost.sources.bus import decode_messages
from milepost.streaming.run import StreamRun
from milepost.topics import GPS, TOPICS, rename_topics
from tests.broker import make_fake_broker
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import after_noon, delete_last_commit, make_df, write_tables

FIELDS_SQL_BY_KIND = {
    "vehicle": sql.VEHICLE_GPS_FIELDS,
    "gps": f"SELECT * REPLACE (gps_speed AS speed) FROM ({sql.VEHICLE_GPS_FIELDS})",
    "traffic": sql.TRAFFIC_FIELDS,
    "weather": sql.WEATHER_FIELDS,
    "emergency": sql.EMERGENCY_FIELDS,
}
PROVIDER_BY_KIND = {"traffic": "traffic", "weather": "weather", "emergency": "places"}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_tick_before_arrival_produces_expected_message_per_topic(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ticks = run_sql(sql.TICKS_BEFORE_ARRIVAL, data_dir)
    usable_keys = {
        (row["tick_id"], row["provider"])
        for row in run_sql(f"FROM {sql.PARSED_RESPONSES} WHERE usable", data_dir)
    }
    messages = collect_rows(publish_journey_messages(spark, data_dir))
    assert (
        len({uuid.UUID(row["msg_key"]) for row in messages})
        == len(messages)
        == 5 * len(ticks)
    )

    messages_by_tick_topic = {(row["tick_id"], row["topic"]): row for row in messages}
    for topic in TOPICS:
        expected_by_tick = {
            row["tick_id"]: row
            for row in run_sql(FIELDS_SQL_BY_KIND[topic.kind], data_dir)
        }
        provider = PROVIDER_BY_KIND.get(topic.kind)
        for tick in ticks:
            message = messages_by_tick_topic[tick["tick_id"], topic.name]
            event_ts = tick["event_ts"].isoformat()
            record = {
                **expected_by_tick[tick["tick_id"]],
                "record_id": message["msg_key"],
                "event_ts": event_ts,
            }
            expected_payload = {
                field.wire: record[field.column]
                for field in topic.fields
                if record[field.column] is not None
            }
            assert json.loads(message["msg_value"]) == expected_payload
            assert (message["wire_timestamp"], message["device_id"]) == (
                event_ts,
                tick["device_id"],
            )
            assert message["origin"] == (
                provider
                and (
                    "live" if (tick["tick_id"], provider) in usable_keys else "fallback"
                )
            )


def make_tick(tick_id: int, latitude: float) -> dict:
    return {
        "tick_id": tick_id,
        "device_id": "van",
        "event_ts": after_noon(tick_id),
        "latitude": latitude,
        "longitude": -2.0,
    }


def test_topic_names_destination_and_outbox_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {
            "device_ticks": [make_tick(1, 40), make_tick(2, 50), make_tick(3, 40)],
            "provider_responses": [],
        },
    )
    topics = rename_topics({"gps": "fleet.gps"})
    outbox_dir = tmp_path / "outbox"
    messages = collect_rows(
        publish_journey_messages(
            spark, input_dir, str(outbox_dir), topics, Destination(45, 0)
        )
    )
    assert [row["tick_id"] for row in messages] == [1] * 5
    assert (
        dict(spark.read.parquet(str(outbox_dir / "topic=fleet.gps")).dtypes)[
            "msg_value"
        ]
        == "binary"
    )


def test_malformed_element_counts_as_service_and_valid_elements_are_preserved(
    spark, tmp_path
):
    police_node = {"id": 5, "lat": 51.0, "lon": 0, "tags": {"amenity": "police"}}
    ticks = [
        {**make_tick(n, 51), "incident": {"incident_id": "crash", "severity": "High"}}
        for n in range(3)
    ]
    base_response = {
        "provider": "places",
        "requested_ts": after_noon(0),
        "http_status": 200,
    }
    bodies = [
        {"elements": [malformed, {**police_node, "id": n}]}
        for n, malformed in enumerate([7, None, {"tags": "none"}])
    ]
    responses = [
        {**base_response, "tick_id": n, "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]
    input_dir = write_tables(
        tmp_path,
        {"device_ticks": ticks, "provider_responses": responses, "service_points": []},
    )
    messages = collect_rows(
        publish_journey_messages(spark, input_dir).where("topic = 'emergency_data'")
    )
    payloads = [json.loads(row["msg_value"]) for row in messages]
    actual = [
        (payload["nearbyServices"], payload["serviceTypes"], payload.get("severity"))
        for payload in payloads
    ]
    assert actual == [(2, ["police", "unknown"], None)] * 3
    services = collect_rows(service_directory_merge(spark, input_dir))
    assert {row["node_id"]: row["amenity"] for row in services} == dict.fromkeys(
        range(3), "police"
    )


def test_streaming_messages_match_batch(spark, awkward_dir):
    assert_same_rows(
        publish_journey_stream(spark, awkward_dir),
        collect_rows(publish_journey_messages(spark, awkward_dir)),
    )


def test_stream_recovers_arrival_state_and_resends_identical_messages_after_crash(
    spark, tmp_path
):
    run = StreamRun(str(tmp_path / "lake"))
    broker = make_fake_broker(tmp_path, "timed out")
    input_dir = write_tables(
        tmp_path,
        {
            "device_ticks": [make_tick(2, 51), make_tick(3, 53)],
            "provider_responses": [],
        },
    )
    with pytest.raises(PySparkRuntimeError):
        publish_journey_stream(spark, input_dir, run, DeploymentConfig(broker))
    delete_last_commit(Path(run.checkpoint("staged_ticks")))
    write_tables(tmp_path, {"device_ticks": [make_tick(1, 51), make_tick(4, 51)]})

    outbox_df = publish_journey_stream(spark, input_dir, run, DeploymentConfig(broker))
    assert sorted(
        row["tick_id"]
        for row in collect_rows(outbox_df.where(F.col("topic") == GPS.name))
    ) == [1, 2]
    sent_df = decode_messages(
        broker.read(spark, [topic.name for topic in TOPICS])
    ).select("msg_key", "msg_value")
    assert sent_df.count() == 2 + 10
    assert_same_rows(
        sent_df.distinct(), collect_rows(outbox_df.select(sent_df.columns))
    )


def test_arrival_cutoff_spans_backlog_and_invalidated_sent_ticks_are_reported(
    spark, tmp_path
):
    run = StreamRun(str(tmp_path / "lake"), batch_limit=1)
    for ticks in (
        [make_tick(1, 51), make_tick(3, 51), make_tick(5, 51)],
        [make_tick(4, 53)],
    ):
        input_dir = write_tables(
            tmp_path, {"device_ticks": ticks, "provider_responses": []}
        )
        time.sleep(0.01)
    assert {
        row["tick_id"]
        for row in collect_rows(publish_journey_stream(spark, input_dir, run))
    } == {1, 3}
    assert overtaken_ticks(spark, run).read().isEmpty()
    publish_journey_stream(
        spark, write_tables(tmp_path, {"device_ticks": [make_tick(2, 53)]}), run
    )
    assert [
        row["tick_id"] for row in collect_rows(overtaken_ticks(spark, run).read())
    ] == [3]


def test_running_stream_flushes_buffered_ticks_without_new_input(spark, tmp_path):
    run = StreamRun(str(tmp_path / "lake"), trigger="1 second")
    broker = make_fake_broker(tmp_path, "reached the broker")
    input_dir = write_tables(
        tmp_path, {"device_ticks": [make_tick(1, 51)], "provider_responses": []}
    )
    with pytest.raises(PySparkRuntimeError, match="reached the broker"):
        publish_journey_stream(
            spark, input_dir, run, DeploymentConfig(broker), hold_back_s=0.5
        )


def test_batch_publisher_sends_only_when_broker_is_configured(spark, tmp_path):
    broker = make_fake_broker(tmp_path)
    input_dir = write_tables(
        tmp_path, {"device_ticks": [make_tick(1, 51)], "provider_responses": []}
    )
    publish_journey_messages(spark, input_dir, deployment=DeploymentConfig(broker))
    assert sorted(row["topic"] for row in broker.stored) == sorted(
        topic.name for topic in TOPICS
    )
    assert {
        (row["delivered"], row["msg_offset"])
        for row in collect_rows(publish_delivery_report(spark, input_dir))
    } == {(False, None)}


def test_replayed_records_round_trip_through_broker(spark, awkward_dir, tmp_path):
    broker = make_fake_broker(tmp_path)
    messages_df = lake_replay_to_topics(
        spark, awkward_dir, deployment=DeploymentConfig(broker)
    )
    for topic in TOPICS:
        expected = run_sql(
            f"SELECT * EXCLUDE (sent_ts) FROM {records(topic.table)} ORDER BY record_id",
            awkward_dir,
        )
        topic_df = broker.read(spark, [topic.name])
        assert (
            collect_rows(
                with_parsed_record(topic_df, topic.fields)
                .orderBy("msg_key")
                .select(record_columns(topic.fields))
            )
            == expected
        )
    for row in collect_rows(messages_df):
        payload = json.loads(row["msg_value"])
        assert (row["msg_key"], row["wire_timestamp"]) == (
            payload["id"],
            payload.get("timestamp"),
        )
        assert row["field_count"] == len(payload) and None not in payload.values()


def make_outgoing_df(spark, *values: str):
    rows = [(GPS.name, f"k{i}", value) for i, value in enumerate(values)]
    return make_df(spark, "topic string, msg_key string, msg_value string", rows)


def test_retry_sends_only_undelivered_messages(spark, tmp_path):
    report = collect_rows(
        deliver(
            make_outgoing_df(spark, *"abcde"), make_fake_broker(tmp_path, "timed out")
        )
    )
    assert [(row["delivered"], row["copies"], row["failure"]) for row in report] == [
        (True, 1, None)
    ] * 5
    assert len({(row["partition_no"], row["msg_offset"]) for row in report}) == 5


def test_undelivered_messages_include_failure_reason(spark, tmp_path):
    broker = make_fake_broker(tmp_path, "timed out")
    report_df = deliver(
        make_outgoing_df(spark, "a", "b", "c", "x" * broker.max_message_bytes),
        broker,
        attempts=1,
    ).orderBy("msg_key")
    assert [row["failure"] for row in collect_rows(report_df)] == [
        None,
        None,
        "timed out",
        "too large to send",
    ]


def test_delivery_report_has_unique_partition_offset_per_message(
    spark, awkward_dir, tmp_path
):
    report = collect_rows(
        publish_delivery_report(
            spark, awkward_dir, DeploymentConfig(make_fake_broker(tmp_path))
        )
    )
    offsets = {
        (row["topic"], row["partition_no"], row["msg_offset"])
        for row in report
        if row["delivered"]
    }
    assert (
        len(offsets)
        == len(report)
        == 5 * len(run_sql(sql.TICKS_BEFORE_ARRIVAL, awkward_dir))
    )
