"""Tests for ingest runtime behavior: output layout, restarts, failures, batch limits and progress logs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from milepost.plans.fleet.vehicles import zone_speed_check
from milepost.plans.ingest import sql
from milepost.plans.ingest.landing import (
    ingest_all_topics,
    ingest_gps_topic,
    ingest_live_broker,
    land_topics,
    get_landed_messages,
)
from milepost.plans.ingest.monitors import stream_progress_report
from milepost.plans.ingest.record_tables import ingest_record_tables
from milepost.plans.ingest.variants import ingest_dedup_resends, ingest_quarantine
from milepost.plans.lake.registers import device_state_upsert
from milepost.settings import DeploymentConfig
from milepost.sources.bus import ArchiveBus
from milepost.sources.tables import read_table
from milepost.sources.versioned import KeyedTable
from milepost.streaming.progress import read_progress
from milepost.streaming.run import CheckpointMismatchError, StreamRun
from milepost.topics import GPS, TOPICS, VEHICLE, rename_topics
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import (
    make_arrow_table,
    after_noon,
    delete_last_commit,
    make_message,
    write_table,
    write_tables,
)


def gps(offset: int, **fields) -> dict:
    return make_message(
        offset,
        {
            "id": f"r{offset}",
            "deviceId": "van",
            "timestamp": after_noon(offset).isoformat(),
            **fields,
        },
    )


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()}


def test_each_topic_has_own_output_and_checkpoint_and_rerun_is_idempotent(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        {
            "bus_messages": [
                gps(1),
                gps(2),
                make_message(3, "junk"),
                make_message(4, {}, "stray"),
            ]
        },
    )
    run = StreamRun(str(tmp_path / "lake"))
    first_result = collect_rows(ingest_all_topics(spark, input_dir, run))

    topics = {topic.name for topic in TOPICS}
    assert (
        list_file_names(tmp_path / "lake" / "data")
        == list_file_names(tmp_path / "lake" / "checkpoints")
        == topics
    )
    assert {row["topic"]: row["landed_rows"] for row in first_result} == {
        **dict.fromkeys(topics, 0),
        "gps_data": 3,
    }
    assert_same_rows(ingest_all_topics(spark, input_dir, run), first_result)


def test_interrupted_batch_lands_exactly_once_and_late_messages_are_retained(
    spark, tmp_path
):
    bus = ArchiveBus.of(str(tmp_path))
    run = StreamRun(str(tmp_path / "lake"))
    write_table(tmp_path, "bus_messages", [gps(1), gps(9000)])
    land_topics(spark, bus, run, [GPS], run_no=1)
    delete_last_commit(Path(run.checkpoint(GPS.name)))
    write_table(
        tmp_path,
        "bus_messages",
        [gps(9500, timestamp=datetime(2000, 1, 1).isoformat())],
    )

    landed = collect_rows(
        get_landed_messages(land_topics(spark, bus, run, [GPS], run_no=2))
    )
    assert sorted((row["msg_offset"], row["run_no"]) for row in landed) == [
        (1, 1),
        (9000, 1),
        (9500, 2),
    ]


@pytest.mark.parametrize("shared", ["data", "checkpoints"])
def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path, shared):
    input_dir = write_tables(tmp_path, {"bus_messages": [gps(1)]})
    ingest_gps_topic(spark, input_dir, StreamRun(str(tmp_path / "old")))
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / shared).symlink_to(tmp_path / "old" / shared)
    with pytest.raises(CheckpointMismatchError):
        ingest_gps_topic(spark, input_dir, StreamRun(str(tmp_path / "new")))


class BusWithBrokenTopic(ArchiveBus):
    def subscribe(self, spark, topics, batch_limit):
        messages_df = super().subscribe(spark, topics, batch_limit)
        failing_value_col = F.when(
            F.col("topic") == GPS.name, F.raise_error("link down")
        ).otherwise(F.col("msg_value"))
        return messages_df.withColumn("msg_value", failing_value_col)


def test_stream_failure_stops_other_streams_and_fails_job(spark, tmp_path):
    bus = BusWithBrokenTopic.of(write_tables(tmp_path, {"bus_messages": [gps(1)]}))
    with pytest.raises(StreamingQueryException, match="link down"):
        land_topics(
            spark,
            bus,
            StreamRun(str(tmp_path / "lake"), trigger="1 second"),
            [VEHICLE, GPS],
        )
    assert not spark.streams.active


def test_live_ingest_uses_configured_lake_topics_and_batch_limit(spark, tmp_path):
    for offset in (1, 2, 3):
        write_table(tmp_path, "bus_messages", [{**gps(offset), "topic": "fleet.gps"}])
    deployment = DeploymentConfig(
        topics=rename_topics({"gps": "fleet.gps"}),
        lake=str(tmp_path / "lake"),
        batch_limit=2,
    )
    summary = {
        row["topic"]: row
        for row in collect_rows(
            ingest_live_broker(spark, str(tmp_path), deployment=deployment)
        )
    }

    assert (summary["fleet.gps"]["landed_rows"], summary["fleet.gps"]["source"]) == (
        3,
        "archive",
    )
    progress_df = (
        read_progress(spark, deployment.run(spark))
        .where("stream = 'fleet.gps'")
        .orderBy("batch")
    )
    assert [row["input_rows"] for row in collect_rows(progress_df)] == [2, 1]


def test_large_backlog_is_split_into_batches_by_default(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("milepost.sources.tables.FILES_PER_BATCH", 1)
    for offset in (1, 2, 3):
        write_table(tmp_path, "bus_messages", [gps(offset)])
    run = StreamRun(str(tmp_path / "lake"))
    assert ingest_gps_topic(spark, str(tmp_path), run).count() == 3
    assert {"0", "1", "2"} <= list_file_names(
        Path(run.checkpoint(GPS.name)) / "commits"
    )


def test_quarantined_rows_store_raw_bytes_and_accepted_rows_store_parsed_fields(
    spark, tmp_path
):
    # Intentionally invalid: a speed encoded as a string, and bytes that are not valid UTF-8.
    wrong_type = gps(2, speed="12")
    malformed = {**make_message(3, None), "msg_value": b"\xff\xfe{"}
    run = StreamRun(str(tmp_path / "lake"))
    ingest_quarantine(
        spark,
        write_tables(
            tmp_path, {"bus_messages": [gps(1, speed=12), wrong_type, malformed]}
        ),
        run,
    )

    stored_df = spark.read.parquet(run.data("judged_messages")).orderBy("msg_offset")
    assert list(
        map(
            tuple,
            stored_df.select(
                "output", "verdict", "gps.speed", "original.msg_value"
            ).collect(),
        )
    ) == [
        ("accepted", "accepted", 12.0, None),
        ("quarantine", "wrong_type", None, wrong_type["msg_value"]),
        ("quarantine", "malformed", None, malformed["msg_value"]),
    ]


def test_progress_accumulates_across_batches_and_logs_replayed_batch_once(
    spark, awkward, awkward_dir, tmp_path
):
    run = StreamRun(str(tmp_path / "lake"), batch_limit=1)
    for part in range(3):
        write_table(tmp_path, "bus_messages", awkward["bus_messages"][part::3])
    stream_progress_report(spark, str(tmp_path), run)
    delete_last_commit(Path(run.checkpoint("partition_progress")))
    report_df = stream_progress_report(spark, str(tmp_path), run)

    assert_same_rows(
        report_df.drop("batches"), run_sql(sql.PARTITION_PROGRESS, awkward_dir)
    )
    assert max(row["batches"] for row in collect_rows(report_df)) == 3
    progress_log = collect_rows(read_progress(spark, run).orderBy("batch"))
    assert [(entry["batch"], entry["rows_dropped"]) for entry in progress_log] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert progress_log[-1]["watermark"].year == 2024


def test_landed_record_tables_feed_batch_and_streaming_jobs(spark, tmp_path):
    def make_vehicle_message(offset: int, **fields) -> dict:
        return {**gps(offset, location="(51.5, -0.1)", **fields), "topic": VEHICLE.name}

    run = StreamRun(str(tmp_path / "lake"))
    ingest_record_tables(
        spark,
        write_tables(tmp_path, {"bus_messages": [make_vehicle_message(1, speed=31)]}),
        run,
    )
    resent_and_new = [
        make_vehicle_message(2, id="r1", speed=99),
        make_vehicle_message(3, speed=20, fuelLevel=40),
    ]
    ingest_record_tables(
        spark, write_tables(tmp_path, {"bus_messages": resent_and_new}), run
    )

    speed_checks = collect_rows(zone_speed_check(spark, run.data("")))
    assert {row["record_id"]: row["off_by"] for row in speed_checks} == {
        "r1": 1.0,
        "r3": 0.0,
    }
    (state,) = collect_rows(device_state_upsert(spark, run.data("")))
    assert (state["first_seen_ts"], state["fuel_level"]) == (after_noon(1), 40.0)


@pytest.mark.parametrize(
    "layout",
    ["a lone file", "one batch", "two batches", "two batches, the later copy first"],
)
def test_deduplication_keeps_all_fields_of_earliest_message_for_any_layout(
    spark, tmp_path, layout
):
    run = StreamRun(str(tmp_path / "lake"))
    duplicates = [
        gps(2, id="r1", speed="damaged"),
        gps(1, speed=31, coordinates="51,0"),
    ]
    batches_by_layout = {
        "two batches": [duplicates[1:], duplicates[:1]],
        "two batches, the later copy first": [duplicates[:1], duplicates[1:]],
    }
    for batch in batches_by_layout.get(layout, [duplicates]):
        if layout == "a lone file":
            pq.write_table(
                make_arrow_table("bus_messages", batch),
                tmp_path / "bus_messages.parquet",
            )
        else:
            write_table(tmp_path, "bus_messages", batch)
        for job in (ingest_record_tables, ingest_dedup_resends):
            job(spark, str(tmp_path), run, DeploymentConfig(topics=(GPS,)))
    records_df = read_table(spark, run.data(""), GPS.table).select(
        "sent_ts", "speed", "coordinates"
    )
    assert collect_rows(records_df) == [
        {"sent_ts": after_noon(1), "speed": 31, "coordinates": "51,0"}
    ]
    deduplicated_df = KeyedTable(
        spark, run.data("first_arrivals"), ["topic", "id"]
    ).read()
    assert [
        (row["msg_offset"], row["speed"], row["coordinates"])
        for row in collect_rows(deduplicated_df)
    ] == [(1, 31, "51,0")]


def test_json_with_trailing_data_is_malformed_and_timestamps_follow_iso_8601(
    spark, tmp_path
):
    # These malformed payloads are synthetic.
    valid_json = '{"id": "r", "deviceId": "van", "timestamp": 0}'
    suffixes = [',"x":1', ',"_whole":true} junk', "] junk", "}", ",{}", " x"]
    timestamp_cases = {
        "2024-03-0610:00": None,
        "20240306T100000Z": datetime(2024, 3, 6, 10),
        "20240306T1130+0130": datetime(2024, 3, 6, 10),
        "2024-03-06T10:00:00,25": datetime(2024, 3, 6, 10, 0, 0, 250_000),
        "2024-03-06 11:00+01:00": datetime(2024, 3, 6, 10),
    }
    payloads = [valid_json + suffix for suffix in suffixes] + [
        {"id": t, "deviceId": "van", "timestamp": t} for t in timestamp_cases
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "bus_messages": [
                make_message(*offset_and_payload)
                for offset_and_payload in enumerate(payloads)
            ]
        },
    )
    verdicts = [
        row["verdict"]
        for row in collect_rows(
            ingest_quarantine(spark, input_dir).orderBy("msg_offset")
        )
    ]
    assert verdicts == ["malformed"] * 6 + ["wrong_type"] + ["accepted"] * 4
    assert {
        row["id"]: row["timestamp"]
        for row in collect_rows(ingest_gps_topic(spark, input_dir))
    } == {None: None, **timestamp_cases}


def test_landing_uses_two_minute_watermark_and_logs_progress(spark, tmp_path):
    run = StreamRun(str(tmp_path / "lake"))
    for offset in (600, 1):
        input_dir = write_tables(tmp_path, {"bus_messages": [gps(offset)]})
        (summary,) = collect_rows(
            ingest_all_topics(spark, input_dir, run, DeploymentConfig(topics=(GPS,)))
        )
    assert summary["landed_rows"] == 2
    assert collect_rows(read_progress(spark, run).orderBy("batch"))[-1][
        "watermark"
    ] == after_noon(480)

    (tmp_path / "lake" / "progress" / "gps_data-1.json").unlink()
    ingest_all_topics(spark, input_dir, run, DeploymentConfig(topics=(GPS,)))
    assert {
        row["batch"]: row["input_rows"]
        for row in collect_rows(read_progress(spark, run))
    } == {0: 1, 1: None}
