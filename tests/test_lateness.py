"""Tests for late and duplicate records in streams: dropped rows, state eviction and output correctness."""

from __future__ import annotations

from dataclasses import replace

import pytest

from milepost.plans.fleet.cross_check import tick_join_stream
from milepost.plans.fleet.monitors import late_data_windows_stream
from milepost.plans.fleet.silence import device_silence_stream
from milepost.plans.fleet.trips import trip_sessions_stream
from milepost.plans.incidents.monitors import (
    incident_followup_stream,
    incident_warning_stream,
)
from milepost.plans.ingest.sql import CLOSED_ZONE_WINDOWS
from milepost.plans.ingest.windows import closed_zone_windows_stream
from milepost.plans.quality.ticks import tick_fan_in_stream
from milepost.plans.traffic.monitors import (
    congestion_episodes_stream,
    traffic_monitor_stream,
)
from milepost.plans.weather.alerts import air_quality_alert_stream
from milepost.streaming.progress import logging_progress, read_progress
from milepost.streaming.run import StreamRun
from tests.compare import assert_same_rows, get_query_plan, collect_rows, run_sql
from tests.stated_jobs import STREAMING_JOBS
from tests.tables import after_noon, make_message, record, write_tables


def rows_dropped(spark, run: StreamRun) -> int:
    return sum(
        entry["rows_dropped"] for entry in collect_rows(read_progress(spark, run))
    )


def test_watermark_drops_late_rows_evicts_state_and_ignores_future_timestamps(
    spark, tmp_path
):
    run = StreamRun(str(tmp_path / "lake"), max_lateness="2 minutes")

    def run_monitor(*rows: dict):
        input_dir = write_tables(
            tmp_path, {"traffic_records": [{**row, "camera_id": "cam"} for row in rows]}
        )
        with logging_progress(spark, run):
            return traffic_monitor_stream(spark, input_dir, run)

    run_monitor(
        record("a", 0),
        record("b", 1800),
        {**record("fast clock", 99_999), "sent_ts": after_noon(1800)},
    )
    windows_df = run_monitor(record("late", 10), record("c", 1860), record("b", 1800))

    assert {
        row["window_start"]: row["readings"] for row in collect_rows(windows_df)
    } == {after_noon(0): 1, after_noon(1800): 2}
    assert rows_dropped(spark, run) == 1
    assert (
        spark.read.format("statestore").load(run.checkpoint("camera_windows")).count()
        == 1
    )


@pytest.mark.parametrize("max_lateness", [None, "1 hour"])
def test_heavily_duplicated_records_are_counted_once(spark, tmp_path, max_lateness):
    unique_rows = [record(f"r{n}", n, camera_id="cam") for n in range(200)]
    input_dir = write_tables(
        tmp_path, {"traffic_records": unique_rows + unique_rows[:5]}
    )
    for _ in range(2):
        write_tables(tmp_path, {"traffic_records": unique_rows[:1] * 50})
    run = replace(
        StreamRun.fresh(spark),
        batch_limit=2,
        max_lateness=max_lateness,
        mass_copies=True,
    )
    assert [
        row["readings"]
        for row in collect_rows(traffic_monitor_stream(spark, input_dir, run))
    ] == [200]


def test_watermarked_tick_join_evicts_state_and_output_plan_has_no_join(
    spark, tmp_path
):
    run = StreamRun(str(tmp_path / "lake"), max_lateness="2 minutes", mass_copies=True)
    rows = [record("old", 0), *(record(f"reissue {n}", 7200) for n in range(30))]
    pairs_df = tick_join_stream(
        spark,
        write_tables(tmp_path, {"vehicle_records": rows, "gps_records": rows[1:3]}),
        run,
    )
    assert pairs_df.count() == 1 + 30 * 2 and "Join" not in get_query_plan(pairs_df)
    state_df = spark.read.format("statestore").load(run.checkpoint("tick_speeds"))
    assert [row["event_ts"] for row in collect_rows(state_df.select("key.*"))] == [
        after_noon(7200)
    ] * run.salts


def test_watermarked_warning_join_evicts_state(spark, tmp_path):
    job = incident_warning_stream
    query_name = "warnings"
    run = StreamRun(str(tmp_path / "lake"), max_lateness="2 minutes")
    location = "51.5,-0.1"
    incident = {
        "has_incident": True,
        "incident_id": "crash",
        "incident_status": "Active",
    }
    rows = [
        record(
            f"r{seconds}", seconds, location=location, coordinates=location, **incident
        )
        for seconds in (0, 7200)
    ]
    job(
        spark,
        write_tables(
            tmp_path,
            {f"{kind}_records": rows for kind in ("vehicle", "gps", "emergency")},
        ),
        run,
    )

    operators_df = spark.read.format("state-metadata").load(run.checkpoint(query_name))
    join_id = (
        operators_df.where("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    for side in ("left", "right"):
        state_df = spark.read.format("statestore").load(
            run.checkpoint(query_name), operatorId=join_id, joinSide=side
        )
        values = [
            value
            for row in collect_rows(state_df.select("value.*"))
            for value in row.values()
        ]
        assert after_noon(7200) in values and after_noon(0) not in values


def test_closed_windows_are_appended_once_and_immutable(spark, tmp_path):
    run = StreamRun(str(tmp_path / "lake"))

    def process_batch(**seconds_by_id: int) -> dict:
        ingest_s = max(seconds_by_id.values())
        fields = {"location": "(51.5, -0.1)", "speed": 20}
        values = [
            {"id": record_id, "timestamp": after_noon(seconds).isoformat(), **fields}
            for record_id, seconds in seconds_by_id.items()
        ]
        messages = [
            make_message(ingest_s + i, value, "vehicle_data")
            for i, value in enumerate([*values, None])
        ]
        windows_df = closed_zone_windows_stream(
            spark, write_tables(tmp_path, {"bus_messages": messages}), run
        )
        return {
            row["window_start"]: row["readings"] for row in collect_rows(windows_df)
        }

    assert process_batch(a=0, b=1800) == {after_noon(0): 1}
    assert process_batch(late=10, b=1800, c=1860) == {after_noon(0): 1}
    assert process_batch(d=3600) == {after_noon(0): 1, after_noon(1800): 2}
    assert rows_dropped(spark, run) == 1


def test_every_reading_is_windowed_or_counted_as_dropped(spark, tmp_path):
    def make_reading(
        ingest_s: int, record_id: str, event_s: int | None, speed: int = 20
    ) -> dict:
        value = {
            "id": record_id,
            "timestamp": event_s and after_noon(event_s).isoformat(),
            "location": "(51, 0)",
            "speed": speed,
        }
        return make_message(ingest_s, value, "vehicle_data")

    run = StreamRun(str(tmp_path / "lake"))
    initial_messages = [
        make_reading(11, "a", 10, speed=99),
        make_reading(10, "a", 10),
        make_reading(12, "ahead", 211),
        make_reading(13, "no", None),
    ]
    for messages in (
        [*initial_messages, make_reading(1800, "open", 1800)],
        [make_reading(1801, "late", 20)],
    ):
        closed_df = closed_zone_windows_stream(
            spark, write_tables(tmp_path, {"bus_messages": messages}), run
        )
    assert [(row["readings"], row["max_speed"]) for row in collect_rows(closed_df)] == [
        (1, 20)
    ]
    drop_counts_df = (
        read_progress(spark, run)
        .groupBy()
        .sum("rows_dropped", "rows_untimed", "rows_ahead")
    )
    assert tuple(drop_counts_df.first()) == (1, 1, 1)
    open_state_df = spark.read.format("statestore").load(
        run.checkpoint("closed_zone_windows"), operatorId=1
    )
    assert collect_rows(open_state_df.select("key.record_id")) == [
        {"record_id": "open"}
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_single_batch_closes_all_windows_behind_watermark(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(CLOSED_ZONE_WINDOWS, data_dir)
    assert expected
    assert_same_rows(closed_zone_windows_stream(spark, data_dir), expected)


def test_late_records_are_written_to_side_output(spark, tmp_path, caplog):
    sent_offsets = {"just in time": 420, "late": 420.000001}
    rows = [
        {**record(record_id, 0), "sent_ts": after_noon(seconds)}
        for record_id, seconds in sent_offsets.items()
    ]
    input_dir = write_tables(
        tmp_path,
        {"vehicle_records": [*rows, *rows, {**record("untimed", 0), "event_ts": None}]},
    )
    run = StreamRun(str(tmp_path / "lake"))
    with caplog.at_level("INFO", "milepost"):
        late_data_windows_stream(spark, input_dir, run)
    assert [
        row["record_id"]
        for row in collect_rows(spark.read.parquet(run.data("late_records")))
    ] == ["late"]
    assert "1 vehicle records have no event time" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        air_quality_alert_stream,
        congestion_episodes_stream,
        device_silence_stream,
        incident_followup_stream,
        incident_warning_stream,
        tick_fan_in_stream,
        tick_join_stream,
        trip_sessions_stream,
    ],
)
def test_watermark_does_not_change_results_without_late_records(
    spark, awkward_dir, tmp_path, job
):
    run = StreamRun(str(tmp_path / "lake"), max_lateness="2 minutes")
    assert_same_rows(
        job(spark, awkward_dir, run), run_sql(STREAMING_JOBS[job], awkward_dir)
    )
