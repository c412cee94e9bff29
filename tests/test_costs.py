"""Tests that batches, reruns and query plans have bounded read costs and that incremental runs lose no data."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest

from milepost.functions.clock import DAY
from milepost.functions.geo import Point
from milepost.operators.proximity import join_within_radius
from milepost.plans.fleet.silence import device_silence_stream
from milepost.plans.fleet.tracks import build_trip_points
from milepost.plans.incidents.monitors import incident_followup_stream
from milepost.plans.incidents.services import incident_dispatch_stream, nearby_services
from milepost.plans.lake.merges import get_latest_observations
from milepost.plans.lake.retention import RecordLake
from milepost.plans.lake.summaries import traffic_summary_refresh
from milepost.plans.publish.journeys import arrival_cut_stream
from milepost.plans.publish.live import publish_journey_stream
from milepost.plans.traffic.routes import mine_closed_routes
from milepost.plans.weather.alerts import air_quality_alert_stream
from milepost.session import TASK_ROWS_THRESHOLD, borrowed_defaults
from milepost.sources.tables import read_table
from milepost.sources.versioned import VersionedTable
from milepost.streaming.run import StreamRun
from tests.compare import get_query_plan, collect_rows
from tests.tables import after_noon, make_table_df, record, make_df, write_tables

BATCHES = 20


def rows_read(spark, after_stage_id: int = -1) -> tuple[int, int]:
    """Return the total input rows of all stages after ``after_stage_id``, and the latest stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_desc = (
        context.statusStore().stageList([], False, False, no_quantiles, []).iterator()
    )
    total_rows, last_stage_id = 0, after_stage_id
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > after_stage_id
    ):
        total_rows = total_rows + stage.inputRecords()
        last_stage_id = max(last_stage_id, stage.stageId())
    return total_rows, last_stage_id


def max_stage_result_bytes(spark, after_stage_id: int) -> int:
    """Return the largest result size sent to the driver (collect or broadcast) by a stage after ``after_stage_id``."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_desc = (
        context.statusStore().stageList([], False, False, no_quantiles, []).iterator()
    )
    max_bytes = 0
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > after_stage_id
    ):
        max_bytes = max(max_bytes, stage.resultSize())
    return max_bytes


@pytest.fixture(scope="module")
def hourly_dir(spark, tmp_path_factory) -> str:
    """Write one file per table per hour, each with new devices that report an incident, arrive and stop reporting."""
    data_dir = tmp_path_factory.mktemp("hourly")
    common_fields = {
        "speed": 30.0,
        "location": "(51.5, -0.1)",
        "air_quality_index": 120.0,
        "has_incident": True,
    }
    for hour in range(BATCHES):
        start, existing_files = (hour - 12) * 3600, set(data_dir.glob("*/*"))
        rows = [
            record(f"{hour}/{n}", start + n, f"d{hour:02}/{n % 20}", **common_fields)
            for n in range(100)
        ]
        ticks = [
            {
                **row,
                "tick_id": 100 * hour + n,
                "latitude": 53.0 if n >= 80 else 51.0,
                "longitude": -2.0,
            }
            for n, row in enumerate(rows)
        ]
        tables = dict.fromkeys(
            ("vehicle_records", "weather_records", "emergency_records"), rows
        )
        write_tables(
            data_dir, {**tables, "device_ticks": ticks, "provider_responses": []}
        )
        for file in set(data_dir.glob("*/*")) - existing_files:
            os.utime(file, (after_noon(start).timestamp(),) * 2)
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        air_quality_alert_stream,
        arrival_cut_stream,
        device_silence_stream,
        incident_followup_stream,
        publish_journey_stream,
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, hourly_dir, tmp_path, monkeypatch, job
):
    original_write = VersionedTable.write
    read_metrics = [rows_read(spark)]

    def instrumented_write(table: VersionedTable, version: int, df) -> None:
        if version == len(read_metrics) - 1:
            read_metrics.append(rows_read(spark, read_metrics[-1][1]))
        original_write(table, version, df)

    monkeypatch.setattr(VersionedTable, "write", instrumented_write)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    job(session, hourly_dir, StreamRun(str(tmp_path), batch_limit=1))
    rows_per_batch = [row_count for row_count, _ in read_metrics[2:]]
    assert len(rows_per_batch) == BATCHES - 1 and rows_per_batch[2] > 0
    # After the first compaction, this short history fits in one Parquet page, the smallest unit a scan can read.
    assert (
        max(rows_per_batch[2 : VersionedTable.merge_every]) <= 1.1 * rows_per_batch[2]
    )
    assert rows_per_batch[-1] <= 1.1 * rows_per_batch[-2]


def test_traffic_summary_picks_up_new_rows_for_partially_loaded_day(spark, tmp_path):
    for record_ids, seconds in (
        ("a", 0),
        ("bc", 60),
        ("d", 86_400),
        ("e", 120),
        ("", 0),
    ):
        input_dir = write_tables(
            tmp_path,
            {
                "traffic_records": [
                    record(record_id, seconds, camera_id="cam")
                    for record_id in record_ids
                ]
            },
        )
        summary_df = traffic_summary_refresh(
            spark, input_dir, str(tmp_path / "summary")
        )
    assert [
        (row["readings"], row["loads"])
        for row in collect_rows(summary_df.orderBy("event_date"))
    ] == [(4, 1), (1, 1)]


def test_expire_scans_days_before_cutoff_once(spark, tmp_path):
    session = spark.newSession()
    # Spark's default INT96 timestamps have no statistics, so data skipping cannot hide a redundant scan.
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    rows = [record(f"{day}/{n}", day * DAY + n) for day in range(4) for n in range(100)]
    tables = {
        "gps_records": rows,
        "emergency_records": [record("report", 0, has_incident=True)],
    }
    lake = RecordLake(session, str(tmp_path))
    lake.add(
        {
            name: make_table_df(session, name, records)
            for name, records in tables.items()
        }
    )
    _, last_stage_id = rows_read(spark)
    lake.expire(after_noon(2.5 * DAY))
    assert rows_read(spark, last_stage_id)[0] // 100 == 3
    assert lake.read("gps_records").count() == 200


def test_node_observations_are_parsed_once_and_flattened_before_sort(spark, empty_dir):
    plan = get_query_plan(
        get_latest_observations(read_table(spark, empty_dir, "provider_responses"))
    )
    assert plan.count("from_json(StructField(id,") == 1
    sort_input = plan.rpartition("Sort [")[2].splitlines()[1]
    assert "Project" in sort_input and not re.search(r"node#\d+[,\]]", sort_input)


def test_dispatch_searches_each_cell_once_per_service_points_version(spark, tmp_path):
    run = StreamRun(str(tmp_path / "lake"))
    incident_fields = {"has_incident": True, "incident_status": "Active"}
    for record_id, latitudes in (("a", [51.3, 51.2, 51.1]), ("b", []), ("c", [51.0])):
        nodes = [
            {
                "node_id": round(10 * y),
                "latitude": y,
                "longitude": 0.0,
                "amenity": "hospital",
            }
            for y in latitudes
        ]
        tables = {
            "emergency_records": [
                record(record_id, 0, location="51,0", **incident_fields)
            ],
            "service_points": nodes,
        }
        nearest_df = incident_dispatch_stream(
            spark, write_tables(tmp_path, tables), run
        ).where("rank_no = 1")
    assert {row["record_id"]: row["node_id"] for row in collect_rows(nearest_df)} == {
        "a": 511,
        "b": 511,
        "c": 510,
    }
    assert len(list(Path(run.data("stations")).glob("*/table_version=*"))) == 2


def test_radius_join_salts_cell_skewed_only_on_left_side(spark):
    points = [(n, 51.0 if n % 3 == 0 else n % 80 + 0.5, 0.0) for n in range(9000)]
    points_df = make_df(spark, "id int, latitude double, longitude double", points)
    with borrowed_defaults(spark, {TASK_ROWS_THRESHOLD.setting: "1000"}):
        pairs_df = join_within_radius(
            points_df,
            make_df(spark, "y double, x double", [(51.0, 0.0)]),
            Point("y", "x"),
            1,
        )
    assert "_salt" in get_query_plan(pairs_df) and pairs_df.count() == 3000


def test_nearby_services_and_trip_points_avoid_redundant_scans(spark, tmp_path):
    rows = [
        record(f"r{n}", n, location="51,0", coordinates="51,0") for n in range(2000)
    ]
    node = {"node_id": 1, "latitude": 51.0, "longitude": 0.0, "amenity": "police"}
    input_dir = write_tables(
        tmp_path,
        {"vehicle_records": rows, "gps_records": rows, "service_points": [node]},
    )
    _, last_stage_id = rows_read(spark)
    assert len(collect_rows(nearby_services(spark, input_dir))) == len(rows)
    assert rows_read(spark, last_stage_id)[0] // len(rows) == 2
    with borrowed_defaults(spark, {TASK_ROWS_THRESHOLD.setting: "100"}):
        plan = get_query_plan(
            build_trip_points(read_table(spark, input_dir, "gps_records"))
        )
    assert plan.count("FileScan") == 2 and "gps_records" not in plan


def test_route_mining_does_not_collect_or_broadcast_passings(spark):
    passings_df = spark.range(90_000, numPartitions=4).selectExpr(
        "md5(string(id div 3)) AS device_id",
        "1L AS trip_no",
        "id % 3 AS step",
        "string(id % 3) AS camera_id",
    )
    _, last_stage_id = rows_read(spark)
    assert mine_closed_routes(passings_df).collect() == [("0>1>2", 3, 30_000, 30_000)]
    assert max_stage_result_bytes(spark, last_stage_id) < 300_000
