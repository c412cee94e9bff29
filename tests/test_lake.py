"""Tests for fault tolerance and idempotency of lake tables and their maintenance jobs."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milepost.functions.clock import DAY
from milepost.plans.lake import sql
from milepost.plans.lake.merges import lake_merge_backlog, service_directory_merge
from milepost.plans.lake.storage import (
    DataLossError,
    date_partitioned_table,
    lake_read_back,
    land_and_compact,
    land_compactable,
    assert_records_preserved,
)
from milepost.plans.lake.summaries import traffic_summary_refresh
from milepost.plans.sql_parts import records
from milepost.sources.versioned import GroupedTable, KeyedTable, VersionedTable
from milepost.streaming.run import StreamRun
from tests.compare import assert_same_rows, get_query_plan, collect_rows, run_sql
from tests.tables import after_noon, record, make_df, write_table, write_tables


def make_records_df(spark, *rows: tuple):
    return make_df(spark, "record_id string, value int", list(rows))


def contents(table: VersionedTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_version_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(0, make_records_df(spark, ("a", 1)))
    table.write(0, make_records_df(spark, ("replayed", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            1, table.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    assert contents(table) == [("a", 1)]
    table.write(1, make_records_df(spark, ("b", 2)))
    assert contents(table) == [("a", 1), ("b", 2)]


def test_upserts_replace_rows_by_key_across_merged_directories(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["record_id"])
    table.merge_every = 2
    for version, key in enumerate("abacbcb"):
        table.write(
            version * 10, make_records_df(spark, (key, version), (f"only-{version}", 0))
        )
    expected = [
        ("a", 2),
        ("b", 6),
        ("c", 5),
        *((f"only-{version}", 0) for version in range(7)),
    ]
    assert contents(table) == expected

    superseded = [Path(path).name for path in table.superseded_paths()]
    vacuumed_dir = shutil.copytree(
        table.path, tmp_path / "expired", ignore=shutil.ignore_patterns(*superseded)
    )
    assert contents(KeyedTable(spark, str(vacuumed_dir), ["record_id"])) == expected
    # The seven versions are merged into directories of four, two and one versions.
    assert len(list(vacuumed_dir.glob("*/attempt=*"))) == 3


def test_new_version_replaces_entire_groups(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path / "table"), ["record_id"])
    table.write(0, make_records_df(spark, ("a", 1), ("a", 2), ("b", 3), ("b", 4)))
    table.write(1, make_records_df(spark, ("a", 5)))
    assert contents(table) == [("a", 5), ("b", 3), ("b", 4)]


def test_compaction_with_data_loss_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(0, make_records_df(spark, ("a", 1), ("b", 2)))
    with pytest.raises(DataLossError):
        table.compact(
            table.read().where("value = 1"),
            lambda written_df: assert_records_preserved(table.read(), written_df),
        )
    assert contents(table) == [("a", 1), ("b", 2)]


def test_compaction_deduplicates_and_reduces_file_count(
    spark, awkward, awkward_dir, tmp_path
):
    rows = awkward["gps_records"]
    run = StreamRun(str(tmp_path / "lake"), batch_limit=2)
    for part in range(6):
        write_table(tmp_path, "gps_records", rows[part::6])
    report_df = land_and_compact(spark, str(tmp_path), run)

    assert_same_rows(report_df.drop("files"), run_sql(sql.COMPACTED_DATES, awkward_dir))
    assert {row["files"] for row in collect_rows(report_df)} == {1}
    assert {
        row["copies_removed"]
        for row in collect_rows(land_and_compact(spark, str(tmp_path), run))
    } == {0}
    stored_df = (
        date_partitioned_table(spark, run.data("gps_records")).read().drop("event_date")
    )
    assert_same_rows(stored_df, run_sql(f"FROM {records('gps_records')}", awkward_dir))


def test_read_only_run_skips_compaction(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"gps_records": [record("twice", 0)] * 2})
    run = StreamRun(str(tmp_path / "lake"))
    land_compactable(
        run.stream_table(spark, input_dir, "gps_records"), run, "gps_records"
    )
    (report,) = collect_rows(
        land_and_compact(spark, input_dir, StreamRun(run.root, look_only=True))
    )
    assert (report["records"], report["copies_removed"]) == (2, 0)


def test_incremental_compaction_deduplicates_without_rewriting_compacted_files(
    spark, tmp_path
):
    old_row = record("old", 0)
    null_ts_row = {**record("untimed", 0), "event_ts": None}
    run = StreamRun(str(tmp_path / "lake"))
    table = date_partitioned_table(spark, run.data("gps_records"))
    land_and_compact(
        spark, write_tables(tmp_path, {"gps_records": [old_row, null_ts_row]}), run
    )
    compacted_files = set(table.read().inputFiles())
    land_and_compact(
        spark,
        write_tables(
            tmp_path, {"gps_records": [old_row, null_ts_row, record("new", 1)]}
        ),
        run,
    )

    assert sorted(row["record_id"] for row in collect_rows(table.read())) == [
        "new",
        "old",
        "untimed",
    ]
    assert compacted_files < set(table.read().inputFiles())


def test_read_back_ignores_uncommitted_files_and_prunes_partitions(spark, tmp_path):
    traffic_rows = [
        record(f"r{seconds}", seconds) for seconds in (-1, 0, 59, 60, 200_000)
    ]
    input_dir = write_tables(tmp_path, {"traffic_records": traffic_rows})
    run = StreamRun(str(tmp_path / "lake"))
    lake_read_back(spark, input_dir, run)
    committed_file = next(
        Path(run.data("traffic_records")).glob("event_date=2024-03-01/*.parquet")
    )
    shutil.copy(
        committed_file, committed_file.with_name("part-of-an-unfinished-batch.parquet")
    )

    result_df = lake_read_back(spark, input_dir, run, after_noon(0), after_noon(60))
    assert sorted(row["record_id"] for row in collect_rows(result_df)) == ["r0", "r59"]
    assert "PartitionFilters: [isnotnull(event_date" in get_query_plan(
        result_df, "formatted"
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (lake_merge_backlog, sql.MERGED_VEHICLE_RECORDS),
        (service_directory_merge, sql.MERGED_SERVICE_DIRECTORY),
    ],
    ids=["backlog", "directory"],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job, statement):
    job(spark, awkward_dir, str(tmp_path / "table"))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path / "table")),
        run_sql(statement, awkward_dir),
    )


def test_malformed_elements_do_not_update_or_insert_nodes(spark, tmp_path):
    # Synthetic malformed responses from the places provider.
    invalid_fields = [
        {"lat": None},
        {"lat": "52.5"},
        {"lon": True},
        {"lon": [1]},
        {"id": "1"},
        {"id": 1.5},
        {"id": None},
    ]
    malformed = [
        {"id": node_id, "lat": 9, "lon": 9, **override}
        for node_id in (1, 2, 3)
        for override in invalid_fields
    ]
    payloads = [
        (None, [{"id": 1, "lat": 51.5, "lon": 0, "tags": {"amenity": 7}}]),
        (after_noon(0), [*malformed, None, 7, {}, [{"id": 4, "lat": 9, "lon": 9}]]),
        (after_noon(1), []),
    ]
    base_response = {"provider": "places", "http_status": 200}
    responses = [
        {
            **base_response,
            "tick_id": tick_id,
            "requested_ts": requested_ts,
            "body": json.dumps({"elements": elements}),
        }
        for tick_id, (requested_ts, elements) in enumerate(payloads)
    ]
    tables = {
        "provider_responses": [*responses * 2, base_response],
        "service_points": [{"node_id": 2, "latitude": 50.0}],
    }
    merged_df = service_directory_merge(spark, write_tables(tmp_path, tables))
    actual = (
        merged_df.select("node_id", "latitude", "amenity", "outcome")
        .orderBy("node_id")
        .collect()
    )
    assert actual == [(1, 51.5, "7", "inserted"), (2, 50.0, None, "kept")]


def test_summary_refresh_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    target_path = str(tmp_path / "summary")
    expected = run_sql(sql.DAILY_TRAFFIC_SUMMARY, awkward_dir)
    initial_rows = collect_rows(
        traffic_summary_refresh(
            spark, awkward_dir, target_path, through=date(2024, 3, 3)
        )
    )
    assert max(row["last_load_date"] for row in initial_rows) == date(2024, 3, 3)
    for _ in range(2):
        assert_same_rows(
            traffic_summary_refresh(spark, awkward_dir, target_path), expected
        )


def test_summary_includes_late_records_for_already_merged_loads(spark, tmp_path):
    def refresh_summary(*readings: tuple[str, int, float]) -> list[tuple]:
        rows = [
            record(record_id, day * DAY, camera_id="gate", current_speed=speed)
            for record_id, day, speed in readings
        ]
        write_table(tmp_path, "traffic_records", rows)
        summary_df = traffic_summary_refresh(
            spark, str(tmp_path), str(tmp_path / "summary")
        )
        return sorted(
            (row["event_date"].day, row["readings"], row["mean_speed"])
            for row in collect_rows(summary_df)
        )

    assert refresh_summary(("old", 0, 10.0), ("new", 9, 50.0)) == [
        (1, 1, 10.0),
        (10, 1, 50.0),
    ]
    assert (
        refresh_summary(("old", 0, 10.0), ("recovered", 0, 30.0))
        == refresh_summary()
        == [(1, 2, 20.0), (10, 1, 50.0)]
    )
    summary_table = VersionedTable(spark, str(tmp_path / "summary"))
    assert summary_table.last_version() == 2 and [
        row.load_date.day for row in summary_table.changes(2).collect()
    ] == [1]
