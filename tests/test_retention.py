"""Tests for data retention: which records are retained or physically deleted, and which files are left untouched."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.functions.clock import DAY
from milepost.plans.lake.retention import RecordLake
from milepost.sources.files import StoragePath, TrackedFolderWriter
from tests.tables import after_noon, make_table_df, record

GPS_RECORDS = [
    record("too-early", -300.000001),
    record("first", -300, speed=1.5, coordinates="52,-1"),
    record("first", -300, speed=1.5, coordinates="52,-1"),
    record("at-report", 0),
    record("last", 300),
    record("between-reports", 300.000001),
    record("next-span", 301),
    record("other-device", 0, "Van"),
    record("no-device", 0, None),
    record("no-time", 0, event_ts=None),
    record("no-incident", 5000),
    record("before-recent-report", DAY - 1),
    record("just-expired", DAY - 0.000001, "bus"),
    record("sent-at-cutoff", -9 * DAY, sent_ts=after_noon(DAY)),
    record("next-day", 2 * DAY),
]
EMERGENCY_RECORDS = [
    record("report", 0, has_incident=True, service_types=["police"]),
    record("second-report", 601, has_incident=True),
    record("anonymous", 0, None, has_incident=True),
    record("quiet", 5000, has_incident=False),
    record("recent-report", DAY + 10, has_incident=True),
]
CUTOFF = after_noon(DAY)
RETAINED_IDS = [
    "at-report",
    "before-recent-report",
    "first",
    "last",
    "next-day",
    "next-span",
    "sent-at-cutoff",
]


@pytest.fixture
def lake(spark, tmp_path) -> RecordLake:
    record_lake = RecordLake(spark, str(tmp_path))
    tables = {"gps_records": GPS_RECORDS, "emergency_records": EMERGENCY_RECORDS}
    record_lake.add(
        {name: make_table_df(spark, name, rows) for name, rows in tables.items()}
    )
    return record_lake


def ids(lake: RecordLake, table: str = "gps_records") -> list[str]:
    return sorted(row.record_id for row in lake.read(table).collect())


def files(lake: RecordLake) -> set[Path]:
    return set(Path(lake.root, "gps_records").rglob("*.parquet"))


def read_record_ids(paths: set[Path]) -> list[str]:
    return sorted(
        record_id
        for path in paths
        for record_id in pq.ParquetFile(path).read()["record_id"].to_pylist()
    )


def test_expire_physically_deletes_expired_records_and_preserves_others(spark, lake):
    recent_files = {path for path in files(lake) if "2024-03-03" in path.parent.name}
    lake.expire(CUTOFF)
    assert ids(lake) == read_record_ids(files(lake)) == RETAINED_IDS
    assert ids(lake, "emergency_records") == [
        "recent-report",
        "report",
        "second-report",
    ]
    assert (
        lake.read("gps_records")
        .exceptAll(make_table_df(spark, "gps_records", GPS_RECORDS))
        .isEmpty()
    )
    assert recent_files and recent_files <= files(lake) and not lake.unused_paths()


def test_expire_is_idempotent_and_unaffected_by_earlier_cutoffs(lake):
    lake.expire(after_noon(100))
    lake.expire(CUTOFF)
    files_before = files(lake)
    lake.expire(CUTOFF)
    lake.expire(after_noon(100))
    assert files(lake) == files_before and read_record_ids(files_before) == RETAINED_IDS


@pytest.mark.parametrize("past_midnight", [-0.000001, 0, 0.000001])
def test_midnight_cutoff_retains_and_deduplicates_recent_records_with_null_device_and_time(
    spark, tmp_path, past_midnight
):
    sent_offsets = {"a": -DAY, "b": -0.000001, "c": 0, "d": 0.000001}
    rows = [
        record(record_id, DAY / 2 + seconds, None, event_ts=None)
        for record_id, seconds in sent_offsets.items()
    ]
    lake = RecordLake(spark, str(tmp_path))
    lake.add({"gps_records": make_table_df(spark, "gps_records", rows * 2)})
    lake.expire(after_noon(DAY / 2 + past_midnight))
    assert (
        ids(lake)
        == read_record_ids(files(lake))
        == [
            record_id
            for record_id, seconds in sent_offsets.items()
            if seconds >= past_midnight
        ]
    )


def test_shorter_evidence_window_expires_previously_retained_records(lake):
    lake.expire(CUTOFF)
    lake.expire(CUTOFF, evidence_s=0)
    assert read_record_ids(files(lake)) == ["at-report", "next-day", "sent-at-cutoff"]


@pytest.mark.parametrize(
    "step",
    [(StoragePath, "write_once"), (TrackedFolderWriter, "remove")],
    ids=["manifest", "removal"],
)
def test_rerun_after_crash_preserves_data_and_lists_orphan_files_without_deleting(
    spark, lake, monkeypatch, step
):
    def simulate_crash(*_) -> None:
        raise OSError("cut short")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(*step, simulate_crash)
        lake.expire(CUTOFF)
    existing_files = files(lake)
    reopened_lake = RecordLake(spark, lake.root)
    assert set(RETAINED_IDS) <= set(ids(reopened_lake))
    reopened_lake.add({"gps_records": make_table_df(spark, "gps_records", GPS_RECORDS)})
    reopened_lake.expire(CUTOFF)
    orphan_dirs = set(map(Path, reopened_lake.unused_paths()))
    assert existing_files <= files(reopened_lake)
    assert (
        ids(reopened_lake)
        == read_record_ids(
            {path for path in files(reopened_lake) if path.parent not in orphan_dirs}
        )
        == RETAINED_IDS
    )
