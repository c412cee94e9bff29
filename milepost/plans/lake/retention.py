"""Expire old telemetry from the lake, retaining the records around incident reports as evidence.

Each table is partitioned by send date, and a manifest lists the active partitions. Expiry writes the
retained records of the affected partitions to new directories, switches all five tables atomically
with one new manifest, and only then deletes the old directories. An interrupted run therefore loses
no data. Partitions that are recent or already purged are not rewritten.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    ensure_tz_aware,
    timestamp_literal,
    utc_date,
)
from milepost.functions.columns import present
from milepost.plans.inputs import union_all
from milepost.sources.files import StoragePath, TrackedFolderWriter
from milepost.sources.scratch import make_scratch_path, materialize
from milepost.sources.tables import SCHEMAS, TICK_KEYS, read_table
from milepost.topics import EMERGENCY, TOPICS

CUTOFF = datetime(2024, 3, 3)
EVIDENCE_WINDOW_S = 300

_TABLES = [topic.table for topic in TOPICS]
_log = logging.getLogger(__name__)


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
    evidence_s: float = EVIDENCE_WINDOW_S,
) -> DataFrame:
    """Load the record tables into the lake at ``target`` and expire old records that are not incident evidence.

    A record is retained as ``recent`` if it was sent at or after ``cutoff``. An older record is retained as
    ``evidence`` if its device reported an incident within ``evidence_s`` seconds of it. Inputs are not modified.
    """
    lake = RecordLake(spark, target or make_scratch_path(spark, "lake"))
    lake.add({table: read_table(spark, data_dir, table) for table in _TABLES})
    lake.expire(cutoff, evidence_s)
    if orphaned_paths := lake.unused_paths():
        _log.warning(
            "Earlier runs wrote these folders, which are out of use and can be removed: %s",
            " ".join(orphaned_paths),
        )
    retention_reason = (
        F.when(F.col("sent_ts") >= timestamp_literal(cutoff), "recent")
        .otherwise("evidence")
        .alias("kept_as")
    )
    return union_all(
        lake.read(table).select(
            F.lit(table).alias("table_name"),
            "record_id",
            *TICK_KEYS,
            "sent_ts",
            retention_reason,
        )
        for table in _TABLES
    )


class _DayPartition(NamedTuple):
    """A table's daily partition. Any records sent before ``thinned_to`` are evidence within ``evidence_s``."""

    table: str
    folder: str
    thinned_to: float | None = None
    evidence_s: float | None = None

    @property
    def start(self) -> float:
        return datetime.combine(
            date.fromisoformat(self.folder.rpartition("=")[2]), time(), timezone.utc
        ).timestamp()

    def is_due(self, cutoff_epoch_s: float, evidence_s: float) -> bool:
        if self.thinned_to is None or evidence_s < self.evidence_s:
            return self.start < cutoff_epoch_s
        return self.thinned_to < min(cutoff_epoch_s, self.start + DAY)


class RecordLake:
    """Single-writer store for the five record tables under one root. Records must have an id and a send time.

    An instance deletes only the directories it wrote. Superseded directories from earlier runs are dropped
    from the manifest and reported by ``unused_paths`` for the storage owner to clean up.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._own = TrackedFolderWriter(spark)

    def read(self, table: str) -> DataFrame:
        return self._scan(table, self._days())

    def add(self, tables: Mapping[str, DataFrame]) -> None:
        """Deduplicate and append the records that are not yet in the lake."""
        partitions, new_partitions = self._days(), []
        for table, records in tables.items():
            # Duplicates share a send time, so one shuffle both co-locates them and limits each task to a few dates.
            dedup_keys = ["sent_ts", "record_id"]
            new_records = records.join(
                self._scan(table, partitions), dedup_keys, "anti"
            ).select(records.columns)
            new_partitions += self._write(
                table,
                new_records.repartitionByRange(*dedup_keys).dropDuplicates(dedup_keys),
            )
        if new_partitions:
            self._publish(partitions + new_partitions)

    def expire(self, cutoff: datetime, evidence_s: float = EVIDENCE_WINDOW_S) -> None:
        """Delete records sent before ``cutoff`` unless within ``evidence_s`` of their device's incident reports."""
        if evidence_s < 0:
            raise ValueError("the span around a report must not be negative")
        partitions = self._days()
        cutoff_epoch_s = ensure_tz_aware(cutoff).timestamp()
        due_partitions = {
            partition
            for partition in partitions
            if partition.is_due(cutoff_epoch_s, evidence_s)
        }
        if not due_partitions:
            return
        evidence_windows = EvidenceWindows(
            self._scan(EMERGENCY.table, partitions), evidence_s
        )
        is_recent, rewritten = F.col("sent_ts") >= timestamp_literal(cutoff), []
        # Of the partitions due for expiry, only those that span the cutoff can contain recent records.
        boundary_partitions = {
            partition
            for partition in due_partitions
            if cutoff_epoch_s < partition.start + DAY
        }
        for table in sorted({partition.table for partition in due_partitions}):
            recent = self._scan(table, boundary_partitions).where(is_recent)
            evidence = evidence_windows.covered(
                self._scan(table, due_partitions).where(~is_recent)
            )
            rewritten += self._write(table, recent.union(evidence), regroup=True)
        rewritten = [
            partition._replace(thinned_to=cutoff_epoch_s, evidence_s=evidence_s)
            for partition in rewritten
        ]
        self._publish(
            [partition for partition in partitions if partition not in due_partitions]
            + rewritten
        )
        self._own.remove(map(self._path, due_partitions))

    def unused_paths(self) -> list[str]:
        """List orphaned directories: expired partitions from earlier runs and output from interrupted runs."""
        all_paths = (
            f"{self.root}/{table}/{write_dir}/{name}"
            for table in _TABLES
            for write_dir in self._names(table)
            if write_dir.startswith(TrackedFolderWriter.PREFIX)
            for name in self._names(f"{table}/{write_dir}")
            if name != "_SUCCESS"
        )
        return sorted(set(all_paths) - set(map(self._path, self._days())))

    def _write(
        self, table: str, records: DataFrame, regroup: bool = False
    ) -> list[_DayPartition]:
        dated_records = records.withColumn("sent_date", utc_date("sent_ts"))
        dated_records = (
            dated_records.hint("rebalance", "sent_date") if regroup else dated_records
        )
        return [
            _DayPartition(table, folder)
            for folder in self._own.write(
                dated_records, f"{self.root}/{table}", "sent_date"
            )
        ]

    def _scan(self, table: str, partitions: Iterable[_DayPartition]) -> DataFrame:
        paths = sorted(
            self._path(partition)
            for partition in partitions
            if partition.table == table
        )
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table]).limit(0)
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def _days(self) -> list[_DayPartition]:
        latest_manifest = self._names("_manifests")[-1:]
        contents = (
            StoragePath(self.spark, f"{self.root}/_manifests/{name}").read_text()
            for name in latest_manifest
        )
        return [
            _DayPartition(**entry)
            for manifest_json in contents
            for entry in json.loads(manifest_json)
        ]

    def _publish(self, partitions: list[_DayPartition]) -> None:
        version = max(map(int, self._names("_manifests")), default=0) + 1
        manifest = StoragePath(self.spark, f"{self.root}/_manifests/{version:09d}")
        manifest.write_once(
            manifest_json := json.dumps(
                [partition._asdict() for partition in partitions]
            )
        )
        if manifest.read_text() != manifest_json:
            raise RuntimeError(f"another job is writing to {self.root}")

    def _names(self, folder: str) -> list[str]:
        return StoragePath(self.spark, f"{self.root}/{folder}").names()

    def _path(self, partition: _DayPartition) -> str:
        return f"{self.root}/{partition.table}/{partition.folder}"


class EvidenceWindows:
    """Time windows around each device's incident reports.

    Time is split into buckets of one window length, so a window covers the end of one bucket and the start
    of the next. However many reports a device sends, two timestamps describe a bucket's coverage, so each
    record joins to at most one row.
    """

    def __init__(self, emergency: DataFrame, evidence_s: float) -> None:
        half_window_micros = round(evidence_s * MICROS_PER_SECOND)
        self._slot = F.expr(
            f"micros - pmod(micros, {2 * half_window_micros + 1}L)"
        ).alias("slot")
        window_bounds = emergency.where(
            F.col("has_incident") & present(*TICK_KEYS)
        ).selectExpr(
            "device_id",
            f"stack(2, true, unix_micros(event_ts) - {half_window_micros}L, false, unix_micros(event_ts) + {half_window_micros}L)"
            " AS (opens, micros)",
        )
        self._slots = materialize(
            window_bounds.groupBy("device_id", self._slot).agg(
                F.expr("min(if(opens, micros, NULL)) AS covered_from"),
                F.expr("max(if(opens, NULL, micros)) AS covered_until"),
            )
        )

    def covered(self, records: DataFrame) -> DataFrame:
        """Return records within their device's windows (inclusive). A null device id or event time never matches."""
        bucketed = records.withColumn("micros", F.unix_micros("event_ts")).select(
            "*", self._slot
        )
        join_condition = F.expr(
            "record.device_id = span.device_id AND record.slot = span.slot"
            " AND (micros >= covered_from OR micros <= covered_until)"
        )
        return (
            bucketed.alias("record")
            .join(self._slots.alias("span"), join_condition, "semi")
            .select(records.columns)
        )
