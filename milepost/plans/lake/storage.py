"""Ingestion, time-range reads and compaction for record tables partitioned by event date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import timestamp_literal, utc_date
from milepost.plans.inputs import union_all
from milepost.sources.versioned import VersionedTable
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink, run_to_parquet

EVENT_DATE = "event_date"


class DataLossError(RuntimeError):
    """Raised when a table rewrite loses or changes records. The original table stays in use."""


def with_event_date(records: DataFrame) -> DataFrame:
    return records.withColumn(EVENT_DATE, utc_date("event_ts"))


def filter_time_range(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return records from ``start`` (inclusive) to ``end`` (exclusive), pruning other date partitions."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    in_range = (F.col("event_ts") >= start_ts) & (F.col("event_ts") < end_ts)
    return records.where(
        F.col(EVENT_DATE).between(utc_date(start_ts), utc_date(end_ts)) & in_range
    )


def lake_read_back(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    start: datetime = datetime(2024, 2, 29, 6),
    end: datetime = datetime(2024, 3, 3, 18),
) -> DataFrame:
    """Stream traffic records to Parquet and return the committed records in the given time range."""
    run = run or StreamRun.fresh(spark)
    stream = with_event_date(run.stream_table(spark, data_dir, "traffic_records"))
    return filter_time_range(
        run_to_parquet(stream, run, "traffic_records", [EVENT_DATE]), start, end
    ).select(
        "record_id",
        "device_id",
        "event_ts",
        "camera_id",
        "location",
        "traffic_level",
        "current_speed",
        "road_closure",
    )


def date_partitioned_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by=[EVENT_DATE])


def land_compactable(
    records: DataFrame, run: StreamRun, table_name: str
) -> VersionedTable:
    """Stream records into a versioned table, which supports compaction unlike plain file sink output."""
    stream = with_event_date(records)
    table = date_partitioned_table(records.sparkSession, run.data(table_name))
    table.declare(stream.schema)
    run_concurrently(
        foreach_batch_sink(
            stream,
            run,
            table_name,
            lambda batch_df, batch_id: table.write(batch_id, batch_df),
        )
    )
    return table


def compact_records(table: VersionedTable) -> DataFrame:
    """Deduplicate and compact the new rows of a date-partitioned table, and return a per-date report.

    Previously compacted files are not rewritten, and are only scanned for duplicates on dates with
    new rows. Rebalancing writes one file for a small partition and splits a large one across tasks.
    Readers switch to the new files only after validating that no records were lost.
    """
    before_df = table.read()
    new_df = table.uncompacted()
    affected_dates = [
        date for (date,) in new_df.select(EVENT_DATE).distinct().collect()
    ]
    existing_df = table.compacted().where(
        F.col(EVENT_DATE).isin(affected_dates) | F.isnull(EVENT_DATE)
    )
    deduplicated_df = (
        new_df.distinct()
        .join(existing_df, "record_id", "anti")
        .hint("rebalance", EVENT_DATE)
    )
    table.compact(
        deduplicated_df,
        check=lambda written_df: assert_records_preserved(
            new_df, written_df.unionByName(existing_df)
        ),
    )
    return _build_compaction_report(before_df, table.read())


def _build_compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    stored_df = after_df.select(
        EVENT_DATE, "device_id", "event_ts", F.input_file_name().alias("file")
    )
    combined_df = union_all(
        [
            stored_df,
            before_df.groupBy(EVENT_DATE).agg(F.count("*").alias("rows_before")),
        ]
    )
    return combined_df.groupBy(EVENT_DATE).agg(
        F.count("file").alias("records"),
        F.count_distinct("device_id").alias("devices"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        (F.sum("rows_before") - F.count("file")).alias("copies_removed"),
        F.count_distinct("file").alias("files"),
    )


def land_and_compact(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    table: str = "gps_records",
) -> DataFrame:
    """Ingest a table's new records, then compact the small files in each event date partition."""
    run = run or StreamRun.fresh(spark)
    target_table = land_compactable(
        run.stream_table(spark, data_dir, table), run, table
    )
    return (
        _build_compaction_report(target_table.read(), target_table.read())
        if run.look_only
        else compact_records(target_table)
    )


def assert_records_preserved(before_df: DataFrame, after_df: DataFrame) -> None:
    """Raise ``DataLossError`` if any record in ``before_df`` is missing or changed in ``after_df``."""

    def hash_records(df: DataFrame, is_preserved: bool) -> DataFrame:
        return df.select(
            "record_id",
            F.xxhash64(*before_df.columns).alias("content"),
            F.lit(is_preserved).alias("kept"),
        )

    hashes_df = hash_records(before_df, False).union(hash_records(after_df, True))
    lost = (
        hashes_df.groupBy("record_id", "content")
        .agg(F.bool_or("kept").alias("kept"))
        .where(~F.col("kept"))
        .count()
    )
    if lost:
        raise DataLossError(
            f"{lost} records are missing or changed in the rewritten files"
        )
