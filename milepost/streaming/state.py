"""Stateful transformations shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import DAY
from milepost.operators.lookup import join_lookup
from milepost.session import get_shuffle_partitions
from milepost.sources.versioned import KeyedTable, VersionedTable
from milepost.streaming.run import StreamRun, run_concurrently
from milepost.streaming.sinks import foreach_batch_sink


def with_watermark(
    records: DataFrame, delay: str, ts_col: str = "event_ts"
) -> DataFrame:
    """Add a watermark that trails the latest event time by the interval ``delay``.

    One device with a clock far ahead would advance the watermark and make all other records late.
    Records with an event time more than ``delay`` after ``sent_ts`` are therefore dropped, as are
    those with a null event time. The progress log counts both.
    """
    is_valid_ts = F.col(ts_col) <= F.col("sent_ts") + F.lit(delay).cast("interval")
    metrics = F.count_if(F.isnull(ts_col)).alias("rows_untimed"), F.count_if(
        ~is_valid_ts
    ).alias("rows_ahead")
    return (
        records.observe(f"clock-{uuid.uuid4().hex}", *metrics)
        .where(is_valid_ts)
        .withWatermark(ts_col, delay)
    )


def with_optional_watermark(
    records: DataFrame, run: StreamRun, ts_col: str = "event_ts"
) -> DataFrame:
    """Add a watermark if ``run.max_lateness`` is set."""
    return (
        with_watermark(records, run.max_lateness, ts_col)
        if run.max_lateness
        else records
    )


def deduplicate_stream(
    records: DataFrame, run: StreamRun, ts_col: str = "event_ts"
) -> DataFrame:
    """Deduplicate a stream by ``record_id``. Previously seen IDs are stored in the checkpoint."""

    def deduplicate_by(stream: DataFrame, *keys: str) -> DataFrame:
        return (
            stream.dropDuplicatesWithinWatermark([*keys])
            if run.max_lateness
            else stream.dropDuplicates([*keys])
        )

    records = with_optional_watermark(records, run, ts_col)
    if run.mass_copies:
        # Duplicates are identical in every column, so the salt must come from the input partition ID.
        salt = F.spark_partition_id() % get_shuffle_partitions(records.sparkSession)
        records = deduplicate_by(
            records.withColumn("_salt", salt), "record_id", "_salt"
        ).drop("_salt")
    return deduplicate_by(records, "record_id")


def window_start() -> Column:
    return F.col("window.start").alias("window_start")


def recompute_affected_groups(
    stream: DataFrame,
    run: StreamRun,
    name: str,
    groups: Sequence[str],
    period: str,
    period_s: int,
    compute: Callable[[DataFrame], DataFrame],
    results: KeyedTable,
    only_with: Column | None = None,
) -> DataFrame:
    """Recompute the groups affected by each micro-batch and upsert them into ``results``.

    Use this when a late row can change any part of its group's result. Recomputing needs all of the
    group's rows, and a hot key has too many for one state store entry. Rows are therefore stored in a
    table partitioned by day and sorted by ``period``, a column in ``groups`` that indexes time buckets
    of ``period_s`` seconds. Each batch reads only the periods it affects. ``compute`` runs as a parallel
    batch job over the affected groups, limited to those with a row matching ``only_with`` if given.
    """
    spark = stream.sparkSession
    history_table = VersionedTable(
        spark, run.data(name), partition_by=["day"], sort_by=[period]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.write(
            batch_id,
            batch_df.withColumn("day", F.floor(F.col(period) * period_s / DAY)),
        )
        if results.has(batch_id):
            return
        affected_keys = history_table.changes(batch_id).select(*groups).distinct()
        period_ids = [
            period_id
            for (period_id,) in affected_keys.select(period).distinct().collect()
        ]
        days = {period_id * period_s // DAY for period_id in period_ids}
        history_df = history_table.read().where(
            _is_in("day", days) & _is_in(period, period_ids)
        )
        if only_with is not None:
            affected_keys = affected_keys.join(
                history_df.where(only_with).select(*groups).distinct(), list(groups)
            )
        results.write(
            batch_id,
            compute(join_lookup(history_df, affected_keys, groups).drop("day")),
        )

    run_concurrently(foreach_batch_sink(stream, run, name, process_batch))
    if results.last_version() is None:
        results.declare(compute(spark.createDataFrame([], stream.schema)).schema)
    return results.read()


def _is_in(column: str, values: Collection[int]) -> Column:
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )
