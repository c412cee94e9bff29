"""Exactly-once sinks: replaying a micro-batch after a failure is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from milepost.sources.versioned import KeyedTable, VersionedTable
from milepost.streaming.run import QueryStarter, StreamRun, run_concurrently


def parquet_sink(
    stream: DataFrame, run: StreamRun, name: str, partition_by: Sequence[str] = ()
) -> QueryStarter:
    """Create a sink that appends the stream to a Parquet directory."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", run.data(name))
    )
    return run.prepare(stream.sparkSession, name, writer)


def foreach_batch_sink(
    stream: DataFrame,
    run: StreamRun,
    name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> QueryStarter:
    """Create a sink whose ``handler`` commits each micro-batch by batch ID to a table at ``run.data(name)``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_table.has(batch_id):
            # The table skips a replayed batch, but Spark only saves state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        handler(batch_df, batch_id)

    output_table = VersionedTable(stream.sparkSession, run.data(name))
    return run.prepare(
        stream.sparkSession,
        name,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
    )


def read_committed_output(stream: DataFrame, run: StreamRun, name: str) -> DataFrame:
    """Read a file sink's committed output, ignoring files from uncommitted batches."""
    schema = StructType(
        [StructField(field.name, field.dataType) for field in stream.schema]
    )
    return (
        stream.sparkSession.read.schema(schema)
        .parquet(run.data(name))
        .select(stream.columns)
    )


def run_to_parquet(
    stream: DataFrame, run: StreamRun, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a stream to a Parquet directory and return the committed rows."""
    run_concurrently(parquet_sink(stream, run, name, partition_by))
    return read_committed_output(stream, run, name)


def transform_and_append(
    stream: DataFrame,
    run: StreamRun,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table, and return the table's rows."""
    spark = stream.sparkSession
    table = VersionedTable(spark, run.data(name))
    run_concurrently(
        foreach_batch_sink(
            stream, run, name, lambda df, batch_id: table.write(batch_id, transform(df))
        )
    )
    return (
        transform(spark.createDataFrame([], stream.schema))
        if table.last_version() is None
        else table.read()
    )


def upsert_sink(
    stream: DataFrame, run: StreamRun, name: str, keys: Sequence[str]
) -> tuple[QueryStarter, KeyedTable]:
    """Create a sink that upserts a streaming aggregate's updated groups into a keyed table on each micro-batch."""
    table = KeyedTable(stream.sparkSession, run.data(name), keys)
    table.declare(stream.schema)
    return (
        foreach_batch_sink(
            stream, run, name, lambda df, batch_id: table.write(batch_id, df), "update"
        ),
        table,
    )


def run_to_keyed_table(
    stream: DataFrame, run: StreamRun, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table's rows.

    Unlike append mode, this emits open windows immediately and updates them when late rows arrive.
    """
    start_query, table = upsert_sink(stream, run, name, keys)
    run_concurrently(start_query)
    return table.read()
