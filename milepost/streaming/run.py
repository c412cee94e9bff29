"""Configure streaming jobs and run multiple streaming queries as one job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.session import (
    JOB_DEFAULTS,
    LOCAL_DISK_DEFAULTS,
    OBJECT_STORE_DEFAULTS,
    SHUFFLE_PARTITIONS,
    STATE_STORE_DEFAULTS,
    borrowed_defaults,
    is_local_master,
)
from milepost.sources.files import StoragePath
from milepost.sources.scratch import make_scratch_path
from milepost.sources.tables import stream_parquet, table_path

DEFAULT_SALTS = 4

_POLL_INTERVAL_S = 0.2

# Starts a configured streaming query when called, or returns None if the run is ``look_only``.
QueryStarter = Callable[[], StreamingQuery | None]


class CheckpointMismatchError(RuntimeError):
    """An output and its checkpoint are inconsistent, so resuming would lose records."""


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming job. Rerunning a job with the same ``root`` resumes it.

    :param root: base directory for ``data/<stream>`` and ``checkpoints/<stream>``.
    :param trigger: a processing-time interval such as ``"30 seconds"`` for a long-running job. By
        default the job processes the available data and stops.
    :param batch_limit: maximum input per micro-batch: Kafka messages (default one million) or
        files from a directory (default one thousand).
    :param max_lateness: a watermark delay such as ``"6 hours"``. Jobs drop rows that far behind the
        latest event time and evict older state. By default no row is dropped for being late.
    :param mass_copies: expect enough duplicates of a single record to overload one task. Deduplication
        then runs in two stages, doubling the state. Must not change for an existing checkpoint.
    :param salts: number of salt buckets per grid cell in a distance join or, with ``mass_copies``, per
        tick in the tick join. Must not change for an existing checkpoint.
    :param look_only: read-only mode: start no queries and return the job's result from the output
        committed under ``root``. Use this to read a job that another application is running.
    """

    root: str
    trigger: str | None = None
    batch_limit: int | None = None
    max_lateness: str | None = None
    mass_copies: bool = False
    salts: int = DEFAULT_SALTS
    look_only: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession) -> StreamRun:
        """Create a one-off run in a new directory under the cluster's shared checkpoint directory."""
        return cls(make_scratch_path(spark, "run"))

    def data(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def stream_table(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return stream_parquet(
            spark, table_path(data_dir, table), table, self.batch_limit
        )

    def prepare(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> QueryStarter:
        """Check that a query can safely start or resume, then configure its checkpoint and trigger."""
        if self.look_only:
            if not StoragePath(spark, self.checkpoint(name)).exists():
                raise FileNotFoundError(f"no stream {name} has run in {self.root}")
            return lambda: None
        self._check_pairing(spark, name)
        trigger = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        writer = writer.queryName(self.data(name)).option(
            "checkpointLocation", self.checkpoint(name)
        )

        def start_query() -> StreamingQuery:
            with borrowed_defaults(spark, self._defaults(spark)):
                return writer.trigger(**trigger).start()

        return start_query

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        defaults = JOB_DEFAULTS | STATE_STORE_DEFAULTS | OBJECT_STORE_DEFAULTS
        if StoragePath(spark, self.root).is_local():
            defaults |= LOCAL_DISK_DEFAULTS
        if is_local_master(spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
            defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
        return defaults

    def _check_pairing(self, spark: SparkSession, name: str) -> None:
        """Raise if output and checkpoint disagree: sinks skip known batch IDs and sources skip checkpointed input."""
        output = self.data(name)
        checkpoint = self.checkpoint(name)
        has_output = any(
            StoragePath(spark, f"{output}/{log}").names()
            for log in ("_spark_metadata", "_commits")
        )
        if has_output and not StoragePath(spark, f"{checkpoint}/offsets").names():
            raise CheckpointMismatchError(
                f"{output} holds batches, but {checkpoint} is fresh"
            )
        if not has_output and StoragePath(spark, f"{checkpoint}/commits").names():
            raise CheckpointMismatchError(
                f"{checkpoint} has finished batches, but {output} holds none"
            )


def run_concurrently(
    *starters: QueryStarter, meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others and raise.

    The ``meanwhile`` callback is invoked several times a second while they run.
    """
    queries: list[StreamingQuery] = []
    try:
        for start_query in starters:
            if query := start_query():
                queries.append(query)
        running = queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
            meanwhile()
    finally:
        for query in queries:
            query.stop()
