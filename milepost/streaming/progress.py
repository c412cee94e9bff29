"""A durable progress log for a job's streaming queries, with one entry per micro-batch."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from milepost.sources.files import StoragePath
from milepost.streaming.run import StreamRun

# Rows are dropped if their event time is behind the watermark, null, or too far ahead (clock skew).
PROGRESS_SCHEMA = """
    stream string, batch bigint, input_rows bigint, duration_ms bigint, watermark timestamp,
    rows_dropped bigint, rows_untimed bigint, rows_ahead bigint"""

_LAST_EVENTS_WAIT_S = 30

logger = logging.getLogger(__name__)


class _ProgressWriter(StreamingQueryListener):
    """Writes one file per stream and batch, so a replayed batch is logged once."""

    def __init__(self, spark: SparkSession, run: StreamRun) -> None:
        self._session, self._run = spark, run
        self._ended: dict[UUID, threading.Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._run.data("")):
            self._ended[event.runId] = threading.Event()
            self._note_unlogged_batch(event.name.removeprefix(self._run.data("")))

    def _note_unlogged_batch(self, stream_name: str) -> None:
        """Log the last committed batch without metrics if a crash just after its commit lost them."""
        commits = StoragePath(
            self._session, f"{self._run.checkpoint(stream_name)}/commits"
        ).names()
        if (
            batch_id := max(map(int, filter(str.isdigit, commits)), default=None)
        ) is not None:
            self._file(stream_name, batch_id).write_once(
                json.dumps({"stream": stream_name, "batch": batch_id})
            )

    def _file(self, stream_name: str, batch_id: int) -> StoragePath:
        return StoragePath(
            self._session, f"{self._run.root}/progress/{stream_name}-{batch_id}.json"
        )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId not in self._ended or "addBatch" not in progress.durationMs:
            return
        stream_name = progress.name.removeprefix(self._run.data(""))
        entry = {
            "stream": stream_name,
            "batch": progress.batchId,
            "input_rows": progress.numInputRows,
            "duration_ms": progress.batchDuration,
            "watermark": progress.eventTime.get("watermark"),
            "rows_dropped": sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
        }
        for metric in ("rows_untimed", "rows_ahead"):
            entry[metric] = sum(
                row.asDict().get(metric, 0) for row in progress.observedMetrics.values()
            )
        log_file = self._file(stream_name, progress.batchId)
        if not log_file.exists():
            log_file.write_once(json.dumps(entry))
            logger.info(
                "%(stream)s: batch %(batch)d read %(input_rows)d rows in %(duration_ms)d ms",
                entry,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._ended:
            self._ended[event.runId].set()

    def wait_for_last_events(self) -> None:
        for terminated in list(self._ended.values()):
            if not terminated.wait(_LAST_EVENTS_WAIT_S):
                logger.warning(
                    "the progress log in %s may lack its last batches", self._run.root
                )


@contextmanager
def logging_progress(spark: SparkSession, run: StreamRun) -> Iterator[None]:
    """Log batch progress to ``<root>/progress`` for the run's queries that start and end within this context."""
    listener = _ProgressWriter(spark, run)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.wait_for_last_events()
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(PROGRESS_SCHEMA).json(f"{run.root}/progress")
