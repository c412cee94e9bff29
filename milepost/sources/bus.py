"""Message bus backed by a Kafka cluster or a Parquet archive of its messages.

Both return messages with the ``bus_messages`` schema, so every ingestion job runs on either.
Only a broker supports publishing, which takes rows of ``topic``, ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.tables import read_parquet, stream_parquet, table_path

# Columns that identify a message's position on the bus, and sort keys for arrival order within a topic.
BUS_POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
ARRIVAL_ORDER = ("broker_ts", "partition_no", "msg_offset")

# Maximum messages per micro-batch, unless the run overrides it.
MESSAGES_PER_BATCH = 1_000_000

# Kafka's default ``max.request.size``, and the maximum framing overhead per message.
_REQUEST_BYTES = 2**20
_FRAMING_BYTES = 100
# How far executor and broker clocks may lag behind the driver's.
_CLOCK_SKEW_MS = 60_000


class MessageBus(Protocol):
    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], batch_limit: int | None
    ) -> DataFrame:
        """Stream the topics, starting from the earliest message."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Batch-read the messages currently in the topics."""


class Broker(MessageBus, Protocol):
    @property
    def max_message_bytes(self) -> int:
        """Maximum combined size of a message's key and value, in bytes."""

    def send(self, messages: DataFrame) -> None:
        """Publish each message to its topic."""

    def mark(self) -> int:
        """Return the current end position of the topics, for use with ``read_since``."""

    def read_since(
        self, spark: SparkSession, topics: Sequence[str], start_position: int
    ) -> DataFrame:
        """Read messages published after ``start_position``. May include some published shortly before it."""


@dataclass(frozen=True)
class KafkaBus:
    """A Kafka message bus using the ``spark-sql-kafka`` connector. The batch limit counts messages.

    ``client`` holds additional Kafka client properties, such as those for TLS and SASL.
    """

    servers: str
    request_timeout_ms: int = 30_000
    session_timeout_ms: int = 30_000
    delivery_timeout_ms: int = 120_000
    offset_retries: int = 5
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def consumer_options(
        self, topics: Sequence[str], batch_limit: int | None = None
    ) -> dict[str, str]:
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # Offsets lost to retention are skipped; the offset gap audit reports them.
            "failOnDataLoss": "false",
            "fetchOffset.numRetries": str(self.offset_retries),
            # Split reads of a skewed partition across several tasks.
            "maxRecordsPerPartition": "1000000",
            "kafka.session.timeout.ms": str(self.session_timeout_ms),
            **self._connection_options(),
        }
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
            "kafka.delivery.timeout.ms": str(self.delivery_timeout_ms),
            **self._connection_options(),
        }

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], batch_limit: int | None
    ) -> DataFrame:
        options = self.consumer_options(topics, batch_limit or MESSAGES_PER_BATCH)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.consumer_options(topics)).load()
        )

    def send(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    @property
    def max_message_bytes(self) -> int:
        return int(self.client.get("max.request.size", _REQUEST_BYTES)) - _FRAMING_BYTES

    def mark(self) -> int:
        """Return a skew-adjusted timestamp in epoch milliseconds, which brokers resolve to partition offsets."""
        return time.time_ns() // 1_000_000 - _CLOCK_SKEW_MS

    def options_since(
        self, topics: Sequence[str], start_position: int
    ) -> dict[str, str]:
        options = self.consumer_options(topics)
        del options["startingOffsets"]
        return options | {
            "startingTimestamp": str(start_position),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def read_since(
        self, spark: SparkSession, topics: Sequence[str], start_position: int
    ) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka")
            .options(**self.options_since(topics, start_position))
            .load()
        )

    def _connection_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.request.timeout.ms": str(self.request_timeout_ms),
            **{f"kafka.{name}": value for name, value in self.client.items()},
        }


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``bus_messages`` schema."""
    return df.select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    ).toDF(*BUS_POSITION_COLUMNS, "msg_key", "msg_value", "broker_ts", "ts_type")


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for the Kafka sink, which routes each by its ``topic``."""
    return encode_messages(messages).select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Encode message keys and values as UTF-8 bytes."""
    return messages.withColumns(
        {name: F.col(name).cast("binary") for name in ("msg_key", "msg_value")}
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values to strings."""
    return messages.withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


@dataclass(frozen=True)
class ArchiveBus:
    """A Parquet message archive for replays and running without a broker. The batch limit counts files."""

    path: str

    @classmethod
    def of(cls, data_dir: str) -> ArchiveBus:
        return cls(table_path(data_dir, "bus_messages"))

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], batch_limit: int | None
    ) -> DataFrame:
        messages = stream_parquet(spark, self.path, "bus_messages", batch_limit)
        return messages.where(F.col("topic").isin(*topics))

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return read_parquet(spark, self.path, "bus_messages").where(
            F.col("topic").isin(*topics)
        )
