"""A fake message broker with synthetic offsets and failure injection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.bus import ArchiveBus, encode_messages
from tests.compare import collect_rows
from tests.tables import write_table


@dataclass(frozen=True)
class FakeBroker(ArchiveBus):
    """Simulates partial writes: each entry in ``outages`` makes one send store up to two messages, then fail."""

    outages: list[str] = field(default_factory=list)
    stored: list[dict] = field(default_factory=list)
    max_message_bytes: int = 100_000

    def send(self, messages: DataFrame) -> None:
        rows = collect_rows(
            encode_messages(messages)
            .select("topic", "msg_key", "msg_value")
            .orderBy("msg_key")
        )
        accepted = enumerate(rows[:2] if self.outages else rows, self.mark())
        rows_with_offsets = [
            {**row, "partition_no": 0, "msg_offset": offset} for offset, row in accepted
        ]
        write_table(Path(self.path).parent, "bus_messages", rows_with_offsets)
        self.stored.extend(rows_with_offsets)
        if self.outages:
            raise PySparkRuntimeError(self.outages.pop())

    def mark(self) -> int:
        return len(self.stored)

    def read_since(
        self, spark: SparkSession, topics: Sequence[str], start_offset: int
    ) -> DataFrame:
        return self.read(spark, topics).where(f"msg_offset >= {start_offset}")


def make_fake_broker(base_dir: Path, *outages: str) -> FakeBroker:
    write_table(base_dir / "broker", "bus_messages", [])
    return FakeBroker(ArchiveBus.of(str(base_dir / "broker")).path, list(outages))
