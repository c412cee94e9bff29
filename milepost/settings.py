"""Deployment settings for the broker, topics and data lake.

Each is read from the Spark setting ``spark.milepost.<name>``. The broker address and the topic
names can also come from the environment, which is how container deployments usually pass them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.session import BROADCAST_BYTES_THRESHOLD, TASK_ROWS_THRESHOLD
from milepost.sources.bus import ArchiveBus, Broker, MessageBus, KafkaBus
from milepost.streaming.run import DEFAULT_SALTS, StreamRun
from milepost.topics import TOPICS, Topic, rename_topics

PREFIX = "spark.milepost."

_PLAIN_SETTINGS = (
    "lake",
    "trigger",
    "batchLimit",
    "maxLateness",
    "massCopies",
    "salts",
)
_ENV_VAR_TO_SETTING = {
    "KAFKA_BOOTSTRAP_SERVERS": "kafka.bootstrap.servers",
    "VEHICLE_TOPIC": "topic.vehicle",
    "GPS_TOPIC": "topic.gps",
    "TRAFFIC_TOPIC": "topic.traffic",
    "WEATHER_TOPIC": "topic.weather",
    "EMERGENCY_TOPIC": "topic.emergency",
}


@dataclass(frozen=True)
class DeploymentConfig:
    """External system and streaming settings for live jobs. Without a broker, jobs use Parquet archives."""

    broker: Broker | None = None
    topics: tuple[Topic, ...] = TOPICS
    lake: str | None = None
    trigger: str | None = None
    batch_limit: int | None = None
    max_lateness: str | None = None
    mass_copies: bool = False
    salts: int = DEFAULT_SALTS

    @classmethod
    def of(cls, spark: SparkSession) -> DeploymentConfig:
        return cls.parse(spark.conf.getAll, os.environ)

    @classmethod
    def parse(
        cls, conf: Mapping[str, str], environment: Mapping[str, str]
    ) -> DeploymentConfig:
        """Parse the settings, rejecting unknown keys so a typo cannot cause a silent fallback to the archive."""
        settings = {
            name: environment[env_var]
            for env_var, name in _ENV_VAR_TO_SETTING.items()
            if environment.get(env_var)
        }
        settings.update(_extract_by_prefix(PREFIX, conf))
        client_config = _extract_by_prefix("kafka.", settings)
        servers = client_config.pop("bootstrap.servers", None)
        if client_config and not servers:
            raise ValueError(
                f"{PREFIX}kafka.bootstrap.servers is missing beside {', '.join(sorted(client_config))}"
            )
        known_keys = {
            TASK_ROWS_THRESHOLD.setting,
            BROADCAST_BYTES_THRESHOLD.setting,
            *(PREFIX + name for name in _PLAIN_SETTINGS),
        }
        if (
            unknown_keys := {
                PREFIX + name
                for name in settings
                if not name.startswith(("kafka.", "topic."))
            }
            - known_keys
        ):
            raise ValueError(f"there is no setting {', '.join(sorted(unknown_keys))}")
        return cls(
            broker=KafkaBus(servers, client=client_config) if servers else None,
            topics=rename_topics(_extract_by_prefix("topic.", settings)),
            lake=settings.get("lake"),
            trigger=settings.get("trigger"),
            batch_limit=(
                int(settings["batchLimit"]) if "batchLimit" in settings else None
            ),
            max_lateness=settings.get("maxLateness"),
            mass_copies=settings.get("massCopies", "").lower() == "true",
            salts=int(settings.get("salts", DEFAULT_SALTS)),
        )

    def bus(self, data_dir: str) -> MessageBus:
        """Return the configured broker, falling back to the message archive in ``data_dir``."""
        return self.broker or ArchiveBus.of(data_dir)

    def subscribe(
        self, spark: SparkSession, data_dir: str, batch_limit: int | None
    ) -> DataFrame:
        """Subscribe to all five topics as a single stream."""
        return self.bus(data_dir).subscribe(
            spark, [topic.name for topic in self.topics], batch_limit
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Batch-read the messages currently in all five topics."""
        return self.bus(data_dir).read(spark, [topic.name for topic in self.topics])

    def run(self, spark: SparkSession) -> StreamRun:
        """Create a ``StreamRun`` rooted in the configured data lake, or in a new folder if none is set."""
        root = self.lake or StreamRun.fresh(spark).root
        return StreamRun(
            root,
            self.trigger,
            self.batch_limit,
            self.max_lateness,
            self.mass_copies,
            self.salts,
        )

    def topic(self, kind: str) -> Topic:
        return next(topic for topic in self.topics if topic.kind == kind)


# Uses the default topic names and no broker.
OFFLINE_DEPLOYMENT = DeploymentConfig()


def _extract_by_prefix(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }
