"""Default Spark session configuration. Values set by the deployment always take precedence."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class SizeThreshold(NamedTuple):
    """The maximum measured size at which a job may use a cheaper execution strategy. Does not affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A task processes this many rows in about a second, so keys with fewer are not worth splitting across tasks.
TASK_ROWS_THRESHOLD = SizeThreshold("spark.milepost.taskRows", 100_000)
# The largest lookup table to broadcast, in bytes of Parquet.
BROADCAST_BYTES_THRESHOLD = SizeThreshold("spark.milepost.broadcastBytes", 16 * 2**20)

JOB_DEFAULTS = {
    # Unlike Spark's default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# RocksDB keeps state on disk rather than on the heap. Changelog checkpointing uploads only each
# batch's changes, and disabling row count tracking avoids a read before every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell commands per rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Addressing, timeout (ms) and retries for s3a:// paths. The deployment supplies the endpoint and credentials.
OBJECT_STORE_DEFAULTS = {
    "fs.s3a.path.style.access": "true",
    "fs.s3a.connection.timeout": "10000",
    "fs.s3a.attempts.maximum": "5",
    "fs.s3a.retry.limit": "10",
}

_conf_override_lock = threading.RLock()


def build_session(
    app_name: str = "milepost", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running jobs; master, memory and connectors come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    # Recording the Python call site of every column makes building a plan several times slower.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_defaults(
        spark,
        {"spark.sql.session.timeZone": "UTC", **JOB_DEFAULTS, **OBJECT_STORE_DEFAULTS},
    )
    return spark


def get_unset_conf_keys(spark: SparkSession, keys: Iterable[str]) -> list[str]:
    """Return the config keys not set on the session, either directly or with the ``spark.hadoop.`` prefix."""
    return [
        key
        for key in keys
        if spark.conf.get(key, None) is None
        and spark.conf.get(f"spark.hadoop.{key}", None) is None
    ]


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return the keys that were applied."""
    unset_keys = get_unset_conf_keys(spark, defaults)
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def borrowed_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults, restoring the session configuration on exit."""
    with _conf_override_lock:
        applied_keys = apply_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def is_local_master(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS))
