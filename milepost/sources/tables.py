"""Input table schemas and readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.files import StoragePath
from milepost.sources.versioned import SCHEMA_FILE, KeyedTable
from milepost.topics import IDENTITY_FIELDS, TOPICS, Topic


def _build_record_schema(topic: Topic) -> str:
    columns = [
        f"{field.column} {field.type}"
        for field in topic.fields
        if field not in IDENTITY_FIELDS
    ]
    return ", ".join(
        [
            "record_id string, device_id string, event_ts timestamp, sent_ts timestamp",
            *columns,
        ]
    )


SCHEMAS = {
    **{topic.table: _build_record_schema(topic) for topic in TOPICS},
    "bus_messages": """
        topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary,
        broker_ts timestamp, ts_type int""",
    "device_ticks": """
        tick_id bigint, device_id string, event_ts timestamp, latitude double, longitude double,
        speed double, gps_speed double, direction string, vehicle_type string, make string,
        model string, model_year int, fuel_type string, fuel_level double, engine_status string,
        odometer int, camera_id string,
        traffic_fallback struct<traffic_level string, current_speed double, free_flow_speed double,
            confidence double, road_closure boolean>,
        weather_fallback struct<temperature double, weather_condition string, precipitation double,
            wind_speed double, humidity int, air_quality_index double, pressure int, visibility int>,
        incident struct<incident_id string, incident_type string, incident_status string,
            severity string, response_time int>""",
    "provider_responses": """
        tick_id bigint, provider string, requested_ts timestamp, http_status int, elapsed_ms int,
        body string""",
    "service_points": """
        node_id bigint, latitude double, longitude double, amenity string, emergency string,
        place_name string""",
    "geofences": """
        fence_id bigint, fence_name string, fence_kind string, min_lat double, max_lat double,
        min_lon double, max_lon double""",
}

# Sort keys for the records of a single device, camera or incident.
EVENT_ORDER = ("event_ts", "record_id")
# Join keys shared by the five records of one tick.
TICK_KEYS = ("device_id", "event_ts")

# Maximum files per micro-batch, unless the run overrides it.
FILES_PER_BATCH = 1000


def folder_name(table_name: str) -> str:
    return f"{table_name}.parquet"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{folder_name(table_name)}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_records(spark: SparkSession, data_dir: str) -> dict[Topic, DataFrame]:
    """Read the five record tables, keyed by topic."""
    return {topic: read_table(spark, data_dir, topic.table) for topic in TOPICS}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder with the named table's schema."""
    if _is_ingest_table(spark, path):
        return KeyedTable(spark, path, ["record_id"]).read()
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all existing and newly arriving files in a folder."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files or FILES_PER_BATCH
    )
    # By default, the file source ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", _is_ingest_table(spark, path)
    )
    # The file source accepts only folders and globs, so convert a single file's path to a glob.
    return reader.parquet(
        re.sub(r"(.)$", r"[\1]", path) if StoragePath(spark, path).is_file() else path
    )


def _is_ingest_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a record table maintained by ingestion, where corrections are upserted."""
    return (
        not StoragePath(spark, path).is_file()
        and StoragePath(spark, f"{path}/{SCHEMA_FILE}").exists()
    )
