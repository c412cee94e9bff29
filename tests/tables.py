"""Helpers for building and writing small test input tables."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.sources.tables import SCHEMAS, table_path

NOON = datetime(2024, 3, 1, 12)


def after_noon(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema. Timestamps are interpreted as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append the rows to a table as a single new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


def record(record_id: str, seconds: float, device_id: str = "van", **columns) -> dict:
    """Build a record whose event and sent timestamps are ``seconds`` after ``NOON``."""
    return {
        "record_id": record_id,
        "device_id": device_id,
        "event_ts": after_noon(seconds),
        "sent_ts": after_noon(seconds),
        **columns,
    }


def make_message(
    offset: int, value: dict | str | None, topic: str = "gps_data", **columns
) -> dict:
    """Build a bus message whose broker timestamp is ``offset`` seconds after ``NOON``."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    metadata = {
        "topic": topic,
        "partition_no": 0,
        "msg_offset": offset,
        "broker_ts": after_noon(offset),
        "ts_type": 1,
    }
    return {
        **metadata,
        "msg_value": None if payload is None else payload.encode(),
        **columns,
    }


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just before that batch was committed."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
