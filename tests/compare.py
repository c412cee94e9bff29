"""Helpers for comparing results against DuckDB or plain Python references, ignoring row order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from milepost.sources.tables import SCHEMAS, table_path


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps converted to naive UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return [
            _normalize_value(row)
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in expected_row
        ), f"{row} is not {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        return {
            name: _normalize_value(field_value) for name, field_value in value.items()
        }
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_key = [
        "float" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
