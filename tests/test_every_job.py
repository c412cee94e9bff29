"""Tests for invariants shared by all jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from milepost.catalog import discover_jobs
from tests.compare import get_query_plan, collect_rows

JOBS = discover_jobs()
JOB_DOC_LINES = (
    (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().splitlines()
)

# These jobs emit one row per topic, table or column, even when the input is empty.
FIXED_ROW_COUNTS = {
    "ingest_all_topics": 5,
    "ingest_live_broker": 5,
    "record_quality_profile": 21,
}


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_documented_columns_and_preserves_session_state(
    spark, empty_dir, name
):
    original_conf = spark.conf.getAll
    result_df = JOBS[name].function(spark, empty_dir)
    (doc_entry,) = (line for line in JOB_DOC_LINES if line.startswith(f"| `{name}` |"))
    assert doc_entry.endswith(f"| {', '.join(result_df.columns)} |")
    assert len(collect_rows(result_df)) == FIXED_ROW_COUNTS.get(name, 0)
    assert spark.conf.getAll == original_conf and not spark.streams.active


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        ("zone_speed_check", 5, None),
        ("top_congested_cameras", 5, "GreaterThan(free_flow_speed,0.0)"),
        ("speeding_episodes", 5, "LessThanOrEqual(speed,300.0)"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, name, columns, pushed_filter
):
    plan = get_query_plan(JOBS[name].function(spark, sample_dir), "formatted")
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert read_schema.count(",") + 1 == columns
    assert pushed_filter is None or pushed_filter in plan
