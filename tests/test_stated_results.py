"""Test that every job with an exact result matches its reference SQL query."""

from __future__ import annotations

import re

import pytest

from milepost.streaming.run import StreamRun
from tests.compare import assert_same_rows, run_sql
from tests.stated_jobs import STREAMING_JOBS
from tests.tables import delete_last_commit, write_table


def parametrize_jobs(jobs: dict) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(
        ("job", "sql"), jobs.items(), ids=[job.__name__ for job in jobs]
    )


def expected_rows(sql: str, data_dir: str) -> list[dict]:
    rows = run_sql(sql, data_dir)
    assert rows, "the data gives this job nothing to find"
    return rows


@parametrize_jobs(STREAMING_JOBS)
def test_stream_matches_sql_on_out_of_order_edge_cases_after_crash(
    spark, as_if_huge, awkward, awkward_dir, tmp_path, job, sql
):
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "lake"), batch_limit=1)

    def write_input_splits(*splits: int) -> None:
        for name, rows in awkward.items():
            for split in splits:
                is_static_table = name in ("service_points", "geofences")
                write_table(
                    input_dir,
                    name,
                    (rows if split == 0 else []) if is_static_table else rows[split::3],
                )

    write_input_splits(0)
    job(spark, str(input_dir), run)
    for checkpoint in (tmp_path / "lake" / "checkpoints").iterdir():
        delete_last_commit(checkpoint)
    write_input_splits(1, 2)
    assert_same_rows(job(spark, str(input_dir), run), expected_rows(sql, awkward_dir))
