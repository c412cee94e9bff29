"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from __future__ import annotations

import random
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from milepost.plans.fleet.monitors import approx_active_devices_stream
from milepost.plans.fleet.sql import EXACT_ACTIVE_DEVICES, MOVING_SPEEDS_PER_CELL
from milepost.plans.fleet.vehicles import approx_speed_quantiles
from milepost.plans.ingest.monitors import heavy_hitter_devices_stream
from milepost.plans.ingest.sql import EXACT_DEVICE_MESSAGES
from milepost.plans.traffic.cameras import approx_camera_reach
from milepost.plans.traffic.sql import EXACT_CAMERA_REACH
from milepost.streaming.frequent import FrequentItemsSummary
from milepost.streaming.run import StreamRun
from tests.compare import collect_rows, run_sql
from tests.tables import delete_last_commit, make_message, record, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, awkward, tmp_path_factory) -> str:
    """Write the edge-case rows, then two more files with device cardinality too high for any sketch to be exact."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(3)
    write_tables(data_dir, awkward)
    for part in range(2):
        location_fields = {
            "location": "(51.5, -0.1)",
            "coordinates": "51.5,-0.1",
            "camera_id": "crowded",
        }
        rows = [
            record(
                f"{part}/{n}",
                n % 3 * 86400,
                f"d{rng.randrange(40_000)}",
                speed=rng.expovariate(0.03),
                **location_fields,
            )
            for n in range(20_000)
        ] + [record(f"{part}/nameless", 7200, "", **location_fields)]
        device_ids = (
            [row["device_id"] for row in rows[:5000]]
            + ["loud"] * 110
            + ["soft"] * 45
            + [f"burst {part}"] * 230
        )
        messages = [
            make_message(part * 10_000 + n, {"deviceId": device_id})
            for n, device_id in enumerate(device_ids)
        ]
        tables = dict.fromkeys(
            ("gps_records", "vehicle_records", "traffic_records"), rows
        )
        write_tables(data_dir, {**tables, "bus_messages": messages})
    return str(data_dir)


def assert_counts_are_close(estimates: list[dict], exact: list[dict]) -> None:
    def get_counts_by_group(rows: list[dict], count_col: str) -> dict:
        return {
            tuple(
                value for name, value in sorted(row.items()) if name != count_col
            ): row[count_col]
            for row in rows
        }

    assert len(estimates) == len(exact)
    assert get_counts_by_group(estimates, "approx_devices") == pytest.approx(
        get_counts_by_group(exact, "devices"), rel=0.05
    )


def run_batches_with_crash(job, spark, data_dir: str, root: Path):
    """Run the job on one file per table, simulate a crash before the commit, then restart with the remaining files."""
    run = StreamRun(str(root), batch_limit=1)
    input_dir = root / "inbox"
    shutil.copytree(
        data_dir,
        input_dir,
        ignore=lambda directory, names: (
            [] if directory == data_dir else sorted(names)[1:]
        ),
    )
    job(spark, str(input_dir), run)
    delete_last_commit(next((root / "checkpoints").iterdir()))
    shutil.copytree(data_dir, input_dir, dirs_exist_ok=True)
    return collect_rows(job(spark, str(input_dir), run))


def test_active_device_counts_are_within_tolerance(spark, crowded_dir, tmp_path):
    estimates = run_batches_with_crash(
        approx_active_devices_stream, spark, crowded_dir, tmp_path
    )
    assert_counts_are_close(estimates, run_sql(EXACT_ACTIVE_DEVICES, crowded_dir))


def test_camera_reach_is_within_tolerance_with_bounded_sketch_size(
    spark, crowded_dir, tmp_path
):
    estimates = collect_rows(
        approx_camera_reach(spark, crowded_dir, str(tmp_path / "sketches"))
    )
    assert_counts_are_close(estimates, run_sql(EXACT_CAMERA_REACH, crowded_dir))
    assert (
        max(
            len(row["devices"])
            for row in collect_rows(spark.read.parquet(str(tmp_path / "sketches")))
        )
        < 9000
    )


def test_speed_quantiles_are_within_rank_error(spark, crowded_dir):
    speeds_by_cell = {
        (row["cell_y"], row["cell_x"]): row["speeds"]
        for row in run_sql(MOVING_SPEEDS_PER_CELL, crowded_dir)
    }
    cells = collect_rows(approx_speed_quantiles(spark, crowded_dir))
    assert len(cells) == len(speeds_by_cell)
    for cell in cells:
        speeds = speeds_by_cell[cell["cell_y"], cell["cell_x"]]
        assert cell["readings"] == len(speeds)
        for percentile in (50, 85, 99):
            assert (
                bisect_left(speeds, cell[f"p{percentile}_speed"])
                <= (percentile + 0.5) / 100 * len(speeds) + 1
            )
            assert (
                bisect_right(speeds, cell[f"p{percentile}_speed"])
                >= (percentile - 0.5) / 100 * len(speeds) - 1
            )


def test_reports_all_heavy_hitters_and_no_low_volume_devices(
    spark, crowded_dir, tmp_path
):
    rows = run_batches_with_crash(
        heavy_hitter_devices_stream, spark, crowded_dir, tmp_path
    )
    heavy_hitters = {(row["topic"], row["device_id"]): row for row in rows}
    assert len(heavy_hitters) == len(rows) and ("gps_data", "burst 0") in heavy_hitters
    for exact in run_sql(EXACT_DEVICE_MESSAGES, crowded_dir):
        total = exact["topic_messages"]
        if row := heavy_hitters.pop((exact["topic"], exact["device_id"]), None):
            assert row["topic_messages"] == total and exact["messages"] >= 0.01 * total
            assert abs(row["approx_messages"] - exact["messages"]) <= 0.01 * total
        else:
            assert exact["messages"] <= 0.02 * total
    assert not heavy_hitters


def test_merged_summaries_preserve_size_and_error_bounds():
    rng, exact_counts, merged = (
        random.Random(5),
        Counter(),
        FrequentItemsSummary(counters=9),
    )
    for _ in range(50):
        counts = Counter(int(rng.paretovariate(0.5)) for _ in range(rng.randrange(400)))
        partial_summary = FrequentItemsSummary(counters=9)
        partial_summary.add(counts.total(), counts, counts.values())
        merged.add(*partial_summary.as_row())
        exact_counts += counts
    assert len(merged.counts) <= 9 and merged.total == exact_counts.total()
    assert all(
        0 <= count - merged.counts[item] <= merged.total / 10
        for item, count in exact_counts.items()
    )
