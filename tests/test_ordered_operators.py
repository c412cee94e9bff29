"""Tests comparing ordered per-key operators with brute-force results, where one hot key holds half of the rows."""

from __future__ import annotations

import random
import statistics
from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.operators.folds import count_of, max_of, min_of, sum_of
from milepost.operators.moments import count_mean_stddev, moment_folds
from milepost.operators.quantiles import quantile, with_quantile_ranks
from milepost.operators.runs import collapse_runs
from milepost.operators.sequences import Sequences
from milepost.operators.trailing import assign_periods, compute_trailing_totals
from tests.compare import assert_same_rows, get_query_plan
from tests.tables import make_df

SCHEMA = "key string, time bigint, id bigint, value double"


def generate_skewed_rows(num_rows: int = 1500) -> list[tuple]:
    """Generate rows where half share one hot key, and half of those also share a timestamp."""
    rng = random.Random(1)
    return [
        (
            "busy" if row_id % 2 else f"quiet-{rng.randrange(200)}",
            0 if row_id % 4 == 1 else rng.randrange(-500, 500),
            row_id,
            rng.choice([None, 0.0, 1.0, 1.0, 1.0, 2.5]),
        )
        for row_id in range(num_rows)
    ]


ROWS = generate_skewed_rows()
ROWS_BY_KEY = [list(rows) for _, rows in groupby(sorted(ROWS), lambda row: row[0])]


@pytest.fixture(params=["whole", "sliced", "sliced with mass copies"])
def sequences(request, spark) -> Sequences:
    """Return the test rows with duplicates added and then removed, once per deduplication strategy."""
    if request.param != "whole":
        request.getfixturevalue("as_if_huge")
    raw_sequences = Sequences.of(
        make_df(spark, SCHEMA, ROWS + ROWS[::7]), ["key"], ["time", "id"]
    )
    assert raw_sequences.is_sliced == (request.param != "whole")
    return replace(raw_sequences, has_mass_copies="copies" in request.param).distinct()


def test_lag_lead_and_aggregates_span_all_rows_of_key(sequences):
    result = sequences.with_neighbours("value").with_totals(
        so_far={"place": count_of()},
        from_here={"least": min_of("value")},
        overall={"total": sum_of("id")},
    )
    expected = [
        {
            "id": row[2],
            "before": rows[i - 1][2] if i else None,
            "next_value": rows[i + 1][3] if i + 1 < len(rows) else None,
            "place": i + 1,
            "least": min(
                (later[3] for later in rows[i:] if later[3] is not None), default=None
            ),
            "total": sum(other[2] for other in rows),
        }
        for rows in ROWS_BY_KEY
        for i, row in enumerate(rows)
    ]
    columns = (
        "id",
        "previous.id AS before",
        "following.value AS next_value",
        "place",
        "least",
        "total",
    )
    assert_same_rows(result.rows.selectExpr(*columns), expected)


@pytest.mark.parametrize("longest_gap", [0, 3, 10_000])
def test_runs_span_slice_boundaries(sequences, longest_gap):
    runs_df = collapse_runs(
        sequences,
        lambda prev, curr: curr["time"] - prev["time"] <= longest_gap,
        totals={"top": max_of("id")},
        leg=lambda prev, curr: curr["time"] - prev["time"],
        leg_totals={"span": sum_of("leg")},
    )
    expected = []
    for rows in ROWS_BY_KEY:
        starts = [
            i
            for i in range(len(rows))
            if not i or rows[i][1] - rows[i - 1][1] > longest_gap
        ]
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            run = rows[start:end]
            expected.append(
                {
                    "ends": [
                        run[0][2],
                        run[-1][2],
                        rows[end][2] if end < len(rows) else None,
                    ],
                    "rows": len(run),
                    "top": max(row[2] for row in run),
                    "span": run[-1][1] - run[0][1] if len(run) > 1 else None,
                }
            )
    assert_same_rows(
        runs_df.selectExpr(
            "array(first.id, last.id, following.id) AS ends", "rows", "top", "span"
        ),
        expected,
    )


def test_slices_are_smaller_than_half_a_partition(spark, as_if_huge):
    sequences = Sequences.of(
        make_df(spark, SCHEMA, generate_skewed_rows(40_000)), ["key"], ["time", "id"]
    )
    (max_slice_size,) = (
        sequences.sliced.groupBy(sequences.part).count().agg(F.max("count")).first()
    )
    assert max_slice_size < 40_000 / 16
    assert not sequences.has_mass_copies


def test_heavily_duplicated_row_enables_pre_shuffle_deduplication(spark, as_if_huge):
    df = make_df(spark, SCHEMA, ROWS + [("echo", 0, -1, 1.0)] * 750)
    assert Sequences.of(df, ["key"], ["time", "id"]).has_mass_copies


def test_single_shuffle_without_hot_keys(spark):
    sequences = Sequences.of(
        make_df(spark, SCHEMA, ROWS), ["key"], ["time", "id"]
    ).distinct()
    assert (
        get_query_plan(
            collapse_runs(sequences, lambda prev, curr: prev["time"] == curr["time"])
        ).count("Exchange")
        == 1
    )


def test_quantiles_are_exact(spark, as_if_huge):
    probabilities = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    df = make_df(spark, SCHEMA, ROWS + ROWS[::3]).withColumn(
        "x", F.col("time") * F.col("value")
    )
    grouped = with_quantile_ranks(df, ["key"], "x", "id", distinct=True).groupBy("key")
    expected = []
    for group in ROWS_BY_KEY:
        values = [time * value for _, time, _, value in group if value is not None]
        quantiles = {
            name: float(np.quantile(values, p)) if values else None
            for name, p in probabilities.items()
        }
        expected.append({"key": group[0][0], **quantiles})
    assert_same_rows(
        grouped.agg(
            *(quantile("x", p).alias(name) for name, p in probabilities.items())
        ),
        expected,
    )


@pytest.mark.parametrize("include_end", [False, True])
def test_trailing_totals_respect_window_bounds(spark, as_if_huge, include_end):
    ts = F.timestamp_seconds("time")
    bucketed_df = assign_periods(make_df(spark, SCHEMA, ROWS), 40, ts, ts, include_end)
    totals_df = compute_trailing_totals(
        bucketed_df, ["key"], "id", {"sum": sum_of("id"), "top": max_of("id")}
    )
    expected = []
    for rows in ROWS_BY_KEY:
        for _, time, row_id, _ in rows:
            ids = [
                other[2] for other in rows if time - 40 <= other[1] < time + include_end
            ]
            expected.append(
                {
                    "id": row_id,
                    "sum": sum(ids) if ids else None,
                    "top": max(ids, default=None),
                }
            )
    assert_same_rows(totals_df.select("id", "sum", "top"), expected)


@pytest.mark.parametrize(
    "values", [[299.99] * 50, [299.99] * 50 + [299.98], [0.0, 300.0, 17.3]]
)
def test_stddev_is_numerically_stable_for_nearly_equal_values(spark, values):
    folds = moment_folds(F.col("x"))
    moments_df = make_df(spark, "x double", [(x,) for x in values]).agg(
        *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items())
    )
    expected = (len(values), statistics.fmean(values), statistics.stdev(values))
    assert tuple(moments_df.select(*count_mean_stddev()).first()) == pytest.approx(
        expected, rel=1e-9, abs=0
    )
