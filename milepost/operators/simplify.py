"""Douglas-Peucker simplification for polylines of any length.

Once a point is retained, the spans on either side of it are independent. Spans too long for one task
are split in parallel with Spark aggregates until every segment fits. These segments and all short
lines are then hashed into evenly sized buckets and simplified with vectorised NumPy operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.session import get_shuffle_partitions
from milepost.sources.scratch import materialize

MAX_TASK_POINTS = 1_000_000


def simplify_lines(
    points: DataFrame,
    line_keys: Sequence[str],
    tolerance: float,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Return the points needed to keep each line within ``tolerance`` of its original shape.

    Points have ``x``, ``y`` and a 1-based ``point_no`` along the line identified by ``line_keys``. Distances
    are measured to the segment between two retained points, and ties are broken by the earliest point.
    """
    line_keys, columns = list(line_keys), points.columns
    points = materialize(points)
    num_buckets = 8 * max(
        get_shuffle_partitions(points.sparkSession), points.count() // max_task_points
    )
    segments = _split_into_segments(points, line_keys, tolerance, max_task_points)
    # Timestamps arrive tagged with the session time zone, but must be returned tagged as UTC.
    output_schema = to_arrow_schema(points.schema)

    def simplify_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in (*line_keys, "_piece", "point_no")]
        )
        x, y, point_no, segment_start = (
            bucket[name].to_numpy() for name in ("x", "y", "point_no", "_piece")
        )
        is_segment_start = point_no == segment_start
        keep_mask = _douglas_peucker(x, y, np.flatnonzero(is_segment_start), tolerance)
        # A point shared by two segments is emitted only by the segment that ends at it.
        return (
            bucket.select(columns)
            .filter(keep_mask & (~is_segment_start | (point_no == 1)))
            .cast(output_schema)
        )

    bucketed = segments.withColumn(
        "_bundle", F.pmod(F.xxhash64(*line_keys, "_piece"), F.lit(num_buckets))
    )
    return bucketed.groupBy("_bundle").applyInArrow(simplify_bucket, points.schema)


def _split_into_segments(
    points: DataFrame, line_keys: list[str], tolerance: float, max_points: int
) -> DataFrame:
    """Split lines into independent segments of at most ``max_points``, adding each one's first ``point_no`` as ``_piece``.

    A point that ends one segment and starts the next appears in both. A long span that is already
    within tolerance is reduced to its two endpoints.
    """
    point_no = F.col("point_no")
    vertex = F.struct("point_no", "x", "y")
    if points.where(point_no > max_points).isEmpty():
        return points.withColumn("_piece", F.lit(1))

    first = F.col("_a.point_no")
    last = F.col("_b.point_no")
    needs_split = (last - first >= max_points) & ~F.col("_straight")
    chunked = points.withColumn("_chunk", F.floor(point_no / max_points))

    def join_points_to_spans(spans: DataFrame, how: str) -> DataFrame:
        chunks = F.explode(
            F.sequence(F.floor(first / max_points), F.floor(last / max_points))
        )
        joined = chunked.join(
            spans.withColumn("_chunk", chunks), [*line_keys, "_chunk"], how
        )
        return joined.where(first.isNull() | point_no.between(first, last))

    line_endpoints = points.groupBy(line_keys).agg(
        F.min(vertex).alias("_a"), F.max(vertex).alias("_b")
    )
    spans = materialize(
        line_endpoints.withColumn("_straight", F.lit(False)).where(needs_split)
    )
    while not spans.where(needs_split).isEmpty():
        interior_points = join_points_to_spans(spans.where(needs_split), "inner").where(
            (point_no > first) & (point_no < last)
        )
        spans = materialize(
            spans.where(~needs_split).unionByName(
                _split_at_farthest(interior_points, line_keys, tolerance)
            )
        )

    is_needed = first.isNull() | ~F.col("_straight") | point_no.isin(first, last)
    return (
        join_points_to_spans(spans, "left")
        .where(is_needed)
        .select(*points.columns, F.coalesce(first, F.lit(1)).alias("_piece"))
    )


def _split_at_farthest(
    interior_points: DataFrame, line_keys: list[str], tolerance: float
) -> DataFrame:
    """Split each span at its farthest interior point, or mark it as straight if that point is within tolerance."""
    a = F.col("_a")
    b = F.col("_b")
    farthest = F.col("_best.corner")
    sort_key = F.struct(
        (-_distance_to_segment(a, b)).alias("nearness"),
        F.struct("point_no", "x", "y").alias("corner"),
    )

    def make_span(start: Column, end: Column, is_straight: bool) -> Column:
        return F.struct(
            start.alias("_a"), end.alias("_b"), F.lit(is_straight).alias("_straight")
        )

    subspans = F.array(make_span(a, farthest, False), make_span(farthest, b, False))
    new_spans = F.when(-F.col("_best.nearness") > tolerance, subspans).otherwise(
        F.array(make_span(a, b, True))
    )
    return (
        interior_points.groupBy(*line_keys, a, b)
        .agg(F.min(sort_key).alias("_best"))
        .select(*line_keys, F.inline(new_spans))
    )


def _distance_to_segment(a: Column, b: Column) -> Column:
    """Return each point's distance to the segment from ``a`` to ``b``, using the same arithmetic as ``_douglas_peucker``."""
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    px = F.col("x") - a["x"]
    py = F.col("y") - a["y"]
    projection = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    offset_x = px - projection * dx
    offset_y = py - projection * dy
    return F.sqrt(offset_x * offset_x + offset_y * offset_y)


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep, simplifying all concatenated segments one recursion level at a time."""
    first = starts
    last = np.append(starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(sizes.sum()) + np.repeat(first + 1 - offsets, sizes)

        dx = np.repeat(x[last] - x[first], sizes)
        dy = np.repeat(y[last] - y[first], sizes)
        px = x[interior] - np.repeat(x[first], sizes)
        py = y[interior] - np.repeat(y[first], sizes)
        squared_length = dx * dx + dy * dy
        projection = np.divide(
            px * dx + py * dy,
            squared_length,
            out=np.zeros_like(px),
            where=squared_length > 0,
        ).clip(0, 1)
        distance = np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)

        max_distance = np.maximum.reduceat(distance, offsets)
        max_indices = np.flatnonzero(distance == np.repeat(max_distance, sizes))
        needs_split = max_distance > tolerance
        farthest = interior[
            max_indices[np.searchsorted(max_indices, offsets[needs_split])]
        ]
        keep_mask[farthest] = True
        first = np.concatenate([first[needs_split], farthest])
        last = np.concatenate([farthest, last[needs_split]])
    return keep_mask
