"""Spatial proximity joins with an optional time range, implemented as equi-joins on a grid.

The globe is divided into latitude bands, and each band into as many near-square cells as fit.
One side is assigned to its own cell and the other is replicated to every cell its search circle
overlaps, so each nearby pair matches exactly once, including at the poles and across the
antimeridian. Both sides may be streaming DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import period_index, add_seconds
from milepost.functions.columns import ColumnLike, as_column
from milepost.functions.geo import DEFAULT_POINT, KM_PER_DEGREE, Point, distance_km
from milepost.operators.lookup import salted_join
from milepost.session import TASK_ROWS_THRESHOLD

# Pad the search radius by this factor so rounding errors cannot exclude a cell.
_MARGIN = 1.000001

# Sample one in this many rows and centres to detect skewed cells.
_SAMPLE_ONE_IN = 32
# Checking this many pairs costs about as much as sorting one row.
_PAIRS_PER_ROW = 50


@dataclass(frozen=True)
class TimeBand:
    """Time range condition: ``row_ts`` must be ``from_s`` to ``to_s`` seconds after ``centre_ts``, inclusive."""

    row_ts: str
    centre_ts: str
    from_s: int
    to_s: int


def join_within_radius(
    df: DataFrame,
    centres: DataFrame,
    centre: Point,
    radius_km: float,
    time_band: TimeBand | None = None,
    only_if: Column | None = None,
    stream_salts: int = 1,
) -> DataFrame:
    """Join each row to every centre within ``radius_km``, adding ``distance_km``.

    ``df`` must have ``latitude`` and ``longitude`` and share no column names with ``centres``.
    Centres are replicated to about four cells and two periods, so they should be the smaller side.
    Distances are computed only for pairs that satisfy ``only_if``. Batch inputs take an extra scan to
    detect skew. Skew in streams can't be known in advance, so each cell uses ``stream_salts`` salts.
    """
    radius_deg = radius_km * _MARGIN / KM_PER_DEGREE
    df = _with_grid_cell(df, 2 * radius_deg)
    centres = _explode_overlapping_cells(centres, centre, radius_deg, 2 * radius_deg)
    keys = ["_band", "_cell"]
    is_streaming = df.isStreaming or centres.isStreaming
    condition = F.lit(True) if only_if is None else only_if
    if time_band:
        period_s = max(time_band.to_s - time_band.from_s, 1)
        start = add_seconds(time_band.centre_ts, time_band.from_s)
        end = add_seconds(time_band.centre_ts, time_band.to_s)
        periods = F.sequence(period_index(start, period_s), period_index(end, period_s))
        df = df.withColumn("_period", period_index(time_band.row_ts, period_s))
        centres = centres.withColumn("_period", F.explode(periods))
        keys.append("_period")
        condition &= F.col(time_band.row_ts).between(
            *(_stream_time_bounds(time_band) if is_streaming else (start, end))
        )
    pairs = (
        _join_streaming(df, centres, keys, stream_salts)
        if is_streaming
        else _join_batch(df, centres, keys)
    )
    with_distance = pairs.drop(*keys).withColumn(
        "distance_km", distance_km(centre, DEFAULT_POINT)
    )
    return with_distance.where(condition & (F.col("distance_km") <= radius_km))


def _join_batch(df: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    """Join batch inputs, salting skewed cells across multiple tasks.

    A cell's cost is its row count times its centre count, so it can overload a task long before
    it has enough bytes for adaptive query execution to split it.
    """

    def sample_keys(input_df: DataFrame, weight_col: str) -> DataFrame:
        return input_df.select(*keys, F.lit(_SAMPLE_ONE_IN).alias(weight_col)).sample(
            fraction=1 / _SAMPLE_ONE_IN, seed=0
        )

    samples = sample_keys(df, "rows").unionByName(
        sample_keys(centres, "centres"), allowMissingColumns=True
    )
    cost = F.sum("rows") * (1 + F.zeroifnull(F.sum("centres")) / _PAIRS_PER_ROW)
    tasks_per_key = samples.groupBy(keys).agg(
        (cost / max(TASK_ROWS_THRESHOLD.of(df.sparkSession), 1)).alias("tasks")
    )
    return salted_join(df, centres, tasks_per_key)


def _join_streaming(
    df: DataFrame, centres: DataFrame, keys: list[str], num_salts: int
) -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    replicated = centres.withColumn("_salt", F.explode(F.lit(list(range(num_salts)))))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def _stream_time_bounds(time_band: TimeBand) -> list[Column]:
    """Build time bounds using intervals, which are slower to add but let Spark evict watermarked state."""
    return [
        F.expr(f"{time_band.centre_ts} + INTERVAL {seconds} SECONDS")
        for seconds in (time_band.from_s, time_band.to_s)
    ]


def _cells_in_band(cell_size_deg: float) -> Column:
    circumference = F.cos(F.radians((F.col("_band") + 0.5) * cell_size_deg)) * 360
    return F.greatest(F.floor(circumference / cell_size_deg), F.lit(1))


def _longitude_cell_index(longitude: ColumnLike, num_cells: Column) -> Column:
    return F.floor((as_column(longitude) + 180) / 360 * num_cells)


def _with_grid_cell(df: DataFrame, cell_size_deg: float) -> DataFrame:
    num_cells = _cells_in_band(cell_size_deg)
    banded = df.withColumn("_band", F.floor(F.col("latitude") / cell_size_deg))
    return banded.withColumn(
        "_cell", F.pmod(_longitude_cell_index("longitude", num_cells), num_cells)
    )


def _explode_overlapping_cells(
    centres: DataFrame, centre: Point, radius_deg: float, cell_size_deg: float
) -> DataFrame:
    latitude = as_column(centre.latitude)
    longitude = as_column(centre.longitude)
    bands = F.sequence(
        F.floor((latitude - radius_deg) / cell_size_deg),
        F.floor((latitude + radius_deg) / cell_size_deg),
    )
    half_width = F.when(
        F.abs(latitude) + radius_deg < 90,
        F.degrees(
            F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(latitude)))
        ),
    ).otherwise(180.0)
    banded = centres.select(
        "*", half_width.alias("_half_width"), F.explode(bands).alias("_band")
    )
    num_cells = F.col("_cells")
    west_cell = F.col("_west")
    east_cell = F.least(
        _longitude_cell_index(longitude + F.col("_half_width"), num_cells),
        west_cell + num_cells - 1,
    )
    return (
        banded.withColumn("_cells", _cells_in_band(cell_size_deg))
        .withColumn(
            "_west", _longitude_cell_index(longitude - F.col("_half_width"), num_cells)
        )
        .withColumn("_cell", F.explode(F.sequence(west_cell, east_cell)))
        .select(*centres.columns, "_band", F.pmod("_cell", num_cells).alias("_cell"))
    )
