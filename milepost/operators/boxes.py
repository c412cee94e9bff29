"""Spatial join of points to bounding boxes of widely varying sizes, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import grid_cell_index
from milepost.operators.lookup import join_lookup

# Cells per degree, from fine to coarse. The coarsest grid spans the globe in a few cells.
_GRID_RESOLUTIONS = (32.0, 1.0, 1 / 32)
_MAX_CELLS_ACROSS = 32

_DEFAULT_BOUNDS = {
    "min_lat": -90.0,
    "max_lat": 90.0,
    "min_lon": -180.0,
    "max_lon": 180.0,
}


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every bounding box that contains it, with inclusive bounds.

    Boxes have ``min_lat``, ``max_lat``, ``min_lon`` and ``max_lon``; a null leaves that side unbounded.
    Each box is indexed by its cells on the finest grid where its extent is at most ``_MAX_CELLS_ACROSS``
    cells. Each point probes its own cell at every resolution.
    """
    south, north, west, east = map(F.col, _DEFAULT_BOUNDS)
    clamped_boxes = boxes.withColumns(
        {
            name: (F.greatest if limit < 0 else F.least)(name, F.lit(limit))
            for name, limit in _DEFAULT_BOUNDS.items()
        }
    ).where((south <= north) & (west <= east))
    extent = F.greatest(north - south, east - west)
    resolution = F.col("_grid")
    box_cells = (
        clamped_boxes.withColumn(
            "_grid",
            F.coalesce(
                *(F.when(extent * r <= _MAX_CELLS_ACROSS, r) for r in _GRID_RESOLUTIONS)
            ),
        )
        .withColumn(
            "_y",
            F.explode(
                F.sequence(
                    grid_cell_index(south, resolution),
                    grid_cell_index(north, resolution),
                )
            ),
        )
        .withColumn(
            "_x",
            F.explode(
                F.sequence(
                    grid_cell_index(west, resolution), grid_cell_index(east, resolution)
                )
            ),
        )
    )
    point_cells = points.withColumn(
        "_grid", F.explode(F.lit(list(_GRID_RESOLUTIONS)))
    ).withColumns(
        {
            "_y": grid_cell_index("latitude", resolution),
            "_x": grid_cell_index("longitude", resolution),
        }
    )
    return (
        join_lookup(point_cells, box_cells, ["_grid", "_y", "_x"])
        .where(
            F.col("latitude").between(south, north)
            & F.col("longitude").between(west, east)
        )
        .drop("_grid", "_y", "_x", *_DEFAULT_BOUNDS)
    )
