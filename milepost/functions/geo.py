"""Geospatial helpers: position parsing and formatting, distances and grid cells."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import (
    ColumnLike,
    as_column,
    with_columns_evaluated_once,
    present,
)
from milepost.functions.numbers import round_half_even

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# Scale factors for the planar projection of the service area, in km per degree.
PLANE_KM_PER_LONGITUDE = 68.5
PLANE_KM_PER_LATITUDE = 111.2

# The two wire formats for position strings.
LOCATION_FORMAT = "(%.6f, %.6f)"
COORDINATES_FORMAT = "%.6f,%.6f"

_NUMBER = r" *-?[0-9]+(?:\.[0-9]+)? *"
_POSITION_PATTERN = rf"\A(?:\({_NUMBER},{_NUMBER}\)|{_NUMBER},{_NUMBER})\z"


class Point(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    latitude: ColumnLike = "latitude"
    longitude: ColumnLike = "longitude"

    @classmethod
    def of(cls, column: ColumnLike) -> Point:
        """Create a point from a struct column with ``latitude`` and ``longitude`` fields."""
        struct = as_column(column)
        return cls(struct["latitude"], struct["longitude"])


DEFAULT_POINT = Point()


def format_position(template: str, point: Point = DEFAULT_POINT) -> Column:
    """Format a position using a wire format template; null if either coordinate is null."""
    return F.when(
        present(*point),
        F.format_string(template, *(round_half_even(coord, 6) for coord in point)),
    )


def is_well_formed_position(text: ColumnLike) -> Column:
    """Return true for two comma-separated decimals, optionally enclosed in one pair of parentheses."""
    return as_column(text).rlike(_POSITION_PATTERN)


def parse_position(text: ColumnLike) -> Point:
    """Parse latitude and longitude from a well-formed position string."""
    lat_text = F.substring_index(F.substring_index(text, ",", 1), "(", -1)
    lon_text = F.substring_index(F.substring_index(text, ",", -1), ")", 1)
    return Point(lat_text.try_cast("double"), lon_text.try_cast("double"))


def has_valid_coordinates(point: Point = DEFAULT_POINT) -> Column:
    return (F.abs(point.latitude) <= 90) & (F.abs(point.longitude) <= 180)


def with_position(df: DataFrame, position_col: str) -> DataFrame:
    """Add ``latitude`` and ``longitude`` parsed from a position string; both are null if it is invalid."""
    coords = parse_position(position_col)
    parsed = F.when(
        is_well_formed_position(position_col),
        F.struct(
            coords.latitude.alias("latitude"), coords.longitude.alias("longitude")
        ),
    )
    point = Point.of("_position")
    valid_coords = {
        name: F.when(has_valid_coordinates(point), coord)
        for name, coord in zip(DEFAULT_POINT, point)
    }
    return (
        with_columns_evaluated_once(df, {"_position": parsed})
        .withColumns(valid_coords)
        .drop("_position")
    )


def filter_valid_positions(df: DataFrame, position_col: str) -> DataFrame:
    """Keep rows with a valid position string and add the parsed ``latitude`` and ``longitude``."""
    return with_position(df, position_col).where(present("latitude"))


def distance_km(a: Point, b: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(b.latitude) - as_column(a.latitude)) / 2)
    sin_half_dlon = F.sin(
        F.radians(as_column(b.longitude) - as_column(a.longitude)) / 2
    )
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the haversine above 1, where asin is undefined.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(point: Point = DEFAULT_POINT) -> Column:
    """Convert a position to a struct of ``x``, ``y`` and ``z`` coordinates on the unit sphere."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    x = F.cos(latitude) * F.cos(longitude)
    y = F.cos(latitude) * F.sin(longitude)
    return F.struct(x.alias("x"), y.alias("y"), F.sin(latitude).alias("z"))


def is_within_distance(a: Column, b: Column, max_km: float) -> Column:
    """Check whether two unit vectors are within ``max_km``, using chord length to avoid per-row trigonometry."""
    dx_sq, dy_sq, dz_sq = ((a[axis] - b[axis]) ** 2 for axis in "xyz")
    return (
        dx_sq + dy_sq + dz_sq
        <= (2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2
    )


def project_to_plane() -> dict[str, Column]:
    """Return ``x`` and ``y`` in km, using the planar projection of the service area."""
    return {
        "x": F.col("longitude") * PLANE_KM_PER_LONGITUDE,
        "y": F.col("latitude") * PLANE_KM_PER_LATITUDE,
    }


def grid_cell_index(degrees: ColumnLike, cells_per_degree: float | Column) -> Column:
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def grid_cell_columns(
    cells_per_degree: float, point: Point = DEFAULT_POINT
) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices at the given grid resolution."""
    return [
        grid_cell_index(point.latitude, cells_per_degree).alias("cell_y"),
        grid_cell_index(point.longitude, cells_per_degree).alias("cell_x"),
    ]


def cell_centre(
    cells_per_degree: float, y: ColumnLike = "cell_y", x: ColumnLike = "cell_x"
) -> Point:
    return Point(
        (as_column(y) + 0.5) / cells_per_degree, (as_column(x) + 0.5) / cells_per_degree
    )


def cell_radius_km(cells_per_degree: float) -> float:
    """Return an upper bound on the distance from a cell's centre to any point in it, at any latitude."""
    return 0.7072 * KM_PER_DEGREE / cells_per_degree
