"""Road domain rules: valid sensor ranges, zones, congestion, trips and the destination geofence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, seconds_between
from milepost.functions.columns import ColumnLike, as_column, present
from milepost.functions.geo import DEFAULT_POINT, Point, distance_km


@dataclass(frozen=True)
class Range:
    """A numeric range with inclusive bounds."""

    low: float
    high: float

    def holds(self, value: ColumnLike) -> Column:
        return as_column(value).between(self.low, self.high)

    def only(self, value: ColumnLike) -> Column:
        """Replace out-of-range values with null so that aggregates ignore fault codes."""
        return F.when(self.holds(value), as_column(value))

    def clamp(self, value: ColumnLike) -> Column:
        """Clamp a non-null value to the range."""
        return F.least(
            F.greatest(value, F.lit(float(self.low))), F.lit(float(self.high))
        )


# Valid ranges for sensor readings. Out-of-range values are fault codes.
SPEED = Range(0, 300)
PERCENT = Range(0, 100)
TEMPERATURE = Range(-60, 60)
AIR_QUALITY = Range(0, 500)
PRECIPITATION = Range(0, 500)
WIND_SPEED = Range(0, 120)

# Roads south of this latitude are urban, all others rural. Expected speeds per zone are in km/h.
URBAN_LATITUDE_THRESHOLD = 51.8
URBAN_SPEED = Range(5, 30)
RURAL_SPEED = Range(40, 70)

# Fractions of free-flow speed below which traffic is classified as heavy or moderate.
HEAVY_SPEED_RATIO = 0.5
MODERATE_SPEED_RATIO = 0.8
TRAFFIC_LEVELS = ("HEAVY", "MODERATE", "LIGHT")

TRIP_PAUSE_S = 600
POSITION_NOISE_KM = 0.5


@dataclass(frozen=True)
class Destination:
    """Destination geofence: the area north and west of a corner point, including its boundary."""

    min_latitude: float = 52.3862
    max_longitude: float = -1.8904

    def holds(self, point: Point = DEFAULT_POINT) -> Column:
        """Check whether the point is inside the geofence; false rather than null if a coordinate is missing."""
        is_north = as_column(point.latitude) >= self.min_latitude
        is_west = as_column(point.longitude) <= self.max_longitude
        return F.coalesce(is_north & is_west, F.lit(False))

    def km_from(self, point: Point = DEFAULT_POINT) -> Column:
        """Return the distance from the point to the geofence's nearest corner or edge, or 0 if inside."""
        latitude = F.greatest(point.latitude, F.lit(self.min_latitude))
        return distance_km(
            point, Point(latitude, F.least(point.longitude, F.lit(self.max_longitude)))
        )


DESTINATION = Destination()


def _select_by_zone(
    latitude: ColumnLike, urban_value: str | float, rural_value: str | float
) -> Column:
    is_urban = as_column(latitude) < URBAN_LATITUDE_THRESHOLD
    return F.when(is_urban, urban_value).when(~is_urban, rural_value)


def zone(latitude: ColumnLike = "latitude") -> Column:
    return _select_by_zone(latitude, "urban", "rural")


def zone_min_speed(latitude: ColumnLike = "latitude") -> Column:
    return _select_by_zone(latitude, URBAN_SPEED.low, RURAL_SPEED.low)


def zone_max_speed(latitude: ColumnLike = "latitude") -> Column:
    return _select_by_zone(latitude, URBAN_SPEED.high, RURAL_SPEED.high)


def has_valid_speeds() -> Column:
    """Return true where the current speed is in range and the free-flow speed is positive."""
    return SPEED.holds("current_speed") & (F.col("free_flow_speed") > 0)


def slowdown() -> Column:
    """Return the speed reduction as a fraction of free-flow speed; null if either speed is invalid."""
    return F.when(
        has_valid_speeds(), 1 - F.col("current_speed") / F.col("free_flow_speed")
    )


def is_heavy_traffic(
    current: ColumnLike = "current_speed", free_flow: ColumnLike = "free_flow_speed"
) -> Column:
    return as_column(current) < as_column(free_flow) * HEAVY_SPEED_RATIO


def congestion_level(
    current: ColumnLike = "current_speed", free_flow: ColumnLike = "free_flow_speed"
) -> Column:
    """Classify congestion as HEAVY, MODERATE or LIGHT; null if either speed is null."""
    return (
        F.when(is_heavy_traffic(current, free_flow), "HEAVY")
        .when(
            as_column(current) < as_column(free_flow) * MODERATE_SPEED_RATIO, "MODERATE"
        )
        .when(present(current, free_flow), "LIGHT")
    )


def reported_level(text: ColumnLike = "traffic_level") -> Column:
    """Normalize a reported congestion level; null if it is not in ``TRAFFIC_LEVELS``."""
    level = F.upper(F.trim(text))
    return F.when(level.isin(*TRAFFIC_LEVELS), level)


def gap_s(earlier: Column, later: Column) -> Column:
    """Return the seconds elapsed between two structs with an ``event_ts`` field."""
    return seconds_between(earlier["event_ts"], later["event_ts"])


def same_trip(earlier: Column, later: Column) -> Column:
    return gap_s(earlier, later) <= TRIP_PAUSE_S


def is_position_jump(displacement_km: Column, elapsed_s: Column) -> Column:
    """Return true if the implied speed exceeds the maximum valid speed, allowing for position noise."""
    return displacement_km > POSITION_NOISE_KM + SPEED.high * elapsed_s / HOUR
