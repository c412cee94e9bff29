"""K-means clustering for driving styles and emergency crew standby sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.functions.geo import (
    DEFAULT_POINT,
    PLANE_KM_PER_LATITUDE,
    PLANE_KM_PER_LONGITUDE,
    grid_cell_columns,
    filter_valid_positions,
    project_to_plane,
)
from milepost.functions.road import SPEED, Range, zone_max_speed
from milepost.operators.learning import fit_kmeans_centres, nearest_centre
from milepost.plans.inputs import get_incident_onsets, get_incident_reports
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table

MIN_STYLE_READINGS = 10
STYLE_FEATURES = ("mean_pace", "pace_sd", "stop_share")
# A standard deviation below this is floating-point noise in a feature that is constant across devices.
_MIN_STDDEV = 1e-12

SERVICE_LATITUDES = Range(51, 53)
SERVICE_LONGITUDES = Range(-3, 1)
_SITE_GRID_PER_DEGREE = 1024


def cluster_driving_styles(vehicles: DataFrame, num_styles: int = 4) -> DataFrame:
    """Cluster devices by share of stopped readings and the mean and stddev of pace (speed / zone maximum speed)."""
    readings = filter_valid_positions(
        vehicles.where(present("device_id") & SPEED.holds("speed")), "location"
    ).select(
        "record_id", "device_id", (F.col("speed") / zone_max_speed()).alias("pace")
    )
    device_features = materialize(
        readings.distinct()
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("pace").alias("mean_pace"),
            F.stddev_pop("pace").alias("pace_sd"),
            (F.count_if(F.col("pace") == 0) / F.count("*")).alias("stop_share"),
        )
        .where(F.col("readings") >= MIN_STYLE_READINGS)
    )
    scaled_cols = _standardise_features(device_features)
    return device_features.withColumn(
        "style_no",
        nearest_centre(
            scaled_cols, fit_kmeans_centres(device_features, scaled_cols, num_styles)
        ),
    )


def _standardise_features(device_features: DataFrame) -> list[Column]:
    stats = device_features.agg(
        *(
            F.struct(F.avg(name), F.zeroifnull(F.stddev_pop(name)))
            for name in STYLE_FEATURES
        )
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, stats)
    ]


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four driving styles by relative speed, its variability and share of stopped readings."""
    return cluster_driving_styles(read_table(spark, data_dir, "vehicle_records"))


def assign_standby_sites(emergency: DataFrame, num_sites: int = 12) -> DataFrame:
    """Fit standby sites to the incidents in the service area and assign each incident to the nearest one.

    Incidents are first aggregated into one weighted point per grid cell of about 100 metres, so the
    cost of each iteration is bounded by the size of the area, regardless of the incident count.
    """
    in_area = SERVICE_LATITUDES.holds("latitude") & SERVICE_LONGITUDES.holds(
        "longitude"
    )
    onsets = get_incident_onsets(
        filter_valid_positions(get_incident_reports(emergency), "location").where(
            in_area
        )
    )
    incidents = materialize(onsets.withColumns(project_to_plane()))
    weighted_points = incidents.groupBy(grid_cell_columns(_SITE_GRID_PER_DEGREE)).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("incidents")
    )
    coordinates = [F.col("x"), F.col("y")]
    centres = fit_kmeans_centres(
        materialize(weighted_points), coordinates, num_sites, F.col("incidents")
    )
    site = F.get(F.lit(centres), "site_no")
    return incidents.withColumn("site_no", nearest_centre(coordinates, centres)).select(
        "incident_id",
        *DEFAULT_POINT,
        "site_no",
        (site[1] / PLANE_KM_PER_LATITUDE).alias("site_latitude"),
        (site[0] / PLANE_KM_PER_LONGITUDE).alias("site_longitude"),
    )


def standby_site_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twelve standby sites by clustering incident locations, and assign each incident to one."""
    return assign_standby_sites(read_table(spark, data_dir, "emergency_records"))
