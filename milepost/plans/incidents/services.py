"""Proximity searches for emergency services near vehicles and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.columns import coalesce_unknown
from milepost.functions.geo import (
    DEFAULT_POINT,
    has_valid_coordinates,
    filter_valid_positions,
)
from milepost.operators.nearest import SITE, join_nearest_sites, summarise_sites_within
from milepost.sources.scratch import materialize
from milepost.sources.tables import read_table
from milepost.sources.versioned import VersionedTable
from milepost.streaming.run import StreamRun
from milepost.streaming.sinks import transform_and_append
from milepost.streaming.state import deduplicate_stream

# A map node is an emergency service if either of its tags contains a match.
SERVICE_AMENITY = "hospital|police|fire_station"
SERVICE_EMERGENCY = "yes"
SEARCH_RADIUS_KM = 10

# The station type that responds to each incident type, with a default for unlisted types.
STATION_TYPE_BY_INCIDENT = {"Fire": "fire_station", "Police": "police"}
DEFAULT_STATION_TYPE = "hospital"
NUM_NEAREST_STATIONS = 3


def _get_valid_sites(service_points: DataFrame) -> DataFrame:
    return service_points.where(has_valid_coordinates()).withColumnsRenamed(
        dict(zip(DEFAULT_POINT, SITE))
    )


def summarise_nearby_services(
    vehicles: DataFrame, service_points: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Return the service count, types and nearest distance for each record with a service within ``radius_km``."""
    is_service = F.col("amenity").rlike(SERVICE_AMENITY) | F.col("emergency").rlike(
        SERVICE_EMERGENCY
    )
    services = _get_valid_sites(service_points.where(is_service)).withColumn(
        "amenity", coalesce_unknown("amenity")
    )
    positions = (
        filter_valid_positions(vehicles, "location")
        .select("record_id", *DEFAULT_POINT)
        .distinct()
    )
    return summarise_sites_within(positions, services, "amenity", radius_km).select(
        "record_id",
        F.col("sites").alias("nearby_services"),
        F.col("kinds").alias("service_types"),
        "nearest_km",
    )


def nearby_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emergency services within ten kilometres of every vehicle position, and list their types."""
    vehicles, service_points = (
        read_table(spark, data_dir, name)
        for name in ("vehicle_records", "service_points")
    )
    return summarise_nearby_services(vehicles, service_points)


def get_dispatch_requests(emergency: DataFrame) -> DataFrame:
    """Return active incident reports that have a valid position, with the required station type in ``needed``."""
    active_reports = emergency.where(
        F.col("has_incident") & (F.col("incident_status") == "Active")
    )
    required_type = F.coalesce(
        *(
            F.when(F.col("incident_type") == incident_type, station_type)
            for incident_type, station_type in STATION_TYPE_BY_INCIDENT.items()
        ),
        F.lit(DEFAULT_STATION_TYPE),
    )
    return filter_valid_positions(active_reports, "location").select(
        "record_id",
        "incident_id",
        "sent_ts",
        required_type.alias("needed"),
        *DEFAULT_POINT,
    )


def find_nearest_stations(
    requests: DataFrame, service_points: DataFrame, cache_dir: str
) -> DataFrame:
    """Find the three nearest stations of the required type for each deduplicated dispatch request.

    Candidate stations for each grid cell are cached under ``cache_dir``, once per map version.
    """
    stations = _get_valid_sites(service_points).select(
        "node_id", F.col("amenity").alias("needed"), *SITE
    )
    stations = stations.where(
        F.col("needed").isin(DEFAULT_STATION_TYPE, *STATION_TYPE_BY_INCIDENT.values())
    )
    (version,) = stations.agg(F.hex(F.bit_xor(F.xxhash64(*stations.columns)))).first()
    candidate_cache = VersionedTable(requests.sparkSession, f"{cache_dir}/{version}")
    return join_nearest_sites(
        requests,
        "record_id",
        stations,
        "node_id",
        "needed",
        NUM_NEAREST_STATIONS,
        candidate_cache,
    ).select("record_id", "rank_no", "incident_id", "needed", "node_id", "distance_km")


def incident_dispatch_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Find the three nearest stations of the required type for each active incident report, at any distance."""
    run = run or StreamRun.fresh(spark)
    requests = deduplicate_stream(
        get_dispatch_requests(run.stream_table(spark, data_dir, "emergency_records")),
        run,
        "sent_ts",
    )

    def process_batch(batch: DataFrame) -> DataFrame:
        # Reload the service points for every micro-batch to pick up new stations without a restart.
        return find_nearest_stations(
            materialize(batch),
            read_table(spark, data_dir, "service_points"),
            run.data("stations"),
        )

    return transform_and_append(requests, run, "dispatches", process_batch)
