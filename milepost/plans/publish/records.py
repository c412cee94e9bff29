"""Build the vehicle, GPS, traffic, weather and emergency records for each tick.

If a provider's response is usable, all of its fields are used; otherwise they all fall back to the
device's estimates. A record never mixes the two, and ``origin`` identifies the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import format_iso_timestamp
from milepost.functions.columns import present
from milepost.functions.geo import COORDINATES_FORMAT, LOCATION_FORMAT, format_position
from milepost.functions.numbers import round_half_even
from milepost.plans.publish.providers import (
    PLACES_PROVIDER,
    TRAFFIC_PROVIDER,
    WEATHER_PROVIDER,
    Provider,
    read_ticks_and_responses,
    with_live_fields,
)
from milepost.sources.tables import read_table
from milepost.topics import WEATHER

# Defaults for values that are missing from a tick.
DEFAULT_VEHICLE_TYPE = "private"
NO_INCIDENT = "None"
NO_INCIDENT_DESCRIPTION = "No incidents reported"

# A record's computed columns, keyed by lake column name. Other fields come from tick columns of the same name.
ComputedFields = dict[str, Column]


def with_wire_strings(ticks: DataFrame) -> DataFrame:
    """Add the formatted strings shared by several records: the timestamp and both position formats."""
    return ticks.withColumns(
        {
            "wire_timestamp": format_iso_timestamp("event_ts"),
            "location": format_position(LOCATION_FORMAT),
            "coordinates": format_position(COORDINATES_FORMAT),
        }
    )


def enrich_ticks(
    ticks: DataFrame, responses: DataFrame, providers: Sequence[Provider]
) -> DataFrame:
    """Add the formatted strings and provider fields needed to build each tick's records."""
    return with_wire_strings(with_live_fields(ticks, responses, providers))


def vehicle_record() -> ComputedFields:
    return {
        "speed": round_half_even("speed", 2),
        "fuel_level": round_half_even("fuel_level", 1),
    }


def gps_record() -> ComputedFields:
    return {
        "speed": round_half_even("gps_speed", 2),
        "vehicle_type": F.coalesce("vehicle_type", F.lit(DEFAULT_VEHICLE_TYPE)),
    }


def traffic_record() -> ComputedFields:
    measures = (
        "traffic_level",
        "current_speed",
        "free_flow_speed",
        "confidence",
        "road_closure",
    )
    return {
        "snapshot": F.concat(
            F.lit("camera_"), "camera_id", F.lit("_"), "wire_timestamp"
        ),
        "origin": _origin(TRAFFIC_PROVIDER),
        **_live_or_fallback(TRAFFIC_PROVIDER, "traffic_fallback", measures),
    }


def weather_record() -> ComputedFields:
    measures = (
        "temperature",
        "weather_condition",
        "wind_speed",
        "humidity",
        "pressure",
        "visibility",
    )
    return {
        "origin": _origin(WEATHER_PROVIDER),
        **_live_or_fallback(WEATHER_PROVIDER, "weather_fallback", measures),
        # The provider does not supply these two fields.
        "precipitation": F.col("weather_fallback.precipitation"),
        "air_quality_index": F.col("weather_fallback.air_quality_index"),
    }


def emergency_record() -> ComputedFields:
    incident = F.col("incident")
    places = F.col(PLACES_PROVIDER.name)
    has_incident = present(incident)
    description = F.concat(
        incident["incident_type"], F.lit(" incident reported near "), "location"
    )
    return {
        "origin": _origin(PLACES_PROVIDER),
        "has_incident": has_incident,
        "incident_id": incident["incident_id"],
        "incident_type": F.when(has_incident, incident["incident_type"]).otherwise(
            NO_INCIDENT
        ),
        "incident_status": F.when(has_incident, incident["incident_status"]).otherwise(
            NO_INCIDENT
        ),
        "description": F.when(has_incident, description).otherwise(
            NO_INCIDENT_DESCRIPTION
        ),
        **{
            name: F.when(has_incident, places[name])
            for name in ("nearby_services", "service_types")
        },
        **{
            name: F.when(places.isNull(), incident[name])
            for name in ("severity", "response_time")
        },
    }


def _origin(provider: Provider) -> Column:
    return F.when(present(provider.name), "live").otherwise("fallback")


def _live_or_fallback(
    provider: Provider, fallback_col: str, field_names: Sequence[str]
) -> ComputedFields:
    live = F.col(provider.name)
    return {
        name: F.when(present(live), live[name]).otherwise(F.col(fallback_col)[name])
        for name in field_names
    }


def build_vehicle_gps_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle and GPS record fields for each tick."""
    gps = gps_record()
    ticks = with_wire_strings(read_table(spark, data_dir, "device_ticks"))
    records = ticks.withColumns(
        {
            **vehicle_record(),
            "gps_speed": gps["speed"],
            "vehicle_type": gps["vehicle_type"],
        }
    )
    wire_cols = ("wire_timestamp", "location", "coordinates")
    passthrough_cols = (
        "direction",
        "make",
        "model",
        "model_year",
        "fuel_type",
        "engine_status",
        "odometer",
    )
    return records.select(
        "tick_id",
        "device_id",
        *wire_cols,
        "speed",
        "gps_speed",
        "fuel_level",
        "vehicle_type",
        *passthrough_cols,
    )


def build_traffic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tick's traffic record from the provider's flow data, falling back to device estimates."""
    record = traffic_record()
    ticks = enrich_ticks(*read_ticks_and_responses(spark, data_dir), [TRAFFIC_PROVIDER])
    return ticks.withColumns(record).select(
        "tick_id", "device_id", "camera_id", "location", *record
    )


def build_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tick's weather record from the provider's response, falling back to device estimates."""
    record = weather_record()
    measures = (field.column for field in WEATHER.fields if field.column in record)
    ticks = enrich_ticks(*read_ticks_and_responses(spark, data_dir), [WEATHER_PROVIDER])
    return ticks.withColumns(record).select(
        "tick_id", "device_id", "location", "origin", *measures
    )


def build_emergency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tick's emergency record. Any incident gets nearby services, falling back to its own details."""
    record = emergency_record()
    ticks, responses = read_ticks_and_responses(spark, data_dir)
    # Response bodies are large and only needed for the few ticks with an incident.
    incident_responses = responses.join(
        ticks.where(present("incident")), "tick_id", "semi"
    )
    ticks = enrich_ticks(ticks, incident_responses, [PLACES_PROVIDER])
    return (
        ticks.withColumns(record)
        .select("tick_id", "device_id", "location", *record)
        .drop("origin")
    )
