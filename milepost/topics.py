"""Schemas of the five telemetry topics, mapping wire-format fields to data lake columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A record field. Undeclared fields are sent in messages but excluded from ingestion by default."""

    wire: str
    column: str
    type: str
    declared: bool = True


@dataclass(frozen=True)
class Topic:
    """A record type, its fields and its topic name on the message bus."""

    kind: str
    name: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"{self.kind}_records"

    @property
    def declared(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.declared)


RECORD_ID = Field("id", "record_id", "string")
DEVICE_ID = Field("deviceId", "device_id", "string")
EVENT_TS = Field("timestamp", "event_ts", "timestamp")
LOCATION = Field("location", "location", "string")
IDENTITY_FIELDS = (RECORD_ID, DEVICE_ID, EVENT_TS)

# Message schemas. Declared fields are listed in the column order of the ingested tables.
VEHICLE = Topic(
    "vehicle",
    "vehicle_data",
    (
        *IDENTITY_FIELDS,
        LOCATION,
        Field("speed", "speed", "double"),
        Field("direction", "direction", "string"),
        Field("make", "make", "string"),
        Field("model", "model", "string"),
        Field("year", "model_year", "int"),
        Field("fuelType", "fuel_type", "string"),
        Field("fuelLevel", "fuel_level", "double", declared=False),
        Field("engineStatus", "engine_status", "string", declared=False),
        Field("odometer", "odometer", "int", declared=False),
    ),
)
GPS = Topic(
    "gps",
    "gps_data",
    (
        *IDENTITY_FIELDS,
        Field("speed", "speed", "double"),
        Field("direction", "direction", "string"),
        Field("vehicleType", "vehicle_type", "string"),
        Field("coordinates", "coordinates", "string", declared=False),
    ),
)
TRAFFIC = Topic(
    "traffic",
    "traffic_data",
    (
        RECORD_ID,
        DEVICE_ID,
        Field("cameraId", "camera_id", "string"),
        LOCATION,
        EVENT_TS,
        Field("snapshot", "snapshot", "string"),
        Field("trafficLevel", "traffic_level", "string", declared=False),
        Field("currentSpeed", "current_speed", "double", declared=False),
        Field("freeFlowSpeed", "free_flow_speed", "double", declared=False),
        Field("confidence", "confidence", "double", declared=False),
        Field("roadClosure", "road_closure", "boolean", declared=False),
    ),
)
WEATHER = Topic(
    "weather",
    "weather_data",
    (
        *IDENTITY_FIELDS,
        LOCATION,
        Field("temperature", "temperature", "double"),
        Field("weatherCondition", "weather_condition", "string"),
        Field("precipitation", "precipitation", "double"),
        Field("windSpeed", "wind_speed", "double"),
        Field("humidity", "humidity", "int"),
        Field("airQualityIndex", "air_quality_index", "double"),
        Field("pressure", "pressure", "int", declared=False),
        Field("visibility", "visibility", "int", declared=False),
    ),
)
EMERGENCY = Topic(
    "emergency",
    "emergency_data",
    (
        RECORD_ID,
        DEVICE_ID,
        Field("incidentId", "incident_id", "string"),
        Field("type", "incident_type", "string"),
        EVENT_TS,
        LOCATION,
        Field("status", "incident_status", "string"),
        Field("description", "description", "string"),
        Field("hasIncident", "has_incident", "boolean", declared=False),
        Field("nearbyServices", "nearby_services", "int", declared=False),
        Field("serviceTypes", "service_types", "array<string>", declared=False),
        Field("severity", "severity", "string", declared=False),
        Field("responseTime", "response_time", "int", declared=False),
    ),
)
TOPICS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)


def rename_topics(names_by_kind: Mapping[str, str]) -> tuple[Topic, ...]:
    """Return all five topics with names overridden by kind, e.g. ``{"gps": "fleet.gps"}``."""
    unknown_kinds = set(names_by_kind) - {topic.kind for topic in TOPICS}
    if unknown_kinds:
        raise ValueError(f"no such kind of record: {', '.join(sorted(unknown_kinds))}")
    topics = tuple(
        replace(topic, name=names_by_kind.get(topic.kind, topic.name))
        for topic in TOPICS
    )
    if len({topic.name for topic in topics}) < len(topics):
        raise ValueError("each kind of record needs a topic of its own")
    return topics


def get_distinct_fields(topics: Iterable[Topic]) -> tuple[Field, ...]:
    """Return the distinct fields across the given topics."""
    return tuple(dict.fromkeys(field for topic in topics for field in topic.fields))
