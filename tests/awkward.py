"""A small edge-case dataset: exact thresholds, ties, poles, nulls and one heavily skewed device.

All data, including the malformed messages and provider responses, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from milepost.topics import TOPICS, Topic

# Devices with the same start position travel together. The last three cover the antimeridian, a pole and (0, 0).
START_POSITIONS = [
    (51.79, -0.01),
    (51.79, -0.01),
    (52.375, -1.87),
    (-31.4, -179.99),
    (89.995, 20.0),
    (-0.01, 0.01),
]
GAPS_S = (
    [20] * 12
    + [30] * 8
    + [60] * 6
    + [0, 0, 30.000001, 120, 120.000001, 300, 300.000001, 600, 600.000001]
)
DELAYS_S = [0, 0, 0, 0, 1, 1, -5, 120, 120.000001, 420, 7200, 86400, 86400.000001]
INVALID_POSITIONS = [
    None,
    "",
    "no fix",
    "(1, 2",
    "1,2)",
    " (1, 2)",
    "1,2\n",
    "1.,2",
    "+1,2",
    "1e1,2",
    "٥,٢",
    "90.1,0",
]
VEHICLE_PROFILES = [
    ("Škoda", "Fabia", 2020, "Petrol"),
    (" ŠKODA ", "Fabia", 2020, "Petrol"),
    ("all", 'X, "y"', 2012, "Diesel"),
]
INVALID_PAYLOADS = [
    None,
    "",
    " \n",
    "link lost",
    "[]",
    "null",
    '{"id": "cut',
    '{"id": "a"} and more',
    "{'id': 'a'}",
    "{}",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all ten tables. The record tables are unordered and contain exact duplicates."""
    rng = _EdgeCaseRandom(seed)
    ticks = _generate_ticks(rng)
    tables = {topic.table: _records(rng, topic, ticks) for topic in TOPICS}
    tables["bus_messages"] = _generate_messages(rng, tables)
    tables["device_ticks"] = [
        _generate_device_tick(rng, tick_id, tick) for tick_id, tick in enumerate(ticks)
    ]
    tables["provider_responses"] = _generate_responses(rng, len(ticks))
    tables["service_points"] = _generate_service_points(rng)
    tables["geofences"] = _generate_geofences()
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _EdgeCaseRandom(random.Random):
    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def of(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return self.choice(alternatives) if self.one_in(8) else default


def _generate_ticks(rng: _EdgeCaseRandom) -> list[dict]:
    ticks = []
    for trip in range(3 * len(START_POSITIONS)):
        device = (
            "shared"
            if trip < len(START_POSITIONS)
            else rng.of("Z", "a", "é", " ", "van-1", "van-2", "van-5")
        )
        latitude, longitude = START_POSITIONS[trip % len(START_POSITIONS)]
        time = datetime(2024, 3, 3, 23 if latitude > 0 else 17, 30)
        speed = 50.0
        profile = rng.choice(VEHICLE_PROFILES)
        route_rng = random.Random(trip % len(START_POSITIONS))
        for step in range(40):
            time += timedelta(seconds=route_rng.choice(GAPS_S))
            latitude = min(latitude + route_rng.choice([0, 0.001, 0.002]), 90)
            longitude = (
                longitude - route_rng.choice([0, 0.002, 0.004]) + 180
            ) % 360 - 180
            speed = (
                rng.of(0.0, 0.0, 5.0, 30.0, 70.0, 70.5, 99.0, 300.0)
                if rng.one_in(5)
                else speed
            )
            profile = rng.mostly(profile, *VEHICLE_PROFILES)
            position = (latitude - rng.mostly(0, 0.0015, 0.002, 3), longitude)
            event_ts = time.replace(year=2000) if rng.one_in(60) else time
            ticks.append(
                dict(
                    device=device,
                    ts=event_ts,
                    position=position,
                    speed=speed,
                    profile=profile,
                    step=step,
                )
            )
    return ticks


def _generate_measurements(rng: _EdgeCaseRandom, tick: dict) -> dict:
    """Generate values for the measurement columns of all five record tables."""
    position = rng.of(
        "({:.6f}, {:.6f})", "{:.6f},{:.6f}", "(  {:.4f} ,{:.4f} )"
    ).format(*tick["position"])
    has_incident = rng.one_in(3)
    return {
        "location": rng.choice(INVALID_POSITIONS) if rng.one_in(20) else position,
        "coordinates": rng.choice(INVALID_POSITIONS) if rng.one_in(20) else position,
        "speed": rng.mostly(tick["speed"], None, -1.0, 300.01, 40.0),
        "direction": rng.mostly("North", None),
        **dict(
            zip(
                ("make", "model", "model_year", "fuel_type"),
                rng.mostly(tick["profile"], [None] * 4),
            )
        ),
        "fuel_level": rng.mostly(
            80 - tick["step"] / 2, None, -1.0, 100.0, 85.5 - tick["step"] / 2
        ),
        "engine_status": rng.of("Idle", "Idle", "idle", "Running", None),
        "odometer": rng.mostly(
            tick["step"], None, 2**31 - 1, -(2**31), tick["step"] + 49
        ),
        "vehicle_type": rng.of("taxi", "Taxi", "unknown", None),
        "camera_id": rng.mostly(f"cam-{tick['step'] // 10}", None, "", "CAM-0"),
        "snapshot": rng.mostly("picture", None),
        "traffic_level": rng.of(
            "HEAVY", " heavy ", "MODERATE", "light", "N/A", "", None
        ),
        "current_speed": rng.mostly(rng.of(29.99, 30.0), None, -1.0, 0.0, 48.0),
        "free_flow_speed": rng.mostly(60.0, None, 0.0, 20.0),
        "confidence": rng.mostly(0.9, None),
        "road_closure": rng.of(True, True, False, None),
        "temperature": rng.mostly(
            rng.uniform(-2, 2) + 5 * (tick["device"] == "a"), None, -999.0, 60.0
        ),
        "weather_condition": rng.of("Rain", " rain", "Clear", "Unknown", "", " ", None),
        "precipitation": rng.mostly(0.0, None, 4.5, 1e-7),
        "wind_speed": rng.mostly(3.5, None, -1.0),
        "humidity": rng.mostly(70, None, 100, 255),
        "air_quality_index": rng.of(
            79.9, 80.0, 90.0, 99.9, 100.0, 500.0, 500.1, -1.0, None
        ),
        "pressure": rng.mostly(1013, None),
        "visibility": rng.mostly(9000, None),
        "has_incident": rng.mostly(has_incident, None),
        "incident_id": (
            rng.mostly(f"incident-{rng.randrange(120)}", None) if has_incident else None
        ),
        "incident_type": (
            rng.of("Fire", "Police", "Medical", "fire", None)
            if has_incident
            else "None"
        ),
        "incident_status": (
            rng.of("Active", "Active", "Resolved", "active", None)
            if has_incident
            else "None"
        ),
        "description": rng.of('two\nlines, "quoted" \\ 事故 🚒', "", None),
        "nearby_services": rng.of(3, None),
        "service_types": rng.of(["police", "hospital"], [], None),
        "severity": rng.of("High", "Low", None),
        "response_time": rng.of(5, 30, None),
    }


def _records(rng: _EdgeCaseRandom, topic: Topic, ticks: list[dict]) -> list[dict]:
    rows = []
    for tick in ticks:
        for _ in range(rng.mostly(1, 0, 2, 3)):
            values = {
                **_generate_measurements(rng, tick),
                "record_id": f"{rng.getrandbits(64):016x}",
                "device_id": None if rng.one_in(50) else tick["device"],
                "event_ts": None if rng.one_in(50) else tick["ts"],
            }
            row = {field.column: values[field.column] for field in topic.fields}
            rows += [
                {**row, "sent_ts": tick["ts"] + timedelta(seconds=rng.choice(DELAYS_S))}
            ] * rng.mostly(1, 2, 4)
    return rows


def _generate_messages(
    rng: _EdgeCaseRandom, tables: dict[str, list[dict]]
) -> list[dict]:
    messages = []
    for topic in TOPICS:
        offset = 2**31 - 50
        for row in tables[topic.table][:200]:
            offset += rng.mostly(1, 2, 10)
            payload = (
                rng.choice(INVALID_PAYLOADS)
                if rng.one_in(10)
                else json.dumps(_generate_wire_fields(rng, topic, row))
            )
            messages.append(
                {
                    "topic": rng.mostly(topic.name, topic.name.upper()),
                    "partition_no": rng.mostly(0, 1),
                    "msg_offset": offset,
                    "msg_key": rng.of(b"key", None),
                    "msg_value": None if payload is None else payload.encode(),
                    "broker_ts": datetime(2024, 3, 6, 23, 59)
                    + timedelta(minutes=rng.randrange(3)),
                    "ts_type": 1,
                }
            )
    return messages


def _generate_wire_fields(rng: _EdgeCaseRandom, topic: Topic, row: dict) -> dict:
    payload = {
        field.wire: row[field.column]
        for field in topic.fields
        if row[field.column] is not None
    }
    payload["id"] = rng.of(payload["id"], payload["id"][:2], rng.randrange(5))
    if "timestamp" in payload:
        iso = payload["timestamp"].isoformat()
        payload["timestamp"] = rng.mostly(
            iso, f"{iso}Z", f"{iso}-03:30", 1709510400, "1709510400", "12:00:00", "soon"
        )
    numeric_fields = [
        field.wire for field in topic.fields if field.type in ("int", "double")
    ]
    mistyped = {rng.choice(numeric_fields): rng.of("12", 12.5, 12, True, [1], "NaN")}
    return {
        **payload,
        **rng.mostly(
            {},
            mistyped,
            mistyped,
            {"deviceId": None},
            {"ID": {"id": 1}},
            {"severity": "Low"},
        ),
    }


def _generate_device_tick(rng: _EdgeCaseRandom, tick_id: int, tick: dict) -> dict:
    measurements = _generate_measurements(rng, tick)
    return {
        **measurements,
        "tick_id": tick_id,
        "device_id": tick["device"],
        "event_ts": tick["ts"],
        "latitude": rng.mostly(tick["position"][0], None, -1e-9, 0.0000005, 0.0078125),
        "longitude": rng.mostly(tick["position"][1], None, 1234.5),
        "speed": rng.of(2.675, 0.125, 0.375, 1.005, -0.001, None),
        "gps_speed": rng.uniform(0, 100),
        "fuel_level": rng.of(0.25, 0.75, 0.15, 0.45, None),
        "traffic_fallback": rng.mostly(measurements, None),
        "weather_fallback": rng.mostly(measurements, None),
        "incident": rng.of(measurements, {}, None, None),
    }


def _generate_responses(rng: _EdgeCaseRandom, num_ticks: int) -> list[dict]:
    rows = []
    for tick_id in range(-3, num_ticks):
        for provider, body in _generate_response_bodies(rng).items():
            response = {
                "tick_id": tick_id,
                "provider": rng.mostly(provider, provider.title()),
                "requested_ts": datetime(2024, 3, 8, rng.randrange(2)),
                "http_status": rng.mostly(200, None, 201, 429),
                "elapsed_ms": rng.mostly(rng.randrange(900), None),
                "body": rng.mostly(
                    json.dumps(body),
                    None,
                    "<html>",
                    json.dumps(body)[:-1],
                    json.dumps([body]),
                ),
            }
            rows += [response] * rng.mostly(1, 0, 2)
    return rows


def _generate_response_bodies(rng: _EdgeCaseRandom) -> dict[str, dict]:
    def make_node() -> dict:
        tags = rng.of(
            {"amenity": "police"},
            {"amenity": "Zoo", "emergency": "yes"},
            {"amenity": None},
            {},
            None,
        )
        node_id = rng.mostly(rng.randrange(200), "7", 1.5)
        return {"id": node_id, "lat": rng.of(51, 51.5, None), "lon": 0, "tags": tags}

    main = {
        "temp": rng.of(-0.25, 0.15, 7, "n/a"),
        "humidity": rng.mostly(80, 80.5, None),
        "pressure": 1000,
    }
    flow = {
        "currentSpeed": rng.of(29.99, 30, 48, None),
        "freeFlowSpeed": rng.mostly(60, 0, "60"),
        "confidence": 1,
    }
    return {
        "weather": {
            "weather": rng.mostly(
                [{"main": "Rain"}, 5],
                [],
                [{"main": 5}],
                [{}, {"main": "Fog"}],
                {"main": "Fog"},
            ),
            "main": rng.mostly(main, [main]),
            "wind": rng.mostly({"speed": 4.75}, None, 3),
            "visibility": rng.of(800, 800.5, "far", None),
        },
        "traffic": {
            "flowSegmentData": rng.mostly(
                {**flow, "roadClosure": rng.of(True, "true", None)}, flow, 0
            )
        },
        "places": {
            "elements": rng.mostly(
                [make_node() for _ in range(rng.randrange(4))], None, make_node()
            )
        },
    }


def _generate_service_points(rng: _EdgeCaseRandom) -> list[dict]:
    points = []
    for node_id in range(150):
        latitude, longitude = rng.choice(START_POSITIONS[:-1])
        points.append(
            {
                "node_id": node_id,
                "latitude": rng.mostly(
                    latitude + rng.randrange(-4, 3) / 30, None, 51.0
                ),
                "longitude": rng.mostly(
                    (longitude + rng.randrange(-3, 4) / 20 + 180) % 360 - 180,
                    None,
                    0.0,
                    181.0,
                ),
                "amenity": rng.of(
                    "hospital",
                    "hospital",
                    "police",
                    "Hospital",
                    "animal_hospital",
                    "school",
                    None,
                ),
                "emergency": rng.of("yes", "yes;designated", "Yes", None),
                "place_name": rng.of("Somewhere", None),
            }
        )
    # Add fewer fire stations than a dispatch lists, both at the same coordinates.
    return points + [
        {"node_id": n, "latitude": 52.0, "longitude": -1.0, "amenity": "fire_station"}
        for n in (901, 900)
    ]


def _generate_geofences() -> list[dict]:
    bounding_boxes = [
        (51.79, 51.8, -0.05, -0.01),
        (51.8, 51.81, -1.0, 1.0),
        (None, None, None, None),
        (52.38, None, None, -1.9),
        (52.0, 51.0, -3.0, 1.0),
        (-32.0, -31.0, 179.95, 500.0),
        (-5.0, 0.0, -5.0, 5.0),
        (90.0, 90.0, None, None),
        (91.0, None, None, None),
    ]
    bbox_cols = ("min_lat", "max_lat", "min_lon", "max_lon")
    return [
        {"fence_id": fence_id, **dict(zip(bbox_cols, bbox))}
        for fence_id, bbox in enumerate(bounding_boxes)
    ]
