"""Tests for column functions, covering parity with plain Python and boundary values."""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from milepost.functions import clock, geo, road
from milepost.functions.numbers import round_half_even
from milepost.functions.wire import (
    RECORD_NAMESPACE,
    json_type,
    name_based_uuid,
    with_parsed_record,
)
from milepost.topics import WEATHER
from tests.compare import collect_rows
from tests.tables import NOON, make_table_df, make_message, make_df


def evaluate_column(spark, schema: str, rows: list[tuple], column) -> list:
    return [
        row["value"]
        for row in collect_rows(
            make_df(spark, schema, rows).select(column.alias("value"))
        )
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2, 6])
def test_round_half_even_matches_python_including_near_ties(spark, decimals):
    rng = random.Random(decimals)
    midpoints = [
        (rng.randrange(-99_999, 99_999) + 0.5) / 10**decimals for _ in range(3000)
    ]
    numbers = [
        2.675,
        0.125,
        0.375,
        2.5,
        -0.5,
        1e300,
        5e-324,
        *midpoints,
        *(rng.uniform(-999, 999) for _ in range(999)),
    ]
    rounded = evaluate_column(
        spark, "x double", [(x,) for x in numbers], round_half_even("x", decimals)
    )
    assert rounded == [round(x, decimals) for x in numbers]


def test_format_position_uses_six_decimals_and_propagates_nulls(spark):
    points = [
        (51.5074, -0.1278),
        (0.0000005, -1e-9),
        (0.0078125, 1234.5),
        (None, 1.0),
        (1.0, None),
    ]
    formatted = evaluate_column(
        spark,
        "latitude double, longitude double",
        points,
        geo.format_position(geo.LOCATION_FORMAT),
    )
    assert formatted == [f"({lat:.6f}, {lon:.6f})" for lat, lon in points[:3]] + [
        None,
        None,
    ]


def test_with_position_parses_only_valid_strings(spark):
    valid = {
        "(51.5, -0.1)": (51.5, -0.1),
        "51.5,-0.1": (51.5, -0.1),
        " -90 , 180 ": (-90, 180),
        "0,0": (0, 0),
    }
    invalid = [
        None,
        "",
        "(1, 2",
        "1,2)",
        " (1,2)",
        "1,2\n",
        "1.,2",
        "+1,2",
        "1e1,2",
        "1,2,3",
        "90.01,0",
        "0,-180.1",
    ]
    parsed = collect_rows(
        geo.with_position(
            make_df(spark, "text string", [(t,) for t in [*valid, *invalid]]), "text"
        )
    )
    assert {row["text"]: (row["latitude"], row["longitude"]) for row in parsed} == {
        **valid,
        **dict.fromkeys(invalid, (None, None)),
    }


def test_distance_handles_antimeridian_and_antipodes(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.6, -12.3, -134.4),
        (90.0, 0.0, 90.0, 77.0),
    ]
    distance_col = geo.distance_km(geo.Point("a", "b"), geo.Point("c", "d"))
    expected = [geo.KM_PER_DEGREE, 180 * geo.KM_PER_DEGREE, 0]
    assert evaluate_column(
        spark, "a double, b double, c double, d double", pairs, distance_col
    ) == pytest.approx(expected, abs=1e-3)


def test_timestamp_formatting_and_date_parts_use_utc(spark):
    timestamps = [
        NOON,
        datetime(2024, 3, 2, 0, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
    ]
    rows = [(ts,) for ts in timestamps]
    assert evaluate_column(
        spark, "ts timestamp", rows, clock.format_iso_timestamp("ts")
    ) == [ts.isoformat() for ts in timestamps]
    assert evaluate_column(spark, "ts timestamp", rows, clock.utc_date("ts"))[1:] == [
        date(2024, 3, 2),
        date(1969, 12, 31),
    ]
    assert evaluate_column(spark, "ts timestamp", rows, clock.utc_hour("ts")) == [
        12,
        0,
        23,
    ]
    assert evaluate_column(spark, "ts timestamp", rows, clock.is_weekend("ts")) == [
        False,
        True,
        False,
    ]


def test_congestion_thresholds_are_exclusive(spark):
    speeds = [
        (29.99, 60.0),
        (30.0, 60.0),
        (47.99, 60.0),
        (48.0, 60.0),
        (0.0, 0.0),
        (None, 60.0),
        (30.0, None),
    ]
    levels = evaluate_column(
        spark,
        "current_speed double, free_flow_speed double",
        speeds,
        road.congestion_level(),
    )
    assert levels == ["HEAVY", "MODERATE", "MODERATE", "LIGHT", "LIGHT", None, None]


def test_zone_boundary_is_rural(spark):
    zones = evaluate_column(
        spark, "latitude double", [(51.799999,), (51.8,), (None,)], road.zone()
    )
    assert zones == ["urban", "rural", None]


def test_destination_bounds_are_inclusive(spark):
    points = [
        (52.3862, -1.8904),
        (52.386199, -1.8904),
        (52.3862, -1.890399),
        (None, -2.0),
        (53.0, None),
    ]
    arrived = evaluate_column(
        spark, "latitude double, longitude double", points, road.DESTINATION.holds()
    )
    assert arrived == [True, False, False, False, False]


def test_record_ids_are_version_5_uuids(spark):
    names = [f"gps/{number}/é" for number in range(40)]
    ids = evaluate_column(
        spark,
        "name string",
        [(name,) for name in names],
        name_based_uuid(F.col("name")),
    )
    assert ids == [str(uuid.uuid5(RECORD_NAMESPACE, name)) for name in names]


def test_json_type_returns_original_type_of_variant(spark):
    samples_by_type = {
        "object": ["{}", '{"a": null}', '{"": {"b": [1]}}'],
        "array": ["[]", "[{}]"],
        "string": ['""', '"{}"'],
        "number": ["0", "-1.5e3"],
        "boolean": ["true", "false"],
        "null": ["null", None],
    }
    rows = [
        (text, type_name)
        for type_name, samples in samples_by_type.items()
        for text in samples
    ]
    actual_types = evaluate_column(
        spark, "text string, kind string", rows, json_type(F.parse_json("text"))
    )
    assert actual_types == [type_name for _, type_name in rows]


# Synthetic malformed and edge-case payloads, each paired with its expected parsed fields.
WIRE_CASES = [
    (
        '{"id": "a", "temperature": 12, "pressure": 990}',
        {"id": "a", "temperature": 12.0},
    ),
    (
        '{"timestamp": "2024-03-01T12:00:00.123456"}',
        {"timestamp": NOON.replace(microsecond=123456)},
    ),
    (
        '{"timestamp": "2024-03-01T12:00:00.5Z"}',
        {"timestamp": NOON.replace(microsecond=500000)},
    ),
    ('{"timestamp": "2024-03-01T12:00:00"}', {"timestamp": NOON}),
    ('{"timestamp": "2024-03-01T14:00:00+02:00"}', {"timestamp": NOON}),
    ('{"timestamp": "2024-03-01T08:30:00-0330"}', {"timestamp": NOON}),
    ('{"timestamp": 1709294400}', {"timestamp": NOON}),
    ('{"id": "a", "timestamp": "yesterday"}', {"id": "a"}),
    ('{"id": "a", "timestamp": "2024-02-30T12:00:00"}', {"id": "a"}),
    ('{"id": "a", "timestamp": "12:00:00"}', {"id": "a"}),
    ('{"humidity": 55.5, "id": "a"}', {"id": "a"}),
    ('{"humidity": 3000000000, "id": "a"}', {"id": "a"}),
    ('{"temperature": "12.5", "humidity": "55", "id": "a"}', {"id": "a"}),
    ('{"temperature": {"id": "inner"}, "windSpeed": [1], "id": "a"}', {"id": "a"}),
    ('{"id": 17, "deviceId": null}', {"id": "17"}),
    (' {\n"id": "a\\n\\u00e9"\n}\n', {"id": "a\né"}),
    ('{"ID": "a", "Humidity": 3}', {}),
    ('{"id": "a", "timestamp":', {}),
    ('{"id": "a", "humidity": 5', {}),
    ('{"id": "a"} {"id": "b"}', {}),
    ('[{"id": "a"}]', {}),
    ("{'id': 'a'}", {}),
    ("", {}),
    (None, {}),
]


def test_parser_nulls_invalid_fields_individually_and_malformed_payloads_entirely(
    spark,
):
    messages_df = make_table_df(
        spark,
        "bus_messages",
        [
            make_message(offset, payload)
            for offset, (payload, _) in enumerate(WIRE_CASES)
        ],
    )
    records = collect_rows(
        with_parsed_record(messages_df, WEATHER.declared)
        .orderBy("msg_offset")
        .select("record.*")
    )
    for (payload, expected), record in zip(WIRE_CASES, records, strict=True):
        assert {
            name: value for name, value in record.items() if value is not None
        } == expected, payload
