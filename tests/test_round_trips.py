"""End-to-end tests for publishing ticks to the lake, redriving quarantined messages and mining frequent routes."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from milepost.plans.ingest.redrive import quarantine_redrive
from milepost.plans.publish.round_trip import (
    LandingMismatchError,
    verify_landed,
    journey_to_lake,
)
from milepost.plans.traffic.routes import frequent_routes
from milepost.settings import DeploymentConfig
from milepost.streaming.run import StreamRun
from milepost.topics import TOPICS
from tests.broker import make_fake_broker
from tests.compare import collect_rows
from tests.tables import after_noon, make_message, record, write_tables


@pytest.mark.parametrize("has_broker", [False, True])
def test_published_ticks_land_exactly_once_per_topic_across_reruns(
    spark, tmp_path, has_broker
):
    tick = {"device_id": 'v"än', "longitude": -2.0, "speed": 12.5}
    ticks = [
        {
            **tick,
            "tick_id": n,
            "event_ts": after_noon(n + 0.000001),
            "latitude": 51.0 + 2 * n,
        }
        for n in (0, 1)
    ]
    input_dir = write_tables(
        tmp_path, {"device_ticks": ticks, "provider_responses": []}
    )
    deployment = DeploymentConfig(
        make_fake_broker(tmp_path) if has_broker else None, lake=str(tmp_path / "lake")
    )
    for _ in range(2):
        landed_df = journey_to_lake(spark, input_dir, deployment=deployment)
    actual = sorted(
        (row["topic"], row["tick_id"], row["deviceId"], row["timestamp"])
        for row in collect_rows(landed_df)
    )
    assert actual == sorted(
        (topic.name, 0, 'v"än', after_noon(0.000001)) for topic in TOPICS
    )
    for mismatched_df in (landed_df.limit(4), landed_df.union(landed_df.limit(1))):
        with pytest.raises(LandingMismatchError):
            verify_landed(landed_df, mismatched_df)


def test_redrive_recovers_repairable_messages_without_duplicates(spark, tmp_path):
    # The malformed messages are synthetic test data.
    valid = {"id": "a", "deviceId": "van", "timestamp": 60}
    cases = [
        (valid, []),
        ({**valid, "speed": "7"}, [("duplicate", None, None)]),
        ({**valid, "id": "b", "speed": "12.5"}, [("recovered", "b", 4)]),
        (
            {"ID": "x", "Id": "c", "DEVICEID": "van", "timestamp": "2024-03-06T10:00"},
            [("recovered", "c", 3)],
        ),
        ({**valid, "id": None, "ID": "ignored"}, [("recovered", "key", 3)]),
        ({**valid, "id": "d", "speed": " 7"}, [("rejected", None, None)]),
        ({**valid, "id": "e", "timestamp": "60"}, [("rejected", None, None)]),
        (
            [{**valid, "id": "f"}, {**valid, "id": "f"}],
            [("recovered", "f", 3), ("duplicate", None, None)],
        ),
        ([json.dumps({**valid, "id": "g"}), None], [("rejected", None, None)] * 2),
        ([], [("rejected", None, None)]),
    ]
    messages = [
        make_message(offset, json.dumps(value), msg_key=b"key")
        for offset, (value, _) in enumerate(cases)
    ]
    expected = [
        (offset, item_no, *item)
        for offset, (_, items) in enumerate(cases)
        for item_no, item in enumerate(items)
    ]
    run = StreamRun(str(tmp_path / "lake"))
    for batch in (messages, [{**messages[2], "msg_offset": 99}]):
        outcomes_df = quarantine_redrive(
            spark, write_tables(tmp_path, {"bus_messages": batch}), run
        )
    actual = outcomes_df.select(
        "msg_offset", "item_no", "outcome", "record_id", "filled_fields"
    ).collect()
    assert sorted(map(tuple, actual)) == [*expected, (99, 0, "duplicate", None, None)]


def test_frequent_routes_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    road = "abcdefgabhijk"
    rows = []
    trips_by_route = defaultdict(set)
    for trip in range(40):
        path = road[rng.randrange(5) : rng.randint(6, 13)] + rng.choice("xyz")
        for step, camera in enumerate(
            letter for letter in path for _ in range(rng.randint(1, 2))
        ):
            rows += [
                record(
                    f"{trip}/{step}",
                    trip * 50_000 + step * 600,
                    f"van {trip % 7}",
                    camera_id=camera,
                )
            ] * 2
        for start in range(len(path)):
            for end in range(start + 3, len(path) + 1):
                trips_by_route[path[start:end]].add(trip)
    expected = [
        (">".join(route), len(route), len(trips), len({trip % 7 for trip in trips}))
        for route, trips in trips_by_route.items()
        if len(trips) > 1
        and not any(
            route in other and other != route
            for other in trips_by_route
            if trips_by_route[other] == trips
        )
    ]
    actual_df = frequent_routes(
        spark, write_tables(tmp_path, {"traffic_records": rows})
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
