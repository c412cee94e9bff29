"""DuckDB reference queries for the contents of the lake tables after each job."""

from __future__ import annotations

from milepost.plans.publish.sql import PARSED_RESPONSES
from milepost.plans.sql_parts import (
    HAS_TICK,
    IS_REPORT,
    MESSAGES,
    json_value,
    located_records,
    records,
    with_run_number,
    wire_field,
)
from milepost.topics import TOPICS, VEHICLE

_VEHICLE_COLUMNS = ", ".join(
    f"{wire_field(field.wire, field.type)} AS {field.column}"
    for field in VEHICLE.fields
)
MERGED_VEHICLE_RECORDS = f"""
WITH offered AS (
    SELECT {_VEHICLE_COLUMNS}, broker_ts AS sent_ts, 'bus' AS origin
    FROM {MESSAGES}
    WHERE topic = 'vehicle_data'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY broker_ts, partition_no, msg_offset) = 1)
SELECT *, 'lake' AS origin FROM {records("vehicle_records")}
UNION ALL BY NAME
SELECT * FROM offered ANTI JOIN vehicle_records USING (record_id) WHERE record_id IS NOT NULL
"""

MERGED_SERVICE_DIRECTORY = f"""
WITH nodes AS (
    SELECT requested_ts, tick_id, unnest(elements) AS node, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.elements[*]') AS elements FROM {PARSED_RESPONSES} WHERE provider = 'places')),
sightings AS (
    SELECT {json_value("node", "$.id", "BIGINT")} AS node_id,
           {json_value("node", "$.lat", "DOUBLE")} AS lat, {json_value("node", "$.lon", "DOUBLE")} AS lon,
           json_extract_string(node, '$.tags.amenity') AS seen_amenity,
           json_extract_string(node, '$.tags.emergency') AS seen_emergency
    FROM nodes
    WHERE node_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY requested_ts DESC, tick_id DESC, place DESC) = 1)
SELECT node_id, coalesce(lat, latitude) AS latitude, coalesce(lon, longitude) AS longitude,
       coalesce(seen_amenity, amenity) AS amenity, coalesce(seen_emergency, emergency) AS emergency, place_name,
       CASE WHEN stored.node_id IS NULL THEN 'inserted'
            WHEN coalesce(lat, latitude) IS DISTINCT FROM latitude
              OR coalesce(lon, longitude) IS DISTINCT FROM longitude
              OR coalesce(seen_amenity, amenity) IS DISTINCT FROM amenity
              OR coalesce(seen_emergency, emergency) IS DISTINCT FROM emergency THEN 'updated'
            ELSE 'kept' END AS outcome
FROM service_points AS stored FULL JOIN sightings USING (node_id)
"""

TRAFFIC_TIME_RANGE = f"""
SELECT record_id, device_id, event_ts, camera_id, location, traffic_level, current_speed, road_closure
FROM {records("traffic_records", distinct=False)}
WHERE event_ts >= TIMESTAMP '2024-02-29 06:00:00' AND event_ts < TIMESTAMP '2024-03-03 18:00:00'
"""

DEVICE_STATES = f"""
SELECT device_id, record_id, event_ts, latitude, longitude, speed, direction, fuel_level, engine_status,
       min(event_ts) OVER (PARTITION BY device_id) AS first_seen_ts
FROM {located_records("vehicle_records")}
WHERE {HAS_TICK}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, record_id DESC) = 1
"""

INCIDENT_STATES = f"""
SELECT *, incident_status IS DISTINCT FROM 'Resolved' AS is_open
FROM (
    SELECT incident_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS reports,
           arg_min(incident_type, (event_ts, record_id)) AS incident_type,
           arg_min(location, (event_ts, record_id)) AS location,
           arg_max(incident_status, (event_ts, record_id)) AS incident_status,
           arg_max(severity, (event_ts, record_id)) AS severity
    FROM {records("emergency_records")}
    WHERE {IS_REPORT}
    GROUP BY incident_id)
"""

DAILY_TRAFFIC_SUMMARY = f"""
SELECT camera_id, event_ts::DATE AS event_date, count(*) AS readings,
       count(*) FILTER (road_closure) AS closure_reports,
       avg(current_speed) FILTER (current_speed BETWEEN 0 AND 300) AS mean_speed,
       min(current_speed) FILTER (current_speed BETWEEN 0 AND 300) AS min_speed,
       count(DISTINCT sent_ts::DATE) AS loads, max(sent_ts::DATE) AS last_load_date
FROM {records("traffic_records")}
WHERE camera_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY camera_id, event_date
"""

_PROFILES = f"""(
    SELECT * REPLACE (lower(trim(make, ' ')) AS make) FROM {records("vehicle_records")}
    WHERE {HAS_TICK} AND make || model || model_year || fuel_type IS NOT NULL)"""
_SAME_PROFILE = " AND ".join(
    f"{name} = lag({name}) OVER w"
    for name in ("make", "model", "model_year", "fuel_type")
)
PROFILE_VERSIONS = f"""
SELECT device_id, run AS version_no, make, model, model_year, fuel_type, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY device_id ORDER BY run) AS valid_to, count(*) AS records
FROM {with_run_number(_PROFILES, _SAME_PROFILE)}
GROUP BY device_id, run, make, model, model_year, fuel_type
"""

# Omits the file count, which depends on the data volume.
COMPACTED_DATES = f"""
SELECT event_ts::DATE AS event_date, count(DISTINCT record_id) AS records, count(DISTINCT device_id) AS devices,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) - records AS copies_removed
FROM {records("gps_records", distinct=False)}
GROUP BY event_date
"""

_ALL_RECORDS = " UNION ".join(
    f"SELECT '{topic.table}' AS table_name, record_id, device_id, event_ts, sent_ts FROM {topic.table}"
    for topic in TOPICS
)
RETAINED_RECORDS = f"""
SELECT *, if(epoch(sent_ts) >= epoch(TIMESTAMP '2024-03-03'), 'recent', 'evidence') AS kept_as
FROM ({_ALL_RECORDS}) AS stored
WHERE epoch(sent_ts) >= epoch(TIMESTAMP '2024-03-03') OR EXISTS (
    FROM emergency_records AS report
    WHERE report.has_incident AND report.device_id = stored.device_id
      AND abs(epoch_us(report.event_ts) - epoch_us(stored.event_ts)) <= 300000000)
"""
