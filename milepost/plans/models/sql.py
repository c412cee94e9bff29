"""DuckDB queries for the models' training and scoring datasets. The predictions have no SQL equivalent."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    HAS_TICK,
    IS_REPORT,
    bucket,
    located_records,
    records,
    seconds,
)

_TRAIN_CUTOFF = "TIMESTAMP '2024-03-04 00:00:00'"

CAMERA_HOURS = f"""
SELECT camera_id, {bucket("1 hour")} AS hour_start, avg(current_speed) AS actual_speed,
       hour_start < {_TRAIN_CUTOFF} AS training
FROM {records("traffic_records")}
WHERE camera_id IS NOT NULL AND event_ts IS NOT NULL AND current_speed BETWEEN 0 AND 300
GROUP BY camera_id, hour_start
"""

LABELLED_RECORDS = f"""
SELECT record_id, has_incident, event_ts < {_TRAIN_CUTOFF} AS training
FROM {records("emergency_records")}
WHERE {HAS_TICK} AND has_incident IS NOT NULL
"""

AIR_QUALITY_EXAMPLES = f"""
SELECT record_id, if(air_quality_index BETWEEN 0 AND 500, air_quality_index, NULL) AS actual_index,
       CASE WHEN actual_index IS NULL THEN 'missing' WHEN right(record_id, 1) IN ('0', '1', '2') THEN 'held_out'
            ELSE 'training' END AS row_kind,
       row_kind = 'training' AS training
FROM {located_records("weather_records")}
WHERE event_ts IS NOT NULL
"""

ARRIVAL_EXAMPLES = f"""
SELECT tick_id, device_id, {seconds("event_ts", "arrival_ts")} AS actual_s,
       right(device_id, 1) NOT IN ('1', '5', '9') AS training
FROM (
    SELECT *, min(event_ts) FILTER (latitude >= 52.3862 AND longitude <= -1.8904)
                  OVER (PARTITION BY device_id) AS arrival_ts
    FROM device_ticks)
WHERE latitude + longitude IS NOT NULL AND actual_s > 0 AND actual_s <= 7200
"""

DRIVING_FEATURES = f"""
SELECT device_id, count(*) AS readings, avg(pace) AS mean_pace, stddev_pop(pace) AS pace_sd,
       count(*) FILTER (speed = 0) / count(*) AS stop_share
FROM (SELECT *, speed / if(latitude < 51.8, 30, 70) AS pace FROM {located_records("vehicle_records")})
WHERE device_id IS NOT NULL AND speed BETWEEN 0 AND 300
GROUP BY device_id
HAVING count(*) >= 10
"""

ONSETS_IN_SERVICE_AREA = f"""
SELECT incident_id, latitude, longitude
FROM {located_records("emergency_records")}
WHERE {IS_REPORT} AND latitude BETWEEN 51 AND 53 AND longitude BETWEEN -3 AND 1
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_ts, record_id) = 1
"""
