"""DuckDB reference queries for the fleet jobs."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    BY_DEVICE,
    GPS_FIXES,
    HAS_TICK,
    SECONDS_SINCE_PREVIOUS,
    bucket,
    cells,
    km,
    km_between,
    located_records,
    records_with_position,
    records,
    with_run_number,
    seconds,
)

_VALID_SPEED_FILTER = "FILTER (speed BETWEEN 0 AND 300)"
_ORDER_BY_EVENT = "ORDER BY event_ts, record_id"
_BY_FENCE = "PARTITION BY fence_id, device_id ORDER BY fix_no"
_KM_FROM_PREVIOUS = km(
    "lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude"
)
_SAME_TRIP = f"{SECONDS_SINCE_PREVIOUS} <= 600"

VEHICLE_WINDOWS = f"""
SELECT device_id, {bucket("15 minutes")} AS window_start, count(*) AS readings,
       avg(speed) {_VALID_SPEED_FILTER} AS mean_speed, max(speed) {_VALID_SPEED_FILTER} AS max_speed,
       min(fuel_level) FILTER (fuel_level BETWEEN 0 AND 100) AS min_fuel,
       arg_max(latitude, (event_ts, record_id)) AS last_latitude,
       arg_max(longitude, (event_ts, record_id)) AS last_longitude
FROM {records_with_position("vehicle_records")}
WHERE {HAS_TICK}
GROUP BY device_id, window_start
"""

SLIDING_SPEEDS = f"""
SELECT {bucket("2 minutes")} - to_minutes(back) AS window_start, if(latitude < 51.8, 'urban', 'rural') AS zone,
       coalesce(vehicle_type, 'unknown') AS vehicle_type,
       count(*) AS readings, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM {located_records("gps_records")})
WHERE event_ts IS NOT NULL AND speed BETWEEN 0 AND 300
GROUP BY 1, 2, 3
"""

EXACT_ACTIVE_DEVICES = f"""
SELECT {cells(4)}, {bucket("1 hour")} AS window_start, max(event_ts) AS last_ts, count(DISTINCT device_id) AS devices
FROM {GPS_FIXES}
GROUP BY 1, 2, 3
"""

WINDOW_LATENESS = f"""
SELECT window_start, count(*) FILTER (NOT missed) AS on_time, count(*) FILTER (missed) AS late,
       avg(speed) FILTER (NOT missed AND speed BETWEEN 0 AND 300) AS mean_speed
FROM (SELECT *, {bucket("5 minutes")} AS window_start, sent_ts > window_start + INTERVAL 7 MINUTES AS missed
      FROM {records("vehicle_records")} WHERE event_ts IS NOT NULL)
GROUP BY window_start
"""

SPEED_PAIRS = f"""
SELECT v.record_id AS vehicle_record_id, g.record_id AS gps_record_id, device_id, event_ts,
       v.speed AS vehicle_speed, g.speed AS gps_speed, g.speed - v.speed AS speed_gap
FROM {records("vehicle_records")} AS v LEFT JOIN {records("gps_records")} AS g USING (device_id, event_ts)
WHERE {HAS_TICK}
"""

SILENCES = f"""
SELECT record_id, device_id, sent_ts AS last_sent_ts, speed AS last_speed, location AS last_location,
       sent_ts + INTERVAL 300 SECONDS AS alert_ts,
       lead(sent_ts) OVER (PARTITION BY device_id ORDER BY sent_ts, record_id) AS resumed_ts
FROM {records("vehicle_records")}
QUALIFY device_id IS NOT NULL AND speed > 0 AND speed <= 300 AND coalesce(resumed_ts, max(sent_ts) OVER ()) > alert_ts
"""

TRIP_SESSIONS = f"""
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, {seconds("start_ts", "end_ts")} AS duration_s,
       count(*) AS readings, avg(speed) {_VALID_SPEED_FILTER} AS mean_speed, max(speed) {_VALID_SPEED_FILTER} AS max_speed
FROM {with_run_number(f"(SELECT * FROM {records('gps_records')} WHERE {HAS_TICK})", _SAME_TRIP)}
GROUP BY device_id, run
"""

_LEGS = f"""(
    SELECT *, {_KM_FROM_PREVIOUS} AS leg_km, leg_km > 0.5 + 300 * {SECONDS_SINCE_PREVIOUS} / 3600 AS jump
    FROM {located_records("vehicle_records")} WHERE {HAS_TICK} WINDOW w AS ({BY_DEVICE}))"""
TRIP_LOG = f"""
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       first(location {_ORDER_BY_EVENT}) AS start_location, last(location {_ORDER_BY_EVENT}) AS end_location,
       count(*) AS points, count(*) FILTER (jump AND NOT starts) AS jumps,
       coalesce(sum(leg_km) FILTER (NOT jump AND NOT starts), 0) AS distance_km
FROM {with_run_number(_LEGS, _SAME_TRIP)}
GROUP BY device_id, run
"""

# Every fix with its sequence number within its trip. Track simplification returns a subset of these rows.
TRIP_POINTS = f"""
SELECT record_id, device_id, min(event_ts) OVER trip AS trip_start_ts, row_number() OVER trip AS point_no,
       latitude, longitude
FROM {with_run_number(GPS_FIXES, _SAME_TRIP)}
WINDOW trip AS (PARTITION BY device_id, run {_ORDER_BY_EVENT})
"""

TRIPS_BETWEEN_AREAS = f"""
WITH trips AS (
    SELECT device_id, first(cell_y {_ORDER_BY_EVENT}) AS from_y, first(cell_x {_ORDER_BY_EVENT}) AS from_x,
           last(cell_y {_ORDER_BY_EVENT}) AS to_y, last(cell_x {_ORDER_BY_EVENT}) AS to_x,
           {seconds("min(event_ts)", "max(event_ts)")} AS duration_s
    FROM {with_run_number(f"(SELECT *, {cells(8)} FROM {GPS_FIXES})", _SAME_TRIP)}
    GROUP BY device_id, run
    HAVING count(*) > 1)
SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT device_id) AS devices,
       avg(duration_s) AS mean_duration_s, count(*) / sum(count(*)) OVER (PARTITION BY from_y, from_x) AS origin_share
FROM trips
GROUP BY from_y, from_x, to_y, to_x
"""

_READINGS_WITH_IDLE_TIME = f"""(
    SELECT *, if(lag(engine_status) OVER w = 'Idle', {SECONDS_SINCE_PREVIOUS}, 0) AS idled_s
    FROM {records("vehicle_records")} WHERE {HAS_TICK} AND speed BETWEEN 0 AND 300 WINDOW w AS ({BY_DEVICE}))"""
STOPS = f"""
SELECT first(record_id {_ORDER_BY_EVENT}) AS first_record_id, device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       first(location {_ORDER_BY_EVENT}) AS location, count(*) AS readings, sum(if(starts, 0, idled_s)) AS idle_s
FROM {with_run_number(_READINGS_WITH_IDLE_TIME, f"speed = 0 AND lag(speed) OVER w = 0 AND {_SAME_TRIP}")}
GROUP BY device_id, run
HAVING {seconds("start_ts", "end_ts")} >= 120
"""

_EXCESS_SPEEDS = f"(SELECT *, speed - if(latitude < 51.8, 30, 70) AS excess FROM {GPS_FIXES} WHERE speed BETWEEN 0 AND 300)"
SPEEDING = f"""
SELECT first(record_id {_ORDER_BY_EVENT}) AS first_record_id, device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS readings, max(speed) AS max_speed, avg(excess) AS mean_excess
FROM {with_run_number(_EXCESS_SPEEDS, f"excess > 0 AND lag(excess) OVER w > 0 AND {SECONDS_SINCE_PREVIOUS} <= 120")}
GROUP BY device_id, run
HAVING count(*) >= 3
"""

OUTLIER_FIXES = f"""
SELECT record_id, device_id, event_ts, latitude, longitude, {_KM_FROM_PREVIOUS} AS km_from_previous,
       {km("latitude", "longitude", "lead(latitude) OVER w", "lead(longitude) OVER w")} AS km_to_next
FROM {GPS_FIXES}
WINDOW w AS ({BY_DEVICE})
QUALIFY km_from_previous > 0.5 + 300 * {SECONDS_SINCE_PREVIOUS} / 3600
    AND km_to_next > 0.5 + 300 * {seconds("event_ts", "lead(event_ts) OVER w")} / 3600
"""

MINUTE_POSITIONS = f"""
WITH counted AS (
    SELECT * FROM {GPS_FIXES} QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY record_id) = 1),
legs AS (
    SELECT *, lead(event_ts) OVER w AS next_ts, lead(latitude) OVER w AS next_latitude,
           lead(longitude) OVER w AS next_longitude, {seconds("event_ts", "next_ts")} AS gap_s
    FROM counted WINDOW w AS ({BY_DEVICE})),
crossed AS (
    SELECT *, unnest(generate_series(date_trunc('minute', event_ts), next_ts, INTERVAL 1 MINUTE)) AS minute_ts
    FROM legs WHERE gap_s <= 300)
SELECT device_id, event_ts AS minute_ts, latitude, longitude, 0::DOUBLE AS gap_s
FROM counted WHERE event_ts = date_trunc('minute', event_ts)
UNION ALL
SELECT device_id, minute_ts, latitude + (next_latitude - latitude) * {seconds("event_ts", "minute_ts")} / gap_s,
       longitude + (next_longitude - longitude) * {seconds("event_ts", "minute_ts")} / gap_s, gap_s
FROM crossed WHERE minute_ts > event_ts AND minute_ts < next_ts
"""

GEOFENCE_VISITS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS fix_no,
           if({seconds("event_ts", "lead(event_ts) OVER w")} <= 600, lead(event_ts) OVER w, NULL) AS next_ts
    FROM {GPS_FIXES} WINDOW w AS ({BY_DEVICE})),
inside AS (
    SELECT * FROM numbered JOIN geofences
      ON latitude BETWEEN coalesce(min_lat, -90) AND coalesce(max_lat, 90)
     AND longitude BETWEEN coalesce(min_lon, -180) AND coalesce(max_lon, 180))
SELECT fence_id, first(record_id ORDER BY fix_no) AS first_record_id, device_id, min(event_ts) AS enter_ts,
       max(event_ts) AS last_inside_ts, last(next_ts ORDER BY fix_no) AS exit_ts, count(*) AS fixes
FROM {with_run_number("inside", f"fix_no = lag(fix_no) OVER w + 1 AND {_SAME_TRIP}", _BY_FENCE)}
GROUP BY fence_id, device_id, run
"""

CONVOYS = f"""
WITH fixes AS MATERIALIZED {GPS_FIXES}
SELECT a.device_id AS device_a, b.device_id AS device_b, a.event_ts::DATE AS event_date, count(*) AS contacts,
       count(DISTINCT date_trunc('minute', a.event_ts)) AS minutes,
       min(a.event_ts) AS first_ts, max(a.event_ts) AS last_ts
FROM fixes AS a JOIN fixes AS b
  ON b.event_ts BETWEEN a.event_ts - INTERVAL 30 SECONDS AND a.event_ts + INTERVAL 30 SECONDS
WHERE if(a.device_id < b.device_id, {km_between("a", "b")} <= 0.2, false)
GROUP BY 1, 2, 3
HAVING minutes >= 5
"""

ZONE_SPEED_CHECKS = f"""
SELECT record_id, device_id, event_ts, speed, zone,
       CASE WHEN speed < low THEN 'below' WHEN speed > top THEN 'above' WHEN speed <= top THEN 'within' END AS verdict,
       CASE verdict WHEN 'below' THEN low - speed WHEN 'above' THEN speed - top WHEN 'within' THEN 0 END AS off_by
FROM {records_with_position("vehicle_records")}
LEFT JOIN (VALUES (true, 'urban', 5, 30), (false, 'rural', 40, 70)) AS zones (southern, zone, low, top)
  ON southern = (latitude < 51.8)
"""

FUEL_USE = f"""
WITH legs AS (
    SELECT make, model, fuel_type, odometer::BIGINT - lag(odometer) OVER w AS driven,
           fuel_level - lag(fuel_level) OVER w AS rise
    FROM (SELECT * REPLACE (lower(trim(make, ' ')) AS make) FROM {records("vehicle_records")})
    WHERE {HAS_TICK} AND make || model || fuel_type || odometer IS NOT NULL AND fuel_level BETWEEN 0 AND 100
    WINDOW w AS ({BY_DEVICE})
    QUALIFY [make, model, fuel_type] = lag([make, model, fuel_type]) OVER w AND driven BETWEEN 0 AND 50)
SELECT make, model, fuel_type, count(*) FILTER (rise > 5) AS refills, count(*) FILTER (rise <= 5) AS driving_legs,
       sum(if(rise > 5, 0, driven))::BIGINT AS km, sum(if(rise > 5, 0, -rise)) AS fuel_used,
       100 * fuel_used / nullif(km, 0) AS per_100_km
FROM legs
GROUP BY make, model, fuel_type
"""

FLEET_TOTALS = f"""
SELECT depth, if(depth >= 1, coalesce(fuel_type, 'unknown'), 'all') AS fuel_type,
       if(depth >= 2, coalesce(lower(trim(make, ' ')), 'unknown'), 'all') AS make,
       if(depth >= 3, coalesce(model, 'unknown'), 'all') AS model,
       count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (engine_status = 'Idle') AS idle_readings, avg(speed) {_VALID_SPEED_FILTER} AS mean_speed
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM {records("vehicle_records")})
GROUP BY 1, 2, 3, 4
"""

MOVING_SPEEDS_PER_CELL = f"""
SELECT {cells(8)}, list(speed ORDER BY speed) AS speeds
FROM {located_records("vehicle_records")}
WHERE speed > 0 AND speed <= 300
GROUP BY 1, 2
"""
