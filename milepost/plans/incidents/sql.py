"""DuckDB SQL equivalents of the incident reports."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    GPS_FIXES,
    HAS_TICK,
    IS_REPORT,
    bucket,
    cells,
    km_between,
    located_records,
    records,
    seconds,
)

_SITES = (
    "(SELECT * FROM service_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"
)
_ONSETS = f"""(
    SELECT * FROM {located_records("emergency_records")} WHERE {IS_REPORT}
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_ts, record_id) = 1)"""

NEARBY_SERVICES = f"""
SELECT record_id, count(*)::INT AS nearby_services,
       list_sort(list(DISTINCT coalesce(amenity, 'unknown'))) AS service_types,
       min({km_between("v", "s")}) AS nearest_km
FROM {located_records("vehicle_records")} AS v JOIN {_SITES} AS s ON {km_between("v", "s")} <= 10
WHERE regexp_matches(amenity, 'hospital|police|fire_station') OR contains(emergency, 'yes')
GROUP BY record_id
"""

NEAREST_STATIONS = f"""
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY {km_between("e", "s")}, node_id))::INT AS rank_no,
       incident_id, amenity AS needed, node_id, {km_between("e", "s")} AS distance_km
FROM {located_records("emergency_records")} AS e JOIN {_SITES} AS s
  ON amenity = CASE incident_type WHEN 'Fire' THEN 'fire_station' WHEN 'Police' THEN 'police' ELSE 'hospital' END
WHERE has_incident AND incident_status = 'Active'
QUALIFY rank_no <= 3
"""

HOURLY_REPORTS = f"""
SELECT window_start, coalesce(incident_type, 'unknown') AS incident_type,
       coalesce(incident_status, 'unknown') AS incident_status, count(*) AS reports,
       count(DISTINCT incident_id) AS incidents, count(*) FILTER (severity = 'High') AS high_severity,
       1000 * count(*) / max(hour_records) AS per_1000_records
FROM (SELECT *, {bucket("1 hour")} AS window_start, count(*) OVER (PARTITION BY {bucket("1 hour")}) AS hour_records
      FROM {records("emergency_records")} WHERE event_ts IS NOT NULL)
WHERE has_incident
GROUP BY 1, 2, 3
"""

FOLLOWUPS = f"""
SELECT e.record_id, e.incident_id, e.device_id, e.event_ts, count(v.record_id) AS followups,
       min(speed) FILTER (speed BETWEEN 0 AND 300) AS min_speed,
       avg(speed) FILTER (speed BETWEEN 0 AND 300) AS mean_speed, min(v.event_ts) FILTER (speed = 0) AS first_stop_ts
FROM (SELECT * FROM {records("emergency_records")} WHERE has_incident AND {HAS_TICK}) AS e
LEFT JOIN {records("vehicle_records")} AS v
  ON v.device_id = e.device_id AND v.event_ts BETWEEN e.event_ts AND e.event_ts + INTERVAL 10 MINUTES
GROUP BY 1, 2, 3, 4
"""

WARNED_DEVICES = f"""
SELECT incident_id, g.device_id, min(g.event_ts) AS warned_ts, count(DISTINCT g.record_id) AS fixes,
       min({km_between("e", "g")}) AS closest_km
FROM (SELECT * FROM {located_records("emergency_records")} WHERE {IS_REPORT} AND incident_status = 'Active') AS e
JOIN {GPS_FIXES} AS g ON g.event_ts BETWEEN e.event_ts AND e.event_ts + INTERVAL 300 SECONDS
WHERE g.device_id <> e.device_id AND {km_between("e", "g")} <= 1
GROUP BY 1, 2
"""

RESOLUTION_TIMES = f"""
WITH incidents AS (
    SELECT coalesce(arg_min(incident_type, (event_ts, record_id)), 'unknown') AS incident_type,
           coalesce(arg_min(severity, (event_ts, record_id)), 'unknown') AS severity,
           arg_min(response_time, (event_ts, record_id)) AS response_time,
           {seconds("min(event_ts)", "min(event_ts) FILTER (incident_status = 'Resolved')")} AS resolve_s
    FROM {records("emergency_records")} WHERE {IS_REPORT} GROUP BY incident_id)
SELECT incident_type, severity, count(*) AS incidents, count(resolve_s) AS resolved,
       avg(response_time) AS mean_response_min, quantile_cont(resolve_s, 0.5) AS median_resolve_s,
       quantile_cont(resolve_s, 0.9) AS p90_resolve_s
FROM incidents
GROUP BY incident_type, severity
"""

TRAFFIC_IMPACT = f"""
WITH onsets AS {_ONSETS},
near AS (
    SELECT incident_id, current_speed, t.event_ts < e.event_ts AS earlier
    FROM onsets AS e JOIN {located_records("traffic_records")} AS t
      ON t.event_ts >= e.event_ts - INTERVAL 15 MINUTES AND t.event_ts < e.event_ts + INTERVAL 15 MINUTES
    WHERE current_speed BETWEEN 0 AND 300 AND {km_between("e", "t")} <= 1)
SELECT incident_id, event_ts AS onset_ts,
       count(*) FILTER (earlier) AS readings_before, avg(current_speed) FILTER (earlier) AS speed_before,
       count(*) FILTER (NOT earlier) AS readings_after, avg(current_speed) FILTER (NOT earlier) AS speed_after
FROM onsets LEFT JOIN near USING (incident_id)
GROUP BY 1, 2
"""


def _tick_labels(table: str, column: str) -> str:
    return f"""(
        SELECT device_id, event_ts,
               nullif(lower(trim(first({column} ORDER BY sent_ts, record_id), ' ')), '') AS {column}
        FROM {records(table)} GROUP BY device_id, event_ts)"""


RATES_BY_CONDITIONS = f"""
WITH emergency_ticks AS (
    SELECT device_id, event_ts, coalesce(bool_or(has_incident), false) AS incident
    FROM {records("emergency_records")} WHERE {HAS_TICK} GROUP BY device_id, event_ts)
SELECT coalesce(traffic_level, 'unknown') AS traffic_level,
       coalesce(weather_condition, 'unknown') AS weather_condition,
       count(*) AS ticks, count(*) FILTER (incident) AS incident_ticks, 1000 * incident_ticks / ticks AS per_1000,
       per_1000 / (SELECT nullif(1000 * avg(incident::INT), 0) FROM emergency_ticks) AS relative_risk
FROM emergency_ticks
LEFT JOIN {_tick_labels("traffic_records", "traffic_level")} USING (device_id, event_ts)
LEFT JOIN {_tick_labels("weather_records", "weather_condition")} USING (device_id, event_ts)
GROUP BY 1, 2
"""

HOTSPOTS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT * FROM (SELECT {cells(64)}, count(*) AS incidents FROM {_ONSETS} GROUP BY 1, 2)
    QUALIFY incidents >= 2 AND incidents >= avg(incidents) OVER ()),
reaches (own_y, own_x, own_incidents, y, x, n) AS (
    SELECT cell_y, cell_x, incidents, cell_y, cell_x, incidents FROM dense
    UNION
    SELECT own_y, own_x, own_incidents, cell_y, cell_x, incidents
    FROM reaches JOIN dense ON abs(cell_y - y) <= 1 AND abs(cell_x - x) <= 1)
SELECT own_y AS cell_y, own_x AS cell_x, own_incidents AS incidents,
       first(y ORDER BY y, x) AS spot_y, first(x ORDER BY y, x) AS spot_x,
       count(*) AS spot_cells, sum(n)::BIGINT AS spot_incidents
FROM reaches
GROUP BY 1, 2, 3
"""
