"""DuckDB SQL queries for the weather and air quality reports."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    HAS_FLOW,
    HAS_TICK,
    bucket,
    cells,
    located_records,
    records,
    with_run_number,
)

_VALID_AIR_QUALITY_RECORDS = f"{located_records('weather_records')} WHERE event_ts IS NOT NULL AND air_quality_index BETWEEN 0 AND 500"
_VALID_TEMPERATURE_FILTER = "FILTER (temperature BETWEEN -60 AND 60)"
_CELL_WINDOW_SPEC = "PARTITION BY cell_y, cell_x ORDER BY event_ts, record_id"

WEATHER_WINDOWS = f"""
SELECT {cells(8)}, {bucket("1 hour")} AS window_start, count(*) AS readings,
       avg(temperature) {_VALID_TEMPERATURE_FILTER} AS mean_temperature,
       min(temperature) {_VALID_TEMPERATURE_FILTER} AS min_temperature,
       max(temperature) {_VALID_TEMPERATURE_FILTER} AS max_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity, max(wind_speed) AS max_wind,
       avg(air_quality_index) FILTER (air_quality_index BETWEEN 0 AND 500) AS mean_air_quality
FROM {located_records("weather_records")}
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

SPEEDS_BY_WEATHER = f"""
WITH matched AS (
    SELECT if(latitude < 51.8, 'urban', 'rural') AS zone, speed, w.event_ts < v.event_ts AS older,
           coalesce(lower(trim(weather_condition, ' ')), 'unknown') AS weather_condition
    FROM (SELECT * FROM {located_records("vehicle_records")} WHERE {HAS_TICK} AND speed BETWEEN 0 AND 300) AS v
    LEFT JOIN (SELECT * FROM {records("weather_records")} WHERE trim(weather_condition, ' ') <> '') AS w
      ON w.device_id = v.device_id AND w.event_ts BETWEEN v.event_ts - INTERVAL 600 SECONDS AND v.event_ts
    QUALIFY row_number() OVER (PARTITION BY v.record_id ORDER BY w.event_ts DESC, w.record_id DESC) = 1)
SELECT zone, weather_condition, count(*) AS readings, count(*) FILTER (older) AS carried_over,
       avg(speed) AS mean_speed, avg(speed) / nullif(max(zone_mean), 0) AS speed_ratio
FROM (SELECT *, avg(speed) OVER (PARTITION BY zone) AS zone_mean FROM matched)
GROUP BY zone, weather_condition
"""

THERMOMETER_OFFSETS = f"""
WITH means AS (
    SELECT {cells(1)}, {bucket("1 hour")} AS hour_start, device_id, avg(temperature) AS mean
    FROM {located_records("weather_records")} WHERE {HAS_TICK} AND temperature BETWEEN -60 AND 60 GROUP BY 1, 2, 3, 4),
offsets AS (
    SELECT device_id, mean - median(mean) OVER place AS difference
    FROM means WINDOW place AS (PARTITION BY cell_y, cell_x, hour_start) QUALIFY count(*) OVER place >= 3)
SELECT device_id, count(*) AS comparisons, avg(difference) AS mean_offset, max(abs(difference)) AS worst_offset,
       abs(avg(difference)) > 3 AS suspect
FROM offsets
GROUP BY device_id
"""

ROLLING_AIR_QUALITY = f"""
SELECT *, (count(*) OVER past_day)::INT AS hours_covered, avg(hour_mean) OVER past_day AS day_mean,
       max(hour_mean) OVER past_day AS day_peak
FROM (SELECT {cells(16)}, {bucket("1 hour")} AS hour_start, count(*) AS readings, avg(air_quality_index) AS hour_mean
      FROM {_VALID_AIR_QUALITY_RECORDS} GROUP BY 1, 2, 3)
WINDOW past_day AS (PARTITION BY cell_y, cell_x ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
"""

INTERPOLATED_DAILY_AIR_QUALITY = f"""
WITH means AS (
    SELECT event_ts::DATE AS event_date, {cells(64)}, avg(air_quality_index) AS mean FROM {_VALID_AIR_QUALITY_RECORDS} GROUP BY 1, 2, 3),
spread AS (
    SELECT event_date, (cell_y + dy)::INT AS cell_y, (cell_x + dx)::INT AS cell_x, mean,
           1 / nullif(dy * dy + dx * dx, 0) AS weight
    FROM means, range(-2, 3) AS ys (dy), range(-2, 3) AS xs (dx))
SELECT event_date, cell_y, cell_x, bool_or(weight IS NULL) AS measured, count(*)::INT AS sources,
       if(measured, max(mean) FILTER (weight IS NULL), sum(mean * weight) / sum(weight)) AS air_quality
FROM spread
GROUP BY event_date, cell_y, cell_x
"""

AIR_QUALITY_CONGESTION_REGRESSION = f"""
SELECT camera_id, count(*) AS pairs, avg(y) AS mean_air_quality,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS slope
FROM (
    SELECT camera_id, 1 - current_speed / free_flow_speed AS x, air_quality_index AS y
    FROM {records("traffic_records")} JOIN {records("weather_records")} USING (device_id, event_ts)
    WHERE camera_id IS NOT NULL AND {HAS_FLOW} AND air_quality_index BETWEEN 0 AND 500)
GROUP BY camera_id
HAVING count(*) >= 10
"""

_ALERT_STATES = f"""(
    SELECT *, lead(event_ts) OVER w AS next_ts,
           coalesce(last_value(decision IGNORE NULLS) OVER w, false) AS alerting
    FROM (
        SELECT *, {cells(16)},
               CASE WHEN air_quality_index >= 100 THEN true WHEN air_quality_index < 80 THEN false END AS decision
        FROM {_VALID_AIR_QUALITY_RECORDS})
    WINDOW w AS ({_CELL_WINDOW_SPEC}))"""
AIR_QUALITY_ALERTS = f"""
SELECT first(record_id ORDER BY event_ts, record_id) AS record_id, cell_y, cell_x, min(event_ts) AS raised_ts,
       last(next_ts ORDER BY event_ts, record_id) AS cleared_ts, count(*) AS readings,
       max(air_quality_index) AS peak_index
FROM {with_run_number(_ALERT_STATES, "alerting = lag(alerting) OVER w", _CELL_WINDOW_SPEC)}
WHERE alerting
GROUP BY cell_y, cell_x, run
"""
