"""DuckDB SQL equivalents of the publishing jobs' tick transformations."""

from __future__ import annotations

from milepost.plans.sql_parts import json_value, seconds, utc


def _rounded(expr: str, decimals: int) -> str:
    return f"printf('%.{decimals}f', {expr})::DOUBLE"


_TICKS = f"""(
    SELECT *, replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS wire_timestamp,
           printf('(%.6f, %.6f)', latitude, longitude) AS location,
           row_number() OVER (PARTITION BY device_id ORDER BY event_ts, tick_id) AS seq_no
    FROM (SELECT * REPLACE ({utc("event_ts")}) FROM device_ticks))"""

_JOURNEY_TICKS = f"""(
    SELECT *, min(seq_no) FILTER (latitude >= 52.3862 AND longitude <= -1.8904)
                  OVER (PARTITION BY device_id) AS arrival_no
    FROM {_TICKS})"""

# Deduplicated responses, with the parsed fields of successful ones and a ``usable`` flag.
PARSED_RESPONSES = f"""(
    SELECT *,
           {json_value("doc", "$.main.temp", "DOUBLE")} AS live_temperature,
           {json_value("doc", "$.wind.speed", "DOUBLE")} AS live_wind,
           {json_value("doc", "$.main.humidity", "INT")} AS live_humidity,
           {json_value("doc", "$.main.pressure", "INT")} AS live_pressure,
           {json_value("doc", "$.weather[0].main", "VARCHAR")} AS live_condition,
           {json_value("doc", "$.flowSegmentData.currentSpeed", "DOUBLE")} AS live_speed,
           {json_value("doc", "$.flowSegmentData.freeFlowSpeed", "DOUBLE")} AS live_free_flow,
           {json_value("doc", "$.flowSegmentData.confidence", "DOUBLE")} AS live_confidence,
           CASE provider
               WHEN 'weather' THEN live_temperature + live_wind + live_humidity + live_pressure IS NOT NULL
                                   AND live_condition IS NOT NULL
               WHEN 'traffic' THEN live_speed + live_free_flow + live_confidence IS NOT NULL
               WHEN 'places' THEN coalesce(json_array_length(doc, '$.elements'), 0) > 0 END AS usable
    FROM (SELECT DISTINCT *, if(http_status = 200 AND json_valid(body), body, NULL) AS doc FROM provider_responses))"""


def _with_live(provider: str) -> str:
    return f"{_TICKS} LEFT JOIN (SELECT * FROM {PARSED_RESPONSES} WHERE provider = '{provider}' AND usable) USING (tick_id)"


VEHICLE_GPS_FIELDS = f"""
SELECT tick_id, device_id, wire_timestamp, location, printf('%.6f,%.6f', latitude, longitude) AS coordinates,
       {_rounded("speed", 2)} AS speed, {_rounded("gps_speed", 2)} AS gps_speed,
       {_rounded("fuel_level", 1)} AS fuel_level, coalesce(vehicle_type, 'private') AS vehicle_type,
       direction, make, model, model_year, fuel_type, engine_status, odometer
FROM {_TICKS}
"""

TRAFFIC_FIELDS = f"""
SELECT tick_id, device_id, camera_id, location, 'camera_' || camera_id || '_' || wire_timestamp AS snapshot,
       if(usable, 'live', 'fallback') AS origin,
       CASE WHEN usable IS NULL THEN traffic_fallback.traffic_level
            WHEN live_speed < 0.5 * live_free_flow THEN 'HEAVY'
            WHEN live_speed < 0.8 * live_free_flow THEN 'MODERATE' ELSE 'LIGHT' END AS traffic_level,
       if(usable, live_speed, traffic_fallback.current_speed) AS current_speed,
       if(usable, live_free_flow, traffic_fallback.free_flow_speed) AS free_flow_speed,
       if(usable, live_confidence, traffic_fallback.confidence) AS confidence,
       if(usable, coalesce({json_value("doc", "$.flowSegmentData.roadClosure", "BOOLEAN")}, false),
          traffic_fallback.road_closure) AS road_closure
FROM {_with_live("traffic")}
"""

WEATHER_FIELDS = f"""
SELECT tick_id, device_id, location, if(usable, 'live', 'fallback') AS origin,
       if(usable, {_rounded("live_temperature", 1)}, weather_fallback.temperature) AS temperature,
       if(usable, live_condition, weather_fallback.weather_condition) AS weather_condition,
       weather_fallback.precipitation AS precipitation,
       if(usable, {_rounded("live_wind", 1)}, weather_fallback.wind_speed) AS wind_speed,
       if(usable, live_humidity, weather_fallback.humidity) AS humidity,
       weather_fallback.air_quality_index AS air_quality_index,
       if(usable, live_pressure, weather_fallback.pressure) AS pressure,
       if(usable, coalesce({json_value("doc", "$.visibility", "INT")}, 10000),
          weather_fallback.visibility) AS visibility
FROM {_with_live("weather")}
"""

EMERGENCY_FIELDS = f"""
SELECT tick_id, device_id, location, incident IS NOT NULL AS has_incident, incident.incident_id AS incident_id,
       if(has_incident, incident.incident_type, 'None') AS incident_type,
       if(has_incident, incident.incident_status, 'None') AS incident_status,
       if(has_incident, incident.incident_type || ' incident reported near ' || location,
          'No incidents reported') AS description,
       if(has_incident, len(nodes), NULL)::INT AS nearby_services,
       if(has_incident, list_sort(list_distinct(
           [coalesce(json_extract_string(node, '$.tags.amenity'), 'unknown') FOR node IN nodes])),
          NULL) AS service_types,
       if(usable, NULL, incident.severity) AS severity, if(usable, NULL, incident.response_time) AS response_time
FROM (SELECT *, json_extract(doc, '$.elements[*]') AS nodes FROM {_with_live("places")})
"""

TICKS_BEFORE_ARRIVAL = f"""
SELECT tick_id, device_id, event_ts, latitude, longitude, seq_no
FROM {_JOURNEY_TICKS}
WHERE arrival_no IS NULL OR seq_no < arrival_no
"""

JOURNEYS = f"""
SELECT device_id, bool_or(arrival_no IS NOT NULL) AS arrived, min(event_ts) AS start_ts,
       max(event_ts) FILTER (travelling) AS end_ts, {seconds("start_ts", "end_ts")} AS duration_s,
       count(*) FILTER (travelling) AS journey_ticks, count(*) FILTER (NOT travelling) AS ticks_after
FROM (SELECT *, arrival_no IS NULL OR seq_no <= arrival_no AS travelling FROM {_JOURNEY_TICKS})
GROUP BY device_id
"""

FALLBACK_RATES = f"""
SELECT provider, date_trunc('hour', event_ts) AS hour_start, count(*) AS ticks,
       count(*) FILTER (requested_ts IS NULL) AS no_call,
       count(*) FILTER (requested_ts IS NOT NULL AND http_status IS NULL) AS timed_out,
       count(*) FILTER (http_status <> 200) AS http_error,
       count(*) FILTER (http_status = 200 AND NOT usable) AS unusable, count(*) FILTER (usable) AS live,
       (ticks - live) / ticks AS fallback_share, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT tick_id, event_ts, unnest(['weather', 'traffic', 'places']) AS provider FROM {_TICKS})
LEFT JOIN {PARSED_RESPONSES} USING (tick_id, provider)
GROUP BY provider, hour_start
"""

_FALLBACK_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, {provider}_fallback.{name} - {live_expr} AS difference FROM {_with_live(provider)}
        WHERE {provider}_fallback.{name} BETWEEN {valid_range} AND {live_expr} BETWEEN {valid_range}"""
    for provider, name, live_expr, valid_range in (
        ("traffic", "current_speed", "live_speed", "0 AND 300"),
        ("traffic", "free_flow_speed", "live_free_flow", "0 AND 300"),
        ("weather", "temperature", _rounded("live_temperature", 1), "-60 AND 60"),
        ("weather", "wind_speed", _rounded("live_wind", 1), "0 AND 120"),
        ("weather", "humidity", "live_humidity", "0 AND 100"),
    )
)
FALLBACK_ERRORS = f"""
SELECT measure, count(*) AS ticks, avg(difference) AS bias, avg(abs(difference)) AS mean_error,
       max(abs(difference)) AS worst_error
FROM ({_FALLBACK_DIFFERENCES})
GROUP BY measure
"""
