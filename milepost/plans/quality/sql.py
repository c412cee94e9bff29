"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    HAS_TICK,
    MESSAGES,
    MESSAGES_WITH_IDS,
    RECORD_TABLES,
    records_with_position,
    records,
    seconds,
    utc,
)
from milepost.topics import TOPICS

_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, record_id, device_id, event_ts, sent_ts FROM {records(table)}"
    for table in RECORD_TABLES
)

OFFSET_GAPS = f"""
SELECT topic, partition_no, msg_offset + 1 AS first_missing, lead(msg_offset) OVER w - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, broker_ts AS before_ts, lead(broker_ts) OVER w AS after_ts
FROM (SELECT * REPLACE ({utc("broker_ts")}) FROM bus_messages)
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
"""

_DECLARED_FIELDS = ", ".join(
    f"'{topic.name}/{field.wire}'" for topic in TOPICS for field in topic.declared
)
FIELD_USAGE = f"""
WITH objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS used FROM {MESSAGES} WHERE doc IS NOT NULL),
members AS (
    SELECT topic, broker_ts, used, member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
    FROM objects, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset, member.key ORDER BY member.id DESC) = 1)
SELECT topic, field_name, json_type, count(*) AS messages, count(*) / max(used) AS share,
       min(broker_ts) AS first_seen_ts, (topic || '/' || field_name) IN ({_DECLARED_FIELDS}) AS declared
FROM members
GROUP BY topic, field_name, json_type
"""

OUT_OF_ORDER_STATS = f"""
WITH lags AS (
    SELECT topic, partition_no,
           if(event_ts IS NULL, NULL, greatest({seconds("event_ts", "max(event_ts) OVER earlier")}, 0)) AS lag_s
    FROM {MESSAGES_WITH_IDS}
    WINDOW earlier AS (
        PARTITION BY topic, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT topic, partition_no, count(*) AS messages, count(*) - count(lag_s) AS untimed,
       count(*) FILTER (lag_s > 0) AS out_of_order, count(*) FILTER (lag_s > 120) AS late,
       count(*) FILTER (lag_s > 3600) AS over_an_hour, max(lag_s) AS max_lag_s
FROM lags
GROUP BY topic, partition_no
"""

DELIVERY_DELAYS = f"""
SELECT table_name, sent_ts::DATE AS sent_date, count(*) AS records, count(*) FILTER (delay < 0) AS clock_ahead,
       count(*) FILTER (delay > 120) AS over_two_minutes, quantile_cont(delay, 0.5) AS median_s,
       quantile_cont(delay, 0.99) AS p99_s, max(delay) AS max_s
FROM (SELECT *, {seconds("event_ts", "sent_ts")} AS delay FROM ({_ALL_RECORDS}) WHERE event_ts IS NOT NULL)
GROUP BY table_name, sent_date
"""

_INVALID_VALUE_RULES = [
    *((table, "device_id", "trim(device_id, ' ') = ''") for table in RECORD_TABLES),
    *(
        (table, "event_ts", f"abs({seconds('event_ts', 'sent_ts')}) > 86400")
        for table in RECORD_TABLES
    ),
    *(
        (
            table,
            "coordinates" if table == "gps_records" else "location",
            "latitude IS NULL",
        )
        for table in RECORD_TABLES
    ),
    ("vehicle_records", "speed", "speed NOT BETWEEN 0 AND 300"),
    ("gps_records", "speed", "speed NOT BETWEEN 0 AND 300"),
    ("vehicle_records", "fuel_level", "fuel_level NOT BETWEEN 0 AND 100"),
    ("traffic_records", "current_speed", "current_speed NOT BETWEEN 0 AND 300"),
    ("weather_records", "temperature", "temperature NOT BETWEEN -60 AND 60"),
    ("weather_records", "humidity", "humidity NOT BETWEEN 0 AND 100"),
]
COLUMN_QUALITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS records,
               count(*) - count({column}) AS null_values, count({column}) FILTER ({is_invalid}) AS invalid_values,
               records - null_values - invalid_values AS good_values
        FROM {records_with_position(table)}"""
    for table, column, is_invalid in _INVALID_VALUE_RULES
)

LEVEL_AGREEMENT = f"""
WITH levels AS (
    SELECT camera_id, upper(trim(traffic_level, ' ')) AS level,
           if(level IN ('HEAVY', 'MODERATE', 'LIGHT'), level, 'UNKNOWN') AS reported_level,
           CASE WHEN current_speed IS NULL OR free_flow_speed IS NULL THEN 'UNKNOWN'
                WHEN current_speed < 0.5 * free_flow_speed THEN 'HEAVY'
                WHEN current_speed < 0.8 * free_flow_speed THEN 'MODERATE' ELSE 'LIGHT' END AS derived_level
    FROM {records("traffic_records")})
SELECT reported_level, derived_level, count(*) AS records, count(DISTINCT camera_id) AS cameras,
       count(*) / sum(count(*)) OVER (PARTITION BY reported_level) AS share
FROM levels
GROUP BY reported_level, derived_level
"""

POSITION_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, record_id,
               CASE WHEN well_formed IS NULL THEN 'missing' WHEN NOT well_formed THEN 'malformed'
                    WHEN latitude IS NULL THEN 'out_of_range' ELSE 'valid' END AS verdict,
               latitude, longitude
        FROM {records_with_position(table)}"""
    for table in ("vehicle_records", "gps_records")
)


def _first_sent_records(table: str) -> str:
    return f"""(SELECT * FROM {records(table)}
                QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY sent_ts, record_id) = 1)"""


WIDE_TICKS = f"""
SELECT device_id, event_ts, streams, v.location, v.speed, v.fuel_level, g.speed AS gps_speed,
       camera_id, traffic_level, current_speed, temperature, weather_condition, air_quality_index,
       has_incident, incident_id
FROM (SELECT device_id, event_ts, count(DISTINCT table_name)::INT AS streams
      FROM ({_ALL_RECORDS}) WHERE {HAS_TICK} GROUP BY device_id, event_ts)
LEFT JOIN {_first_sent_records("vehicle_records")} AS v USING (device_id, event_ts)
LEFT JOIN {_first_sent_records("gps_records")} AS g USING (device_id, event_ts)
LEFT JOIN {_first_sent_records("traffic_records")} AS t USING (device_id, event_ts)
LEFT JOIN {_first_sent_records("weather_records")} AS w USING (device_id, event_ts)
LEFT JOIN {_first_sent_records("emergency_records")} AS e USING (device_id, event_ts)
"""

_MISSING_COUNTS = ", ".join(
    f"count(*) FILTER (NOT list_contains(found_in, '{table}')) AS no_{table.removesuffix('_records')}"
    for table in RECORD_TABLES
)
TICK_COMPLETENESS = f"""
SELECT device_id, event_ts::DATE AS event_date, count(*) AS ticks, count(*) FILTER (len(found_in) = 5) AS complete,
       {_MISSING_COUNTS}, count(*) FILTER (issues > len(found_in)) AS reissued
FROM (SELECT device_id, event_ts, list(DISTINCT table_name) AS found_in, count(*) AS issues
      FROM ({_ALL_RECORDS}) WHERE {HAS_TICK} GROUP BY device_id, event_ts)
GROUP BY device_id, event_date
"""

RESENDS = f"""
SELECT topic, count(*) AS records, count(*) FILTER (sent > 1) AS resent, sum(sent - 1)::BIGINT AS copies,
       count(*) FILTER (contents > 1) AS conflicting, max(wait_s) AS max_wait_s
FROM (
    SELECT topic, count(*) AS sent, count(DISTINCT msg_value) AS contents,
           {seconds("min(broker_ts)", "max(broker_ts)")} AS wait_s
    FROM {MESSAGES_WITH_IDS} WHERE record_id IS NOT NULL GROUP BY topic, record_id)
GROUP BY topic
"""

DEVICE_CLOCK_SKEW = f"""
SELECT device_id, count(*) AS records, count(*) FILTER (event_ts > sent_ts) AS ahead,
       count(*) FILTER (event_ts < sent_ts - INTERVAL 1 DAY) AS "reset",
       greatest(max({seconds("sent_ts", "event_ts")}), 0) AS max_lead_s,
       max(sent_ts) FILTER (event_ts NOT BETWEEN sent_ts - INTERVAL 1 DAY AND sent_ts) AS last_wrong_ts,
       CASE WHEN ahead > 0 THEN 'fast' WHEN "reset" > 0 THEN 'reset' ELSE 'sound' END AS verdict
FROM {records("vehicle_records")}
WHERE {HAS_TICK}
GROUP BY device_id
"""
