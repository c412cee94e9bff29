"""DuckDB reference queries for the output of the ingest jobs."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    MESSAGES,
    MESSAGES_WITH_IDS,
    bucket,
    wire_field,
    with_position,
)
from milepost.topics import EMERGENCY, GPS, TOPICS, TRAFFIC, VEHICLE, WEATHER, Topic


def _topic_records_query(topic: Topic) -> str:
    columns = ", ".join(
        f'{wire_field(field.wire, field.type)} AS "{field.wire}"'
        for field in topic.declared
    )
    return f"SELECT {columns} FROM {MESSAGES} WHERE topic = '{topic.name}'"


LANDED_VEHICLE_RECORDS = _topic_records_query(VEHICLE)
LANDED_GPS_RECORDS = _topic_records_query(GPS)
LANDED_TRAFFIC_RECORDS = _topic_records_query(TRAFFIC)
LANDED_WEATHER_RECORDS = _topic_records_query(WEATHER)
LANDED_EMERGENCY_RECORDS = _topic_records_query(EMERGENCY)

LANDED_PER_TOPIC = f"""
SELECT topic, count(msg_offset) AS landed_rows, count(msg_offset) - count(record_id) AS rows_without_id,
       count(DISTINCT record_id) AS distinct_ids, count(DISTINCT device_id) AS distinct_devices,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, field_count
FROM (VALUES ('vehicle_data', 10), ('gps_data', 6), ('traffic_data', 6), ('weather_data', 10), ('emergency_data', 8))
     AS topics (topic, field_count)
LEFT JOIN {MESSAGES_WITH_IDS} USING (topic)
GROUP BY topic, field_count
"""

_UNDECLARED = ", ".join(
    f"if(topic = '{topic.name}', {wire_field(field.wire, field.type)}, NULL) AS {field.wire}"
    for topic in TOPICS
    for field in topic.fields
    if not field.declared
)
UNDECLARED_FIELDS = f"SELECT topic, partition_no, msg_offset, record_id AS id, {_UNDECLARED} FROM {MESSAGES_WITH_IDS}"

_HAS_TYPE_MISMATCH = " OR ".join(
    f"""(topic = '{topic.name}' AND json_type(doc, '$.{field.wire}') <> 'NULL'
         AND {wire_field(field.wire, field.type)} IS NULL)"""
    for topic in TOPICS
    for field in topic.declared
)
MESSAGE_VALIDATION_RESULTS = rf"""
SELECT topic, partition_no, msg_offset,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type'
            WHEN record_id IS NULL OR device_id IS NULL OR event_ts IS NULL THEN 'missing_field'
            ELSE 'accepted' END AS verdict,
       record_id, coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM {MESSAGES_WITH_IDS}
"""

DEDUPLICATED_MESSAGES = f"""
SELECT topic, record_id, device_id, event_ts, partition_no, msg_offset
FROM {MESSAGES_WITH_IDS}
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY broker_ts, partition_no, msg_offset) = 1
"""

LANDED_RECORDS = f"""
SELECT replace(topic, '_data', '_records') AS table_name, record_id, device_id, event_ts, broker_ts AS sent_ts
FROM {MESSAGES_WITH_IDS}
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY broker_ts, partition_no, msg_offset) = 1
"""

_VEHICLE_READINGS = f"""(
    SELECT record_id, event_ts, {wire_field("location", "string")} AS location,
           {wire_field("speed", "double")} AS speed, broker_ts, partition_no, msg_offset
    FROM {MESSAGES_WITH_IDS}
    WHERE topic = 'vehicle_data' AND record_id IS NOT NULL AND event_ts <= broker_ts + INTERVAL 2 MINUTES)"""

# Assumes all messages are read in a single micro-batch, so there is no late data.
CLOSED_ZONE_WINDOWS = f"""
WITH readings AS (
    SELECT event_ts, if(latitude < 51.8, 'urban', 'rural') AS zone, speed
    FROM {with_position(_VEHICLE_READINGS, "location")} WHERE latitude IS NOT NULL AND speed BETWEEN 0 AND 300
    QUALIFY row_number() OVER (
        PARTITION BY record_id, {bucket("5 minutes")} ORDER BY broker_ts, partition_no, msg_offset) = 1)
SELECT {bucket("5 minutes")} AS window_start, zone, count(*) AS readings, avg(speed) AS mean_speed,
       max(speed) AS max_speed
FROM readings
GROUP BY window_start, zone
HAVING window_start + INTERVAL 5 MINUTES <= (SELECT max(event_ts) - INTERVAL 2 MINUTES FROM readings)
"""

# Omits the batch count, which depends on how messages are split into micro-batches.
PARTITION_PROGRESS = f"""
SELECT topic, partition_no, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(max(event_ts)) OVER (PARTITION BY topic) - INTERVAL 2 MINUTES AS watermark_ts
FROM {MESSAGES_WITH_IDS}
GROUP BY topic, partition_no
"""

EXACT_DEVICE_MESSAGES = f"""
SELECT topic, device_id, count(*) AS messages, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages
FROM {MESSAGES_WITH_IDS}
WHERE device_id IS NOT NULL
GROUP BY topic, device_id
"""
