"""DuckDB SQL fragments shared by each domain's ``sql`` module.

The SQL favours simplicity, using windows over entire keys and all-pairs joins, and shares no logic
with the Spark jobs. It reads each table through a view of the same name. Timestamps are returned
as timezone-naive UTC, regardless of the connection's time zone.
"""

from __future__ import annotations

RECORD_TOPICS = (
    "('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')"
)
RECORD_TABLES = (
    "vehicle_records",
    "gps_records",
    "traffic_records",
    "weather_records",
    "emergency_records",
)

BY_DEVICE = "PARTITION BY device_id ORDER BY event_ts, record_id"
HAS_TICK = "device_id IS NOT NULL AND event_ts IS NOT NULL"
HAS_FLOW = "current_speed BETWEEN 0 AND 300 AND free_flow_speed > 0"
IS_REPORT = "has_incident AND incident_id IS NOT NULL AND event_ts IS NOT NULL"

_JSON_TYPES = {
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
}


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def records(table: str, distinct: bool = True) -> str:
    """Return a subquery for a record table, deduplicating resent records by default."""
    return f"(SELECT {'DISTINCT' if distinct else ''} * REPLACE ({utc('event_ts')}, {utc('sent_ts')}) FROM {table})"


def records_with_position(table: str) -> str:
    """Return a record subquery with ``well_formed``, plus ``latitude`` and ``longitude`` (null if invalid)."""
    return with_position(
        records(table), "coordinates" if table == "gps_records" else "location"
    )


def with_position(relation: str, column: str) -> str:
    pair_pattern = r" *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *"
    return rf"""(
        SELECT * EXCLUDE (numbers, valid),
               if(valid, numbers[1], NULL) AS latitude, if(valid, numbers[2], NULL) AS longitude
        FROM (
            SELECT *, regexp_full_match({column}, '{pair_pattern}|\({pair_pattern}\)') AS well_formed,
                   TRY_CAST(regexp_extract_all({column}, '-?[0-9.]+') AS DOUBLE[]) AS numbers,
                   well_formed AND abs(numbers[1]) <= 90 AND abs(numbers[2]) <= 180 AS valid
            FROM {relation}))"""


def located_records(table: str) -> str:
    return f"(SELECT * FROM {records_with_position(table)} WHERE latitude IS NOT NULL)"


def km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians(({lat_b}) - ({lat_a})) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians(({lon_b}) - ({lon_a})) / 2), 2))))"""


def km_between(a: str, b: str) -> str:
    return km(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")


def seconds(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def bucket(interval: str, ts: str = "event_ts") -> str:
    return f"time_bucket(INTERVAL '{interval}', {ts})"


def cells(cells_per_degree: int) -> str:
    return f"floor(latitude * {cells_per_degree})::INT AS cell_y, floor(longitude * {cells_per_degree})::INT AS cell_x"


def with_run_number(
    relation: str, same_run_condition: str, window: str = BY_DEVICE
) -> str:
    """Add a gaps-and-islands ``run`` number. ``same_run_condition`` compares a row with ``lag(...) OVER w``."""
    return f"""(
        SELECT *, count(*) FILTER (starts) OVER ({window} ROWS UNBOUNDED PRECEDING) AS run
        FROM (SELECT *, NOT coalesce({same_run_condition}, false) AS starts FROM {relation} WINDOW w AS ({window})))"""


def json_value(document: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the value at ``path``, or null if its JSON type is incompatible with ``sql_type``."""
    return f"""if(json_type({document}, '{path}') IN ({_JSON_TYPES[sql_type]}),
                  TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type}), NULL)"""


def wire_field(name: str, spark_type: str) -> str:
    """Return SQL that parses a field of ``doc`` according to the wire format."""
    text = f"json_extract_string(doc, '$.{name}')"
    if spark_type == "string":
        return text
    if spark_type == "array<string>":
        return f"if(json_type(doc, '$.{name}') = 'ARRAY', json_extract_string(doc, '$.{name}[*]'), NULL)"
    if spark_type == "timestamp":
        return rf"""CASE
            WHEN json_type(doc, '$.{name}') <> 'VARCHAR'
                THEN make_timestamp({json_value("doc", f"$.{name}", "BIGINT")} * 1000000)
            WHEN regexp_full_match({text}, '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9:]+)')
                THEN make_timestamp(epoch_us(TRY_CAST({text} AS TIMESTAMPTZ)))
            WHEN regexp_full_match({text}, '[0-9-]{{10}}T[0-9:.]+') THEN TRY_CAST({text} AS TIMESTAMP) END"""
    return json_value("doc", f"$.{name}", spark_type.upper())


# Messages from the five topics, with the payload decoded as ``text``, and as ``doc`` if it is a JSON object.
MESSAGES = f"""(
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
    FROM (SELECT * REPLACE ({utc("broker_ts")}), decode(msg_value) AS text FROM bus_messages)
    WHERE topic IN {RECORD_TOPICS})"""

# MESSAGES plus the three fields common to all records.
MESSAGES_WITH_IDS = f"""(
    SELECT *, {wire_field("id", "string")} AS record_id, {wire_field("deviceId", "string")} AS device_id,
           {wire_field("timestamp", "timestamp")} AS event_ts
    FROM {MESSAGES})"""

GPS_FIXES = f"(SELECT * FROM {located_records('gps_records')} WHERE {HAS_TICK})"
SECONDS_SINCE_PREVIOUS = seconds("lag(event_ts) OVER w", "event_ts")
