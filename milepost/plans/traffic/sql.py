"""DuckDB SQL implementations of the traffic reports."""

from __future__ import annotations

from milepost.plans.sql_parts import (
    BY_DEVICE,
    GPS_FIXES,
    HAS_FLOW,
    HAS_TICK,
    SECONDS_SINCE_PREVIOUS,
    bucket,
    cells,
    km,
    located_records,
    records,
    with_run_number,
    seconds,
)

_CAMERA_RECORDS = f"(SELECT * FROM {records('traffic_records')} WHERE camera_id IS NOT NULL AND event_ts IS NOT NULL)"
_CAMERA_WINDOW_SPEC = "PARTITION BY camera_id ORDER BY event_ts, record_id"
_HEAVY_READING_COUNT = "count(*) FILTER (current_speed < 0.5 * free_flow_speed)"

CAMERA_WINDOWS = f"""
SELECT camera_id, {bucket("5 minutes")} AS window_start, count(*) AS readings,
       count(*) FILTER (trim(traffic_level, ' ') ILIKE 'heavy') AS heavy,
       count(*) FILTER (trim(traffic_level, ' ') ILIKE 'moderate') AS moderate,
       count(*) FILTER (trim(traffic_level, ' ') ILIKE 'light') AS light,
       count(*) FILTER (road_closure) AS closure_reports,
       avg(current_speed) FILTER (current_speed BETWEEN 0 AND 300) AS mean_speed,
       min(current_speed) FILTER (current_speed BETWEEN 0 AND 300) AS min_speed
FROM {_CAMERA_RECORDS}
GROUP BY camera_id, window_start
"""

JAM_EPISODES = f"""
WITH jammed AS (
    SELECT camera_id, {bucket("5 minutes")} AS window_start, count(*) AS n, sum(current_speed) AS speed_sum
    FROM {_CAMERA_RECORDS} WHERE {HAS_FLOW} GROUP BY camera_id, window_start HAVING 2 * {_HEAVY_READING_COUNT} > count(*)),
numbered AS (
    SELECT *, epoch(window_start) - 300 * row_number() OVER (PARTITION BY camera_id ORDER BY window_start) AS run
    FROM jammed)
SELECT camera_id, min(window_start) AS start_ts, max(window_start) + INTERVAL 5 MINUTES AS end_ts,
       sum(n)::BIGINT AS readings, sum(speed_sum) / sum(n) AS mean_speed
FROM numbered
GROUP BY camera_id, run
HAVING count(*) >= 2
"""

MOST_CONGESTED_CAMERAS = f"""
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY heavy_share DESC, heavy_readings DESC, camera_id))::INT
           AS rank_no,
       camera_id, readings, heavy_readings, heavy_share, mean_ratio
FROM (
    SELECT camera_id, event_ts::DATE AS event_date, count(*) AS readings, {_HEAVY_READING_COUNT} AS heavy_readings,
           heavy_readings / readings AS heavy_share, avg(current_speed / free_flow_speed) AS mean_ratio
    FROM {_CAMERA_RECORDS} WHERE {HAS_FLOW} GROUP BY camera_id, event_date)
WHERE readings >= 10 AND heavy_readings >= 1
QUALIFY rank_no <= 10
"""

_CLOSURE_FLAGS = f"""(
    SELECT *, lead(event_ts) OVER ({_CAMERA_WINDOW_SPEC}) AS next_ts FROM {_CAMERA_RECORDS} WHERE road_closure IS NOT NULL)"""
CLOSURE_PERIODS = f"""
SELECT first(record_id ORDER BY event_ts, record_id) AS first_record_id, camera_id, min(event_ts) AS closed_ts,
       max(event_ts) AS last_report_ts, last(next_ts ORDER BY event_ts, record_id) AS reopened_ts,
       count(*) AS reports, count(DISTINCT device_id) AS devices
FROM {with_run_number(_CLOSURE_FLAGS, "road_closure AND lag(road_closure) OVER w", _CAMERA_WINDOW_SPEC)}
WHERE road_closure
GROUP BY camera_id, run
"""

SPEED_ANOMALIES = f"""
WITH readings AS (SELECT * FROM {_CAMERA_RECORDS} WHERE current_speed BETWEEN 0 AND 300)
SELECT r.record_id, r.camera_id, r.event_ts, r.current_speed, count(*) AS baseline_readings,
       avg(b.current_speed) AS baseline_mean, stddev_samp(b.current_speed) AS baseline_sd,
       (r.current_speed - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM readings AS r JOIN readings AS b
  ON b.camera_id = r.camera_id AND b.event_ts >= r.event_ts - INTERVAL 24 HOURS AND b.event_ts < r.event_ts
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 10 AND min(b.current_speed) < max(b.current_speed) AND z_score < -3
"""

EXACT_CAMERA_REACH = f"""
WITH seen AS (SELECT DISTINCT camera_id, event_ts::DATE AS day, device_id FROM {_CAMERA_RECORDS} WHERE {HAS_TICK})
SELECT days.camera_id, days.day AS event_date, count(DISTINCT seen.day)::INT AS days_covered,
       count(DISTINCT device_id) AS devices
FROM (SELECT DISTINCT camera_id, day FROM seen) AS days
JOIN seen ON seen.camera_id = days.camera_id AND seen.day BETWEEN days.day - 2 AND days.day
GROUP BY 1, 2
"""

DELAY_PROFILES = f"""
SELECT camera_id, if(isodow(event_ts) >= 6, 'weekend', 'weekday') AS day_kind, hour(event_ts)::INT AS hour_of_day,
       count(*) AS readings, count(*) FILTER (current_speed = 0) AS standstills, avg(delay) AS mean_index,
       quantile_cont(delay, 0.5) AS median_index, quantile_cont(delay, 0.95) AS p95_index
FROM (SELECT *, free_flow_speed / nullif(current_speed, 0) AS delay FROM {_CAMERA_RECORDS} WHERE {HAS_FLOW})
GROUP BY 1, 2, 3
"""

_IS_SAME_PASS = f"camera_id = lag(camera_id) OVER w AND {SECONDS_SINCE_PREVIOUS} <= 600"
CROSSING_TIMES = f"""
WITH passes AS (
    SELECT device_id, run, camera_id, min(event_ts) AS entered, max(event_ts) AS last_seen
    FROM {with_run_number(f"(SELECT * FROM {_CAMERA_RECORDS} WHERE {HAS_TICK})", _IS_SAME_PASS)}
    GROUP BY device_id, run, camera_id),
crossings AS (
    SELECT a.device_id, a.camera_id AS from_camera, b.camera_id AS to_camera, {seconds("a.entered", "b.entered")} AS s
    FROM passes AS a JOIN passes AS b ON b.device_id = a.device_id AND b.run = a.run + 1
    WHERE {seconds("a.last_seen", "b.entered")} <= 600)
SELECT from_camera, to_camera, count(*) AS crossings, count(DISTINCT device_id) AS devices,
       quantile_cont(s, 0.5) AS median_s, quantile_cont(s, 0.9) AS p90_s
FROM crossings
GROUP BY from_camera, to_camera
HAVING devices >= 2
"""


def _build_road_links_sql(condition: str) -> str:
    return f"""
    SELECT from_y, from_x, cell_y AS to_y, cell_x AS to_x, count(*) AS moves, avg(speed) AS mean_speed
    FROM (
        SELECT *, lag(cell_y) OVER w AS from_y, lag(cell_x) OVER w AS from_x, {SECONDS_SINCE_PREVIOUS} AS gap_s
        FROM (SELECT *, {cells(64)} FROM {GPS_FIXES} WHERE {condition}) WINDOW w AS ({BY_DEVICE}))
    WHERE gap_s <= 120 AND greatest(abs(cell_y - from_y), abs(cell_x - from_x)) = 1
    GROUP BY 1, 2, 3, 4"""


_LINKED_CELLS = "SELECT from_y AS cell_y, from_x AS cell_x FROM links UNION SELECT to_y, to_x FROM links"

# PageRank by power iteration, redistributing the rank of dangling nodes in every iteration.
FLOW_RANKS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_build_road_links_sql("true")}),
road_cells AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n,
           (SELECT coalesce(sum(moves), 0) FROM links WHERE to_y = cell_y AND to_x = cell_x)::BIGINT AS moves_in,
           (SELECT coalesce(sum(moves), 0) FROM links WHERE from_y = cell_y AND from_x = cell_x)::BIGINT AS moves_out
    FROM ({_LINKED_CELLS})),
walk (step, cell_y, cell_x, moves_in, moves_out, score) AS (
    SELECT 0, cell_y, cell_x, moves_in, moves_out, 1 / n FROM road_cells
    UNION ALL
    SELECT step + 1, cell_y, cell_x, moves_in, moves_out, followed + (1 - sum(followed) OVER ()) / count(*) OVER ()
    FROM (
        SELECT here.step, here.cell_y, here.cell_x, here.moves_in, here.moves_out,
               coalesce(sum(0.85 * source.score * moves / source.moves_out), 0) AS followed
        FROM walk AS here
        LEFT JOIN links ON to_y = here.cell_y AND to_x = here.cell_x
        LEFT JOIN walk AS source ON source.cell_y = from_y AND source.cell_x = from_x
        WHERE here.step < 200
        GROUP BY 1, 2, 3, 4, 5))
SELECT cell_y, cell_x, moves_in, moves_out, score FROM walk WHERE step = 200
"""

_LINK_KM = km(
    "(from_y + 0.5) / 64",
    "(from_x + 0.5) / 64",
    "(to_y + 0.5) / 64",
    "(to_x + 0.5) / 64",
)
DRIVING_TIMES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, {_LINK_KM} / mean_speed * 3600 AS link_s FROM ({_build_road_links_sql("speed BETWEEN 1 AND 300")})),
road_cells AS MATERIALIZED (SELECT * FROM ({_LINKED_CELLS})),
best (cell_y, cell_x, travel_s) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, 0::DOUBLE FROM road_cells
    WHERE (cell_y + 0.5) / 64 >= 52.3862 AND (cell_x + 0.5) / 64 <= -1.8904
    UNION ALL
    SELECT from_y, from_x, min(onward.travel_s + link_s)
    FROM best AS onward JOIN links ON to_y = onward.cell_y AND to_x = onward.cell_x
    LEFT JOIN recurring.best AS known ON known.cell_y = from_y AND known.cell_x = from_x
    WHERE known.travel_s IS NULL OR onward.travel_s + link_s < known.travel_s
    GROUP BY from_y, from_x)
SELECT cell_y, cell_x, travel_s FROM road_cells LEFT JOIN best USING (cell_y, cell_x)
"""

JAM_REGIONS = f"""
WITH RECURSIVE jammed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY quarter, cell_y, cell_x) AS block
    FROM (
        SELECT {bucket("15 minutes")} AS quarter, {cells(64)}, count(*) AS n
        FROM {located_records("traffic_records")} WHERE event_ts IS NOT NULL AND {HAS_FLOW}
        GROUP BY 1, 2, 3 HAVING 2 * {_HEAVY_READING_COUNT} > count(*))),
touching AS MATERIALIZED (
    SELECT a.block AS one, b.block AS other FROM jammed AS a JOIN jammed AS b
      ON b.quarter BETWEEN a.quarter - INTERVAL 15 MINUTES AND a.quarter + INTERVAL 15 MINUTES
     AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1),
reaches (block, other) AS (
    SELECT block, block FROM jammed
    UNION
    SELECT block, touching.other FROM reaches JOIN touching ON one = reaches.other)
SELECT head.quarter AS start_ts, head.cell_y AS first_y, head.cell_x AS first_x,
       max(part.quarter) + INTERVAL 15 MINUTES AS end_ts, count(*) AS blocks,
       count(DISTINCT (part.cell_y, part.cell_x)) AS cells, sum(part.n)::BIGINT AS readings
FROM (SELECT block, min(other) AS leader FROM reaches GROUP BY block)
JOIN jammed AS part USING (block) JOIN jammed AS head ON head.block = leader
GROUP BY 1, 2, 3
"""
