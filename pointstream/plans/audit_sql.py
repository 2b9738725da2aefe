"""Reference SQL (DuckDB dialect) for audits and activity, over ``sensor_messages`` and ``sensor_points`` views."""

from __future__ import annotations

LOST_OFFSETS_SQL = """WITH landed AS (
  SELECT DISTINCT topic, "partition", "offset" FROM sensor_messages
), steps AS (
  SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap FROM landed
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS landed,
       coalesce(sum(gap), 0) AS lost, count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap
FROM steps GROUP BY "partition", topic"""

INGEST_LATENCY_SQL = """WITH writes AS (
  SELECT DISTINCT * FROM sensor_points WHERE measurement = 'iot_data'
), timed AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(floor((epoch_us(processed_time) - epoch_us(time)) / 1000.0) AS BIGINT) AS ms
  FROM writes
)
SELECT date, count(*) AS writes, count(*) FILTER (ms < 5000) AS within_promise,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM timed GROUP BY date"""

MOTION_SESSIONS_SQL = """WITH merged AS (
  SELECT location, device_id, time, arg_max(motion, (seq, motion)) FILTER (motion IS NOT NULL) AS motion
  FROM sensor_points WHERE measurement = 'iot_data' GROUP BY ALL
), steps AS (
  SELECT *, time - lag(time) OVER (PARTITION BY location ORDER BY time) > INTERVAL 15 MINUTE AS begins
  FROM merged WHERE motion = 1
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY location ORDER BY time) AS session FROM steps
)
SELECT location, min(time) AS start_time, max(time) AS end_time, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM numbered GROUP BY location, session"""
