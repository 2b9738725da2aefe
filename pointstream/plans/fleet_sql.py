"""Reference SQL (DuckDB dialect) for the fleet jobs, over a ``sensor_points`` view."""

from __future__ import annotations

from pointstream.plans.dashboard_sql import (
    BAND_CASE,
    QUARTER_HOUR_US,
    REPORT_END,
    REPORT_START,
    merged_points_cte,
    series_sql,
)

DEVICE_LAST_SEEN_SQL = """WITH merged AS (
  SELECT DISTINCT device_id, location, time FROM sensor_points WHERE measurement = 'iot_data'
)
SELECT device_id, min(time) AS first_time, max(time) AS last_time, count(*) AS points,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-11-03 00:00:00+00') - epoch_us(max(time))) / 60000000.0) AS BIGINT)
         AS silent_minutes
FROM merged GROUP BY device_id"""

DEVICE_GAPS_SQL = f"""WITH devices AS (
  SELECT DISTINCT device_id FROM sensor_points WHERE measurement = 'iot_data'
), grid AS (
  SELECT range AS b
  FROM range(epoch_us(TIMESTAMPTZ '{REPORT_START}+00') // {QUARTER_HOUR_US},
             epoch_us(TIMESTAMPTZ '{REPORT_END}+00') // {QUARTER_HOUR_US} + 1)
), occupied AS (
  SELECT DISTINCT device_id, epoch_us(time) // {QUARTER_HOUR_US} AS b
  FROM sensor_points
  WHERE measurement = 'iot_data'
    AND time BETWEEN TIMESTAMPTZ '{REPORT_START}+00' AND TIMESTAMPTZ '{REPORT_END}+00'
), cells AS (
  SELECT d.device_id, g.b, o.b IS NULL AS empty
  FROM devices d CROSS JOIN grid g
  LEFT JOIN occupied o ON o.device_id = d.device_id AND o.b = g.b
), runs AS (
  SELECT device_id, b, empty,
         b - row_number() OVER (PARTITION BY device_id, empty ORDER BY b) AS run
  FROM cells
)
SELECT device_id,
       CAST((SELECT count(*) FROM grid) AS BIGINT) AS buckets,
       CAST(count(*) FILTER (WHERE empty) AS BIGINT) AS empty_buckets,
       CAST(coalesce(max(n) FILTER (WHERE empty), 0) AS BIGINT) AS longest_gap
FROM (SELECT device_id, empty, run, count(*) OVER (PARTITION BY device_id, empty, run) AS n FROM runs)
GROUP BY device_id"""

DEVICE_BATTERY_LATEST_SQL = f"""WITH {merged_points_cte(['battery_level'], None)}
SELECT device_id, max(time) AS time, arg_max(battery_level, (time, battery_level)) AS battery_level
FROM merged WHERE battery_level IS NOT NULL GROUP BY device_id"""


def group_bucket_mean_sql(by: str, field: str) -> str:
    return f"""WITH {merged_points_cte([field])}
SELECT {by}, make_timestamp(epoch_us(time) // {QUARTER_HOUR_US} * {QUARTER_HOUR_US}) AS bucket,
       '{field}' AS metric, avg({field}) AS value
FROM merged GROUP BY 1, 2 HAVING avg({field}) IS NOT NULL"""


def group_status_sql(by: str, field: str) -> str:
    return f"""WITH {merged_points_cte([field])},
per_bucket AS (
  SELECT {by}, epoch_us(time) // {QUARTER_HOUR_US} AS b, avg({field}) AS value FROM merged GROUP BY 1, 2
), latest AS (
  SELECT {by}, '{field}' AS metric,
         make_timestamp(max(b) FILTER (WHERE value IS NOT NULL) * {QUARTER_HOUR_US}) AS bucket,
         arg_max(value, b) FILTER (WHERE value IS NOT NULL) AS value
  FROM per_bucket GROUP BY {by}
)
SELECT {by}, bucket, value, {BAND_CASE} AS band FROM latest"""


DEVICE_BUCKET_MEAN_SQL = group_bucket_mean_sql("device_id", "temperature")
LOCATION_BUCKET_MEAN_SQL = group_bucket_mean_sql("location", "co2")
DEVICE_STATUS_SQL = group_status_sql("device_id", "temperature")
LOCATION_STATUS_SQL = group_status_sql("location", "co2")

THRESHOLD_ALERTS_SQL = f"""WITH series AS (
{series_sql({m: m for m in ('temperature', 'humidity', 'air_quality', 'co2', 'motion')},
            '2025-10-06 00:00:00', '2025-11-03 00:00:00', 3_600_000_000)}
), banded AS (
  SELECT metric, bucket, value, {BAND_CASE} AS band FROM series WHERE value IS NOT NULL
), changes AS (
  SELECT *, lag(band) OVER (PARTITION BY metric ORDER BY bucket) AS previous_band FROM banded
)
SELECT metric, bucket, value, band, previous_band
FROM changes WHERE previous_band IS NOT NULL AND band <> previous_band"""


def _rollup_block(f: str) -> str:
    return (f"SELECT device_id, make_timestamp(epoch_us(time) // 3600000000 * 3600000000) AS bucket, '{f}' AS metric, "
            f"count({f}) AS n, avg({f}) AS mean, min({f}) AS min, max({f}) AS max FROM merged GROUP BY 1, 2 "
            f"HAVING count({f}) > 0")


_ALL_FIELDS = ("temperature", "humidity", "pressure", "air_quality", "light", "sound_level", "co2", "motion",
               "battery_level")

DEVICE_HOURLY_ROLLUP_SQL = f"""WITH {merged_points_cte(list(_ALL_FIELDS), None)}
{chr(10).join(('UNION ALL ' if i else '') + _rollup_block(f) for i, f in enumerate(_ALL_FIELDS))}"""

# Documented sensor ranges, low and high inclusive.
_RANGES = {
    "temperature": (18, 30), "humidity": (40, 70), "pressure": (980, 1050), "air_quality": (20, 150),
    "light": (100, 1000), "sound_level": (30, 80), "co2": (350, 800), "battery_level": (10, 100),
}

OUT_OF_RANGE_READINGS_SQL = f"""WITH {merged_points_cte(list(_RANGES), None)}
{chr(10).join(
    ('UNION ALL ' if i else '')
    + f"SELECT CAST(make_timestamp(epoch_us(time) // 86400000000 * 86400000000) AS DATE) AS date, '{f}' AS metric, "
      f"count({f}) AS readings, count(*) FILTER (WHERE {f} < {lo}) AS below, "
      f"count(*) FILTER (WHERE {f} > {hi}) AS above FROM merged GROUP BY 1 HAVING count({f}) > 0"
    for i, (f, (lo, hi)) in enumerate(_RANGES.items()))}"""

BATTERY_DRAIN_SQL = f"""WITH {merged_points_cte(['battery_level'], None)}
SELECT device_id, count(*) AS readings, min(time) AS first_time, max(time) AS last_time,
       regr_slope(battery_level, epoch_us(time) / 3600000000.0) AS percent_per_hour
FROM merged WHERE battery_level IS NOT NULL GROUP BY device_id"""
