"""Reference SQL (DuckDB dialect) for the point-store jobs, over a ``sensor_points`` view."""

from __future__ import annotations

from pointstream.plans.dashboard_sql import REPORT_END, REPORT_START, series_sql

FIELD_LIST = "temperature, humidity, pressure, air_quality, light, sound_level, co2, motion, battery_level"

WRITE_POINTS_SQL = "SELECT * FROM sensor_points"

SCAN_MEASUREMENT_SQL = """SELECT time, device_id, location, temperature, humidity
FROM sensor_points WHERE measurement = 'iot_data'"""

FILTER_TIME_RANGE_SQL = f"""SELECT * FROM sensor_points
WHERE time BETWEEN TIMESTAMPTZ '{REPORT_START}+00' AND TIMESTAMPTZ '{REPORT_END}+00'"""

COMPACT_POINTS_SQL = """SELECT measurement, time, device_id, location,
  (max({'s': seq, 'v': temperature}) FILTER (WHERE temperature IS NOT NULL)).v AS temperature,
  (max({'s': seq, 'v': humidity}) FILTER (WHERE humidity IS NOT NULL)).v AS humidity,
  (max({'s': seq, 'v': pressure}) FILTER (WHERE pressure IS NOT NULL)).v AS pressure,
  (max({'s': seq, 'v': air_quality}) FILTER (WHERE air_quality IS NOT NULL)).v AS air_quality,
  (max({'s': seq, 'v': light}) FILTER (WHERE light IS NOT NULL)).v AS light,
  (max({'s': seq, 'v': sound_level}) FILTER (WHERE sound_level IS NOT NULL)).v AS sound_level,
  (max({'s': seq, 'v': co2}) FILTER (WHERE co2 IS NOT NULL)).v AS co2,
  (max({'s': seq, 'v': motion}) FILTER (WHERE motion IS NOT NULL)).v AS motion,
  (max({'s': seq, 'v': battery_level}) FILTER (WHERE battery_level IS NOT NULL)).v AS battery_level,
  max(seq) AS seq, max(processed_time) AS processed_time,
  CAST(make_timestamp(epoch_us(time) // 86400000000 * 86400000000) AS DATE) AS date
FROM sensor_points
GROUP BY measurement, device_id, location, time"""

MULTI_SERIES_SQL = series_sql({"pressure": "P", "light": "L", "co2": "CO2"})

# Four weeks of history at the automatic width for 1000 points: one hour.
DOWNSAMPLE_SQL = f"""SELECT bucket, metric, value, CAST(3600 AS BIGINT) AS width_seconds
FROM ({series_sql({'temperature': 'temperature'}, '2025-10-06 00:00:00', '2025-11-03 00:00:00', 3_600_000_000)})"""
