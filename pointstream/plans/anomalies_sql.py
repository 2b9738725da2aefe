"""Reference SQL (DuckDB dialect) for readings far out from their device's week before, over a ``sensor_points`` view."""

from __future__ import annotations

from pointstream.plans.dashboard_sql import merged_points_cte

_FIELDS = ["temperature", "humidity", "pressure", "air_quality", "light", "sound_level", "co2", "battery_level"]

SENSOR_ANOMALIES_SQL = f"""WITH {merged_points_cte(_FIELDS, None)},
readings AS (
  UNPIVOT (SELECT * FROM merged WHERE device_id <> 'unknown' AND time IS NOT NULL) ON {', '.join(_FIELDS)} INTO NAME metric VALUE value
), judged AS (
  SELECT *, avg(value) OVER week AS baseline_mean, count(*) OVER week AS baseline_n, stddev_samp(value) OVER week AS deviation,
         min(value) OVER week AS low, max(value) OVER week AS high
  FROM readings
  WINDOW week AS (PARTITION BY metric, device_id ORDER BY epoch_us(time) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
)
SELECT metric, device_id, location, time, value, baseline_mean, baseline_n
FROM judged
WHERE baseline_n >= 10 AND CASE WHEN low = high THEN value <> low ELSE abs(value - baseline_mean) > 4 * deviation END"""
