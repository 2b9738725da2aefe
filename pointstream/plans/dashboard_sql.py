"""Reference SQL (DuckDB dialect) for the dashboard jobs, over a ``sensor_points`` view.

Each statement restates what its job returns, independently of the Spark
plan: writes merged per series and time (highest ``seq`` wins per field,
larger value on ties), epoch-aligned buckets from integer microseconds, a
generated grid for gap filling, and literal band steps. Tests run them on
DuckDB and compare with the Spark jobs row for row.
"""

from __future__ import annotations

REPORT_START = "2025-10-20 00:07:00"
REPORT_END = "2025-10-22 00:07:00"
QUARTER_HOUR_US = 900_000_000


def merged_points_cte(fields, start=REPORT_START, end=REPORT_END) -> str:
    """``merged``: iot_data points in the range (all when ``start`` is None), one per series and time."""
    cols = ",\n".join(
        f"    (max({{'s': seq, 'v': {f}}}) FILTER (WHERE {f} IS NOT NULL)).v AS {f}" for f in fields
    )
    in_range = "" if start is None else f"\n    AND time BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00'"
    return f"""merged AS (
  SELECT device_id, location, time,
{cols}
  FROM sensor_points
  WHERE measurement = 'iot_data'{in_range}
  GROUP BY device_id, location, time
)"""


def filled_cte(fields, width_us=QUARTER_HOUR_US, start=REPORT_START, end=REPORT_END) -> str:
    """``filled``: bucket index ``b`` of every grid bucket and each field's mean (NULL if none)."""
    means = ", ".join(f"avg({f}) AS {f}" for f in fields)
    picked = ", ".join(f"means.{f}" for f in fields)
    return f"""means AS (
  SELECT epoch_us(time) // {width_us} AS b, {means}
  FROM merged GROUP BY 1
), grid AS (
  SELECT range AS b
  FROM range(epoch_us(TIMESTAMPTZ '{start}+00') // {width_us}, epoch_us(TIMESTAMPTZ '{end}+00') // {width_us} + 1)
), filled AS (
  SELECT grid.b, {picked} FROM grid LEFT JOIN means USING (b)
)"""


def stacked(aliases: dict, width_us=QUARTER_HOUR_US) -> str:
    """(bucket, metric, value) rows of ``filled``, one block per aliased field."""
    return "\nUNION ALL\n".join(
        f"SELECT make_timestamp(b * {width_us}) AS bucket, '{alias}' AS metric, CAST({f} AS DOUBLE) AS value FROM filled"
        for f, alias in aliases.items()
    )


# Band of each status metric's value, steps written out as on the dashboard.
BAND_CASE = """CASE
    WHEN value IS NULL THEN NULL
    WHEN metric = 'temperature' THEN CASE WHEN value >= 30 THEN 'red' WHEN value >= 25 THEN 'yellow'
                                          WHEN value >= 20 THEN 'green' ELSE 'blue' END
    WHEN metric = 'humidity' THEN CASE WHEN value >= 70 THEN 'blue' WHEN value >= 60 THEN 'green'
                                       WHEN value >= 40 THEN 'yellow' ELSE 'red' END
    WHEN metric = 'air_quality' THEN CASE WHEN value >= 150 THEN 'red' WHEN value >= 100 THEN 'orange'
                                          WHEN value >= 50 THEN 'yellow' ELSE 'green' END
    WHEN metric = 'co2' THEN CASE WHEN value >= 800 THEN 'red' WHEN value >= 600 THEN 'orange'
                                  WHEN value >= 400 THEN 'yellow' ELSE 'green' END
    WHEN metric = 'motion' THEN CASE WHEN value >= 0.5 THEN 'red' ELSE 'green' END
  END"""

MOTION_LABEL_CASE = """CASE WHEN metric = 'motion' AND value = 0 THEN 'No Motion'
       WHEN metric = 'motion' AND value = 1 THEN 'Motion Detected' END"""

STATUS_FIELDS = ("temperature", "humidity", "air_quality", "co2", "motion")
TREND_ALIASES = {
    "temperature": "Temperature",
    "humidity": "Humidity",
    "pressure": "Pressure",
    "air_quality": "Air Quality",
    "light": "Light",
    "sound_level": "Sound Level",
    "co2": "CO2",
    "battery_level": "Battery Level",
}


def status_sql(fields, start=REPORT_START, end=REPORT_END, width_us=QUARTER_HOUR_US, label=True) -> str:
    """Latest non-null bucket mean per metric with its band (and label)."""
    label_col = f",\n  {MOTION_LABEL_CASE} AS label" if label else ""
    return f"""WITH {merged_points_cte(fields, start, end)},
{filled_cte(fields, width_us, start, end)},
series AS (
{stacked({f: f for f in fields}, width_us)}
), latest AS (
  SELECT metric,
         max(bucket) FILTER (WHERE value IS NOT NULL) AS bucket,
         arg_max(value, bucket) FILTER (WHERE value IS NOT NULL) AS value
  FROM series GROUP BY metric
)
SELECT metric, bucket, value,
  {BAND_CASE} AS band{label_col}
FROM latest"""


def series_sql(aliases: dict, start=REPORT_START, end=REPORT_END, width_us=QUARTER_HOUR_US) -> str:
    """Gap-filled series of several aliased fields."""
    return f"""WITH {merged_points_cte(list(aliases), start, end)},
{filled_cte(list(aliases), width_us, start, end)}
{stacked(aliases, width_us)}"""


BUCKET_MEAN_SQL = f"""WITH {merged_points_cte(['temperature'])}
SELECT make_timestamp(epoch_us(time) // {QUARTER_HOUR_US} * {QUARTER_HOUR_US}) AS bucket,
       'temperature' AS metric, avg(temperature) AS value
FROM merged GROUP BY 1 HAVING avg(temperature) IS NOT NULL"""

FILL_NULL_BUCKETS_SQL = series_sql({"temperature": "temperature"})

LAST_NOT_NULL_SQL = f"""WITH {merged_points_cte(['temperature'])},
{filled_cte(['temperature'])}
SELECT 'temperature' AS metric,
       make_timestamp(max(b) FILTER (WHERE temperature IS NOT NULL) * {QUARTER_HOUR_US}) AS bucket,
       arg_max(temperature, b) FILTER (WHERE temperature IS NOT NULL) AS value
FROM filled"""

STATUS_TEMPERATURE_SQL = status_sql(["temperature"], label=False)
STATUS_HUMIDITY_SQL = status_sql(["humidity"], label=False)
STATUS_AIR_QUALITY_SQL = status_sql(["air_quality"], label=False)
STATUS_CO2_SQL = status_sql(["co2"], label=False)
STATUS_MOTION_SQL = status_sql(["motion"])
STATUS_BOARD_SQL = status_sql(list(STATUS_FIELDS))
# Last 15 minutes before 2025-11-03 00:00:00, in 1-minute buckets.
STATUS_NOW_SQL = status_sql(list(STATUS_FIELDS), "2025-11-02 23:45:00", "2025-11-03 00:00:00", 60_000_000)

TREND_TEMPERATURE_HUMIDITY_SQL = series_sql({"temperature": "Temperature", "humidity": "Humidity"})
TREND_ALL_SENSORS_SQL = series_sql(TREND_ALIASES)

CLASSIFY_THRESHOLDS_SQL = f"""SELECT bucket, metric, value,
  {BAND_CASE} AS band
FROM ({FILL_NULL_BUCKETS_SQL})"""

MAP_VALUE_LABELS_SQL = f"""SELECT bucket, metric, value,
  {MOTION_LABEL_CASE} AS label
FROM ({series_sql({'motion': 'motion'})})"""

DASHBOARD_REFRESH_SQL = f"""SELECT 'status_' || metric AS panel, metric, bucket, value, band, label
FROM ({STATUS_BOARD_SQL})
UNION ALL
SELECT 'trend_temperature_humidity', metric, bucket, value, NULL, NULL FROM ({TREND_TEMPERATURE_HUMIDITY_SQL})
UNION ALL
SELECT 'trend_all_sensors', metric, bucket, value, NULL, NULL FROM ({TREND_ALL_SENSORS_SQL})"""
