"""Reference SQL (DuckDB dialect) for the log jobs that need no JSON parsing, over ``sensor_messages``."""

from __future__ import annotations

READ_MESSAGES_SQL = """SELECT key, value, topic, partition, "offset", timestamp
FROM sensor_messages WHERE topic = 'iot-sensors'"""

DECODE_ENVELOPE_SQL = """SELECT decode(key) AS key, decode(value) AS value, timestamp AS arrival_time, "offset" AS seq
FROM sensor_messages WHERE topic = 'iot-sensors'"""

REPLAYED_RECORDS_SQL = """SELECT decode(key) AS key, decode(value) AS value,
       count(*) AS copies,
       count(DISTINCT (partition, "offset")) AS offsets,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM sensor_messages WHERE topic = 'iot-sensors'
GROUP BY key, value HAVING count(*) > 1"""

RELAY_TOPIC_SQL = """SELECT CAST(NULL AS BLOB) AS key, encode(payload) AS value, 'iot-sensors' AS topic,
       received_at AS timestamp
FROM mqtt_messages WHERE topic = 'iot/sensors'"""
