"""Fixed schemas and names of the sensor data model.

Every schema here is declared, never inferred: the message log is read with
``ENVELOPE``, each JSON payload is parsed against ``PAYLOAD``, and the point
store has the columns of ``POINT``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic the devices publish to and the ingest job subscribes to.
INGEST_TOPIC = "iot-sensors"
# MQTT topic of device readings, relayed onto the ingest topic.
MQTT_SENSOR_TOPIC = "iot/sensors"
# Measurement name of every point the ingest writes.
MEASUREMENT = "iot_data"
# Tag value used when a reading carries no device id or location.
UNKNOWN_TAG = "unknown"

TAGS = ("device_id", "location")

# The nine sensor fields of a reading, in payload order; motion is a 0/1 integer.
FIELDS = (
    "temperature",
    "humidity",
    "pressure",
    "air_quality",
    "light",
    "sound_level",
    "co2",
    "motion",
    "battery_level",
)
INT_FIELDS = ("motion",)
DOUBLE_FIELDS = tuple(f for f in FIELDS if f not in INT_FIELDS)

# Kafka-style record envelope: the shape of the landed message log.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Deliveries landed from the MQTT broker before relaying.
MQTT_LANDING = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retained", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def _field_type(name: str) -> T.DataType:
    return T.IntegerType() if name in INT_FIELDS else T.DoubleType()


# JSON payload of one device message; every key is optional.
PAYLOAD = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(f, _field_type(f)) for f in FIELDS]
    + [T.StructField("location", T.StringType())]
)

# Typed readings waiting to be published.
READING = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(f, _field_type(f)) for f in FIELDS]
    + [T.StructField("location", T.StringType())]
)

# One stored point: measurement, time, two tags, nine sparse fields, the log
# offset it came from (orders writes), when it was processed, and its UTC date.
POINT = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
    + [T.StructField(f, _field_type(f)) for f in FIELDS]
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("processed_time", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
)
POINT_COLUMNS = tuple(POINT.fieldNames())
SERIES_KEY = ("measurement", "device_id", "location", "time")
PARTITION_COLUMNS = ("measurement", "date")
