"""Publishing readings as messages, relaying topics, and exporting line protocol.

All encoders are Spark expressions (``to_json``, ``concat_ws``,
``regexp_replace``), so publishing a table is a projection that runs where
the data lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.payload import finite_or_null
from pointstream.schema import DOUBLE_FIELDS, FIELDS, INGEST_TOPIC, MQTT_SENSOR_TOPIC

# Payload time with microseconds: ISO-8601 UTC with 'Z', or zone-less UTC wall time.
ZONED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ZONELESS_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def payload_json(readings: DataFrame, time_format: str = ZONED_TIME_FORMAT) -> Column:
    """JSON text of a reading: present fields only, NaN and infinities left out."""
    parts = [F.col("device_id"), F.col("timestamp")]
    parts += [finite_or_null(F.col(f)).alias(f) if f in DOUBLE_FIELDS else F.col(f) for f in FIELDS]
    parts.append(F.col("location"))
    return F.to_json(F.struct(*parts), {"timestampFormat": time_format, "timeZone": "UTC"})


def publish_keyed_json(readings: DataFrame, topic: str = INGEST_TOPIC, keep=()) -> DataFrame:
    """One keyed message per reading: key is the device id (NULL when empty), value its JSON.

    ``keep`` names reading columns to carry beside the message, such as a lineage id.
    """
    key = F.nullif(F.col("device_id"), F.lit("")).cast("binary")
    return readings.select(
        key.alias("key"),
        payload_json(readings).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        *keep,
    )


def in_log(messages: DataFrame) -> DataFrame:
    """Messages in the full envelope shape, numbered and timed as a log does on receipt.

    Each writing task is a partition of its own, so offsets rise without a shuffle.
    """
    return messages.withColumns({
        "partition": F.spark_partition_id(),
        "offset": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
        "timestamp": F.current_timestamp(),
    })


def publish_unkeyed_json(readings: DataFrame, topic: str = MQTT_SENSOR_TOPIC, keep=()) -> DataFrame:
    """One keyless JSON text per reading, with zone-less UTC times, as an MQTT producer sends."""
    return readings.select(
        F.lit(topic).alias("topic"),
        payload_json(readings, ZONELESS_TIME_FORMAT).alias("payload"),
        *keep,
    )


def relay_topic(mqtt: DataFrame, source: str = MQTT_SENSOR_TOPIC, target: str = INGEST_TOPIC) -> DataFrame:
    """Forwards deliveries of one MQTT topic to a log topic as keyless, unvalidated records.

    The result has the envelope shape; the landing id stands in for the
    offset and the partition is NULL.
    """
    return mqtt.where(F.col("topic") == F.lit(source)).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit(target).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("msg_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
    )


def escape_tag(value: Column) -> Column:
    """Line-protocol escaping of a measurement or tag value: backslash before ',', '=' and ' '."""
    return F.regexp_replace(value, r"([,= ])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One line-protocol line per point: measurement and tags, present fields, time in ns.

    A point without any field has no valid line and is left out.
    """
    fields = []
    for f in FIELDS:
        text = F.concat(F.col(f).cast("string"), F.lit("i")) if f == "motion" else F.col(f).cast("string")
        fields.append(F.when(F.col(f).isNotNull(), F.concat(F.lit(f + "="), text)))
    head = F.concat(
        escape_tag(F.col("measurement")),
        F.lit(",device_id="),
        escape_tag(F.col("device_id")),
        F.lit(",location="),
        escape_tag(F.col("location")),
    )
    nanos = (F.unix_micros("time").cast("decimal(38,0)") * F.lit(1000)).cast("string")
    present = F.coalesce(*[F.col(f).cast("double") for f in FIELDS]).isNotNull()
    return points.where(present).select(F.concat_ws(" ", head, F.concat_ws(",", *fields), nanos).alias("line"))
