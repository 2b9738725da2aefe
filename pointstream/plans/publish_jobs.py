"""Publishing jobs: readings to log messages, and the MQTT-to-log relay."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pointstream.operators.publish import in_log, publish_keyed_json, publish_unkeyed_json as unkeyed_op, relay_topic as relay_op
from pointstream.plans import params as P
from pointstream.schema import INGEST_TOPIC, MQTT_SENSOR_TOPIC
from pointstream.session import configure_job, run_dir
from pointstream.sources.log import read_mqtt_landing, read_readings, write_messages


def publish_readings(spark: SparkSession, tables: str, out: str | None = None, broker: str | None = None):
    """Every typed reading as a keyed JSON message, sent to a broker or written to a landing folder in envelope shape.

    ``broker`` lists its bootstrap servers, as ``host:port`` joined by commas.
    """
    configure_job(spark)
    messages = publish_keyed_json(read_readings(spark, P.table(tables, "sensor_readings")), INGEST_TOPIC)
    if broker:
        write_messages(messages, format="kafka", options={"kafka.bootstrap.servers": broker})
        return messages
    path = out or run_dir(spark, "published")
    write_messages(in_log(messages), path)
    return spark.read.schema(messages.schema).parquet(path)


def publish_unkeyed_json(spark: SparkSession, tables: str, out: str | None = None):
    """Every typed reading as keyless JSON text on the MQTT sensor topic."""
    configure_job(spark)
    payloads = unkeyed_op(read_readings(spark, P.table(tables, "sensor_readings")), MQTT_SENSOR_TOPIC)
    path = out or run_dir(spark, "mqtt_published")
    payloads.write.mode("errorifexists").parquet(path)
    return spark.read.schema(payloads.schema).parquet(path)


def relay_topic(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None,
                source=MQTT_SENSOR_TOPIC, target=INGEST_TOPIC, broker: str | None = None):
    """Stream-to-stream relay of landed MQTT deliveries onto the ingest topic, at a ``broker`` or in a landing folder.

    Runs until the landed deliveries are consumed (``availableNow``), with a
    checkpoint so a restart resumes; returns the relayed records.
    """
    configure_job(spark)
    base = run_dir(spark, "relay")
    out = out or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    stream = read_mqtt_landing(spark, P.table(tables, "mqtt_messages"), streaming=True)
    relayed = relay_op(stream, source, target)
    writer = relayed.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True)
    if broker:
        writer.format("kafka").option("kafka.bootstrap.servers", broker).start().awaitTermination()
        return relay_op(read_mqtt_landing(spark, P.table(tables, "mqtt_messages")), source, target).select("key", "value", "topic", "timestamp")
    writer.format("parquet").start(out).awaitTermination()
    return spark.read.schema(relayed.schema).parquet(out).select("key", "value", "topic", "timestamp")
