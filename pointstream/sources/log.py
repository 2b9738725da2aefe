"""Message log and MQTT landing sources, in batch and as streams.

The log is read with the fixed envelope schema. From a broker the reader
uses Spark's Kafka source (``subscribe``, ``startingOffsets``,
``failOnDataLoss=false`` so gaps in offsets never fail the read); from a
landing folder it reads Parquet files of the same shape.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.schema import ENVELOPE, INGEST_TOPIC, MQTT_LANDING, READING


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names a single file (not a folder), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to stream from, and a file-name filter when the path names one file.

    A file stream source reads folders; a single landed file is streamed as
    its folder filtered to that file name.
    """
    if _is_file(spark, path):
        return posixpath.dirname(path), posixpath.basename(path)
    return path, None


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = INGEST_TOPIC,
    format: str = "parquet",
    options: dict | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message log in the envelope shape, optionally subscribed to one topic.

    ``format="kafka"`` reads a broker (``options`` must carry the bootstrap
    servers, and every topic is read if none is named); the default reads a
    landing folder or file. Starting position
    is the earliest record; for a stream it applies to the first start only,
    a restart continues from the checkpoint.
    """
    options = dict(options or {})
    if format == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("failOnDataLoss", "false")
        if topic is not None:
            options.setdefault("subscribe", topic)
        elif not {"subscribe", "assign"} & options.keys():
            options.setdefault("subscribePattern", ".*")
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**options).load()
        return df.select(*ENVELOPE.fieldNames())
    if streaming:
        folder, name = _stream_location(spark, path)
        if name is not None:
            options.setdefault("pathGlobFilter", name)
        reader = spark.readStream.schema(ENVELOPE).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(ENVELOPE).options(**options).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def read_mqtt_landing(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """MQTT deliveries as landed, with the fixed landing schema."""
    if not streaming:
        return spark.read.schema(MQTT_LANDING).parquet(path)
    folder, name = _stream_location(spark, path)
    reader = spark.readStream.schema(MQTT_LANDING)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings waiting to be published."""
    return spark.read.schema(READING).parquet(path)


def write_messages(messages: DataFrame, path: str | None = None, format: str = "parquet",
                   options: dict | None = None, mode: str = "append") -> None:
    """Writes envelope rows (``key``, ``value``, ``topic``) to a landing folder or a broker.

    ``format="kafka"`` publishes through Spark's Kafka sink (``options`` carry
    the bootstrap servers); each row's ``topic`` column names its topic.
    """
    writer = messages.write.options(**(options or {}))
    if format == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode(mode).format(format).save(path)
