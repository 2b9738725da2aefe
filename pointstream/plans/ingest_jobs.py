"""Batch jobs over the landed message log and MQTT deliveries.

Ingest is a projection from the log scan, regrouped by date for the partitioned
point writer. Merging jobs add one shuffle on the series key.
Each job takes ``(spark, tables)``, ``tables`` being the folder holding the
landed tables; jobs that store output write a new folder under the
session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.bands import STATUS_METRICS
from pointstream.functions.time import duration_micros, ts_lit
from pointstream.operators import ingest as I
from pointstream.operators import series as S
from pointstream.operators.merge import compact_points as compact_op
from pointstream.operators.merge import merge_newest, merge_points as merge_op
from pointstream.operators.publish import relay_topic as relay_op
from pointstream.operators.status import status_of_wide
from pointstream.plans import params as P
from pointstream.schema import FIELDS, INGEST_TOPIC, MEASUREMENT, MQTT_SENSOR_TOPIC, POINT_COLUMNS, SERIES_KEY
from pointstream.session import configure_job, run_dir, shuffle_partitions_for
from pointstream.sources.log import read_messages, read_mqtt_landing
from pointstream.sources.store import read_points, write_points


def _log(spark: SparkSession, tables: str, topic: str | None = INGEST_TOPIC) -> DataFrame:
    configure_job(spark)
    return read_messages(spark, P.table(tables, "sensor_messages"), topic=topic)


def _mqtt(spark: SparkSession, tables: str) -> DataFrame:
    configure_job(spark)
    return read_mqtt_landing(spark, P.table(tables, "mqtt_messages"))


def _store_and_read(spark: SparkSession, points: DataFrame, name: str, path: str | None = None,
                    mode: str = "append") -> DataFrame:
    path = path or run_dir(spark, name)
    write_points(points, path, mode=mode, rebalance=True)
    return read_points(spark, path)


# ---- the ingest chain, step by step ---------------------------------------------------


def read_messages_job(spark, tables, topic=INGEST_TOPIC):
    """The landed log in the envelope shape, subscribed to one topic."""
    return _log(spark, tables, topic)


def decode_envelope(spark, tables):
    """Key and value as text, arrival time and offset of each ingest-topic record."""
    return I.decode_envelope(_log(spark, tables)).select("key", "value", "arrival_time", "seq")


def flatten_readings(spark, tables):
    """The twelve payload fields as columns, with arrival time and offset."""
    parsed = I.parse_json(I.decode_envelope(_log(spark, tables)))
    return I.flatten_readings(parsed, carry=("arrival_time", "seq"))


def coerce_fields(spark, tables):
    """Readings with NaN and infinite values turned into NULL."""
    return flatten_readings(spark, tables).transform(I.coerce_fields)


def default_tags(spark, tables):
    """Coerced readings with 'unknown' for a missing device or location."""
    return coerce_fields(spark, tables).transform(I.default_tags)


def resolve_event_time(spark, tables):
    """Each reading's event time: payload time, else arrival time."""
    resolved = coerce_fields(spark, tables).transform(I.resolve_event_time)
    return resolved.select("seq", "timestamp", "arrival_time", "time")


def drop_empty_points(spark, tables):
    """Tagged, timed readings that carry at least one sensor field."""
    readings = default_tags(spark, tables).transform(I.resolve_event_time).transform(I.drop_empty_points)
    return readings.select("device_id", "time", *FIELDS, "location", "seq")


def to_points(spark, tables):
    """Readings shaped as points, without the processing stamp."""
    return I.envelope_to_points(_log(spark, tables))


def prune_null_fields(spark, tables):
    """Each ingested point with a sparse map of its present fields."""
    return I.prune_null_fields(I.envelope_to_points(_log(spark, tables)))


def stamp_processing_time(spark, tables):
    """Every ingest-topic record's offset with the run's processing time."""
    decoded = I.decode_envelope(_log(spark, tables))
    return I.stamp_processing_time(decoded.select("seq"))


# ---- whole ingest runs ------------------------------------------------------------------


def batch_ingest(spark, tables, out: str | None = None, parse_tasks: int | None = None):
    """Backfill: every landed ingest-topic message becomes a stored point.

    Repeated messages give repeated points (the store is append-only; merging
    happens on read). Returns the written table. Points are regrouped by date
    for writing, so any log lands as a few files per date. ``parse_tasks``
    deals the records out to that many tasks first, for a log that arrives in
    too few splits to keep the cluster busy.
    """
    raw = _log(spark, tables)
    points = I.ingest(raw.repartition(parse_tasks) if parse_tasks else raw)
    return _store_and_read(spark, points, "batch_ingest", out)


def ingest_counts(spark, tables):
    """Records in, points out, rejected, and the outcome of one backfill run."""
    return I.ingest_counts(_log(spark, tables))


def reject_messages(spark, tables, out: str | None = None):
    """Quarantine table of ingest-topic records that give no point, with the reason."""
    rejected = I.reject_messages(_log(spark, tables))
    path = out or run_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def mqtt_points(mqtt: DataFrame, carry=()) -> DataFrame:
    """Points of relayed MQTT sensor deliveries; ``seq`` is the landing id."""
    relayed = relay_op(mqtt, MQTT_SENSOR_TOPIC, INGEST_TOPIC)
    return I.envelope_to_points(relayed, INGEST_TOPIC, MEASUREMENT, carry)


def mqtt_relay_ingest(spark, tables, out: str | None = None):
    """Relays the MQTT sensor topic onto the ingest topic and stores its points."""
    points = I.stamp_processing_time(mqtt_points(_mqtt(spark, tables))).select(*POINT_COLUMNS)
    return _store_and_read(spark, points, "mqtt_ingest", out)


def ingest_all_sources(spark, tables):
    """Points of the log and of relayed MQTT deliveries, merged per series and time.

    Newest write: latest arrival, then the log before MQTT, then higher
    partition and offset (or landing id).
    """
    carry = ("arrival_time", "partition")
    log = I.envelope_to_points(_log(spark, tables), carry=carry).withColumn("_source", F.lit(1))
    mqtt = mqtt_points(_mqtt(spark, tables), carry).withColumn("_source", F.lit(0))
    union = log.unionByName(mqtt)
    merged = merge_newest(union, SERIES_KEY, ("arrival_time", "_source", "partition", "seq"), FIELDS)
    return merged.select("measurement", "time", "device_id", "location", *FIELDS)


def merge_points(spark, tables):
    """Freshly ingested points merged per series and time by arrival order."""
    points = I.envelope_to_points(_log(spark, tables), carry=("arrival_time", "partition"))
    return merge_op(points)


def compact_points(spark, tables, out: str | None = None):
    """Compacts the append-only store into a new table, one point per series and time; refuses an existing ``out``."""
    configure_job(spark)
    path = P.table(tables, "sensor_points")
    with shuffle_partitions_for(spark, path):
        return _store_and_read(spark, compact_op(read_points(spark, path)), "compacted", out, "errorifexists")


def messages_to_status(spark, tables, start=P.INGEST_REPORT_START, end=P.INGEST_REPORT_END, every=P.REPORT_EVERY):
    """End to end: ingest, merge by arrival, bucket means, latest non-null mean and band of five metrics.

    The range filter runs before the merge (a merge group never spans
    times), so only points of the range are shuffled.
    """
    points = I.envelope_to_points(_log(spark, tables), carry=("arrival_time", "partition"))
    metrics = list(STATUS_METRICS)
    in_range = points.where(F.col("time").between(ts_lit(start), ts_lit(end)))
    merged = merge_op(in_range, fields=metrics)
    return status_of_wide(S.bucket_means(merged, metrics, every), metrics)


def late_arrivals(spark, tables, lateness=P.LATENESS):
    """Points whose event and arrival times differ by more than the lateness, late or ahead."""
    points = I.envelope_to_points(_log(spark, tables), carry=("arrival_time",))
    limit = duration_micros(lateness) / 1e6
    lag = (F.unix_micros("arrival_time") - F.unix_micros("time")) / F.lit(1e6)
    kind = F.when(lag > F.lit(limit), F.lit("late")).when(lag < F.lit(-limit), F.lit("ahead"))
    listed = points.select(
        "seq", "device_id", "time", F.col("arrival_time").alias("arrival"), lag.alias("lag_seconds"), kind.alias("kind")
    )
    return listed.where(F.col("kind").isNotNull())


def replayed_records(spark, tables):
    """Key/value pairs held more than once by the log, with copies and distinct offsets.

    Records can be large, so duplicates are found on two 64-bit hashes of
    key and value first: only the hashes and offsets are shuffled for the
    whole log. The records of duplicated hash pairs are then regrouped by
    their exact bytes (a hash collision cannot merge different records; a
    pair that turns out single is dropped). Copies collapse map-side in both
    aggregations, so a pair repeated across a large share of the log never
    reaches one task whole, and the candidate set is small enough for
    adaptive execution to broadcast it into the second scan.
    """
    log = _log(spark, tables).withColumns({"_hk": F.xxhash64("key"), "_hv": F.xxhash64("value")})
    per_offset = log.groupBy("_hk", "_hv", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_offset.groupBy("_hk", "_hv").agg(F.sum("n").alias("copies")).where(F.col("copies") > 1)
    candidates = log.join(repeated.select("_hk", "_hv"), ["_hk", "_hv"], "left_semi")
    exact = candidates.groupBy("key", "value", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    pairs = exact.groupBy("key", "value").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("offsets"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    return pairs.where(F.col("copies") > 1).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "copies",
        "offsets",
        "first_arrival",
        "last_arrival",
    )
