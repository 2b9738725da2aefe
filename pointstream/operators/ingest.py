"""Ingest operators: from landed log records to tagged time-series points.

Each operator is a ``DataFrame -> DataFrame`` function usable with
``df.transform`` on a batch or a streaming DataFrame alike. The chain is

    decode_envelope -> parse_json -> flatten_readings -> coerce_fields
    -> default_tags -> resolve_event_time -> drop_empty_points -> to_points

All of it is built from Spark expressions: no shuffle, no Python UDF, so the
whole chain runs inside one whole-stage-codegen stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.functions.payload import (
    calendar_time,
    dated_time,
    decode_utf8,
    finite_or_null,
    is_json_object,
    numeric_epoch_time,
    parse_payload,
)
from pointstream.functions.time import utc_date
from pointstream.schema import (
    DOUBLE_FIELDS,
    FIELDS,
    INGEST_TOPIC,
    MEASUREMENT,
    PAYLOAD,
    POINT_COLUMNS,
    UNKNOWN_TAG,
)

# Columns carried alongside a reading so later steps can order writes.
_CARRY = ("arrival_time", "seq", "partition")


def select_topic(envelope: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """Records of one topic; the name is compared exactly."""
    return envelope.where(F.col("topic") == F.lit(topic))


def decode_envelope(envelope: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text; the record time becomes ``arrival_time``.

    The offset is kept as ``seq`` (it orders writes of one partition) and the
    partition is kept beside it.
    """
    return envelope.select(
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        F.col("timestamp").alias("arrival_time"),
        F.col("offset").alias("seq"),
        F.col("partition"),
    )


def parse_json(df: DataFrame, schema: T.StructType = PAYLOAD, column: str = "value") -> DataFrame:
    """Adds ``data``, the payload parsed against the fixed schema (all NULL when unreadable).

    The parse stands behind a generator, which later filters are not moved
    across, so it runs once per record.
    """
    return df.select("*", F.explode(F.array(parse_payload(F.col(column), schema))).alias("data"))


def flatten_readings(df: DataFrame, carry=_CARRY) -> DataFrame:
    """Lifts the parsed payload to top-level reading columns; the record key is dropped.

    A payload time given as a fractional epoch number is read here from the
    payload text, only for rows whose parsed time is NULL. A time outside
    years 1 to 9999 counts as unparseable.
    """
    kept = [c for c in carry if c in df.columns]
    flat = df.select("data.*", *kept, *([] if "value" in kept else ["value"]))
    stamp = F.coalesce(dated_time(F.col("timestamp"), F.col("value")), numeric_epoch_time(F.col("value")))
    flat = flat.withColumn("timestamp", calendar_time(stamp))
    return flat if "value" in kept else flat.drop("value")


def coerce_fields(df: DataFrame) -> DataFrame:
    """Doubles that are NaN or infinite become NULL; motion stays an integer.

    Nothing is filled, clamped or range-checked.
    """
    return df.withColumns(
        {f: finite_or_null(F.col(f)).cast("double") for f in DOUBLE_FIELDS}
        | {"motion": F.col("motion").cast("int")}
    )


def default_tags(df: DataFrame, tags=("device_id", "location"), default: str = UNKNOWN_TAG) -> DataFrame:
    """A NULL tag becomes ``default``; any text, even empty, is kept as it is."""
    return df.withColumns({t: F.coalesce(F.col(t), F.lit(default)) for t in tags})


def resolve_event_time(df: DataFrame, event: str = "timestamp", arrival: str = "arrival_time") -> DataFrame:
    """Adds ``time``: the payload time, or the arrival time when the payload has none."""
    return df.withColumn("time", F.coalesce(F.col(event), F.col(arrival)))


def has_any_field(fields=FIELDS) -> Column:
    """True when at least one sensor field is present (zero counts as present)."""
    return F.coalesce(*[F.col(f).cast("double") for f in fields]).isNotNull()


def drop_empty_points(df: DataFrame, fields=FIELDS) -> DataFrame:
    """Drops readings with no sensor field at all."""
    return df.where(has_any_field(fields))


def to_points(df: DataFrame, measurement: str = MEASUREMENT, carry=()) -> DataFrame:
    """Shapes readings as points: measurement, time, tags, fields, seq and UTC date."""
    cols = [c for c in POINT_COLUMNS if c not in ("processed_time",)]
    df = df.withColumn("measurement", F.lit(measurement)).withColumn("date", utc_date("time"))
    return df.select(*cols, *carry)


def stamp_processing_time(df: DataFrame) -> DataFrame:
    """Adds ``processed_time``: one value per query run or micro-batch."""
    return df.withColumn("processed_time", F.current_timestamp())


def typed_readings(envelope: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """Decoded, parsed, flattened, coerced and tagged readings with their event time.

    Keeps ``value`` and ``key`` text for quarantine reporting; rows that will
    not become points are still present here.
    """
    decoded = decode_envelope(select_topic(envelope, topic))
    parsed = parse_json(decoded)
    flat = flatten_readings(parsed, carry=("arrival_time", "seq", "partition", "key", "value"))
    return flat.transform(coerce_fields).transform(default_tags).transform(resolve_event_time)


def envelope_to_points(
    envelope: DataFrame,
    topic: str = INGEST_TOPIC,
    measurement: str = MEASUREMENT,
    carry=(),
) -> DataFrame:
    """The full ingest chain without the processing stamp.

    ``carry`` names extra reading columns to keep, such as ``arrival_time``
    and ``partition`` for merging by arrival order.
    """
    readings = typed_readings(envelope, topic)
    return readings.transform(drop_empty_points).transform(lambda d: to_points(d, measurement, carry))


def ingest(envelope: DataFrame, topic: str = INGEST_TOPIC, measurement: str = MEASUREMENT) -> DataFrame:
    """Points ready to store: the ingest chain plus ``processed_time``, in store column order."""
    points = envelope_to_points(envelope, topic, measurement)
    return stamp_processing_time(points).select(*POINT_COLUMNS)


def reject_reason(value: Column) -> Column:
    """Why a record with no point was rejected: ``unreadable`` or ``no_fields``."""
    return F.when(is_json_object(value), F.lit("no_fields")).otherwise(F.lit("unreadable"))


def reject_messages(envelope: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """Records of the topic that give no point, with the reason.

    Exactly the complement of :func:`envelope_to_points` over the topic.
    """
    readings = typed_readings(envelope, topic)
    rejected = readings.where(~has_any_field())
    return rejected.select(
        "partition",
        F.col("seq").alias("offset"),
        F.col("arrival_time").alias("timestamp"),
        "key",
        "value",
        reject_reason(F.col("value")).alias("reason"),
    )


def ingest_counts(envelope: DataFrame, topic: str = INGEST_TOPIC) -> DataFrame:
    """One row: records in, points out, rejected, and the run's outcome; one scan, no shuffle."""
    readings = typed_readings(envelope, topic)
    counts = readings.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(has_any_field()).alias("points_out"),
    )
    return counts.select(
        "rows_in",
        "points_out",
        (F.col("rows_in") - F.col("points_out")).alias("rejected"),
        outcome_expr(F.col("rows_in"), F.col("points_out")).alias("outcome"),
    )


def outcome_expr(rows_in: Column, points_out: Column) -> Column:
    return (
        F.when(rows_in == 0, F.lit("no data"))
        .when(points_out == 0, F.lit("no valid points"))
        .otherwise(F.lit("points written"))
    )


def prune_null_fields(points: DataFrame, fields=FIELDS, keep=("seq", "time", "device_id", "location")) -> DataFrame:
    """Adds ``fields``: a map holding only the fields present in each point (motion as a double)."""
    entries = []
    for f in fields:
        entries += [F.lit(f), F.col(f).cast("double")]
    full = F.create_map(*entries)
    return points.select(*keep, F.map_filter(full, lambda k, v: v.isNotNull()).alias("fields"))
