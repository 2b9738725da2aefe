"""Live aggregates kept current from the message stream.

Bucket means run as a watermarked streaming aggregation in update mode:
each trigger emits the buckets it changed, and state of buckets older than
the watermark (greatest event time seen minus the lateness) is dropped, so
state stays bounded however long the stream runs. Updates land through
``foreachBatch`` in one folder per batch. The current value of a bucket is its
update from the latest batch. Every so many batches a folder holds the whole view
instead of an update, so a read never goes through more than a few folders.

A folder counts once it is written to the end and never changes after that, so
the view can be read at any moment while its stream runs.

The device register has no lateness limit: its state is one row per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pointstream.functions.bands import ALL_SENSOR_ALIASES, STATUS_METRICS
from pointstream.functions.time import duration_micros, ts_lit
from pointstream.operators import ingest as I
from pointstream.operators import series as S
from pointstream.operators.status import status_of_wide
from pointstream.schema import INGEST_TOPIC
from pointstream.session import complete_tables, configure_job
from pointstream.sources.log import read_messages
from pointstream.streaming.ingest import _trigger

# Every so many batches, a live view is written whole.
BATCHES_PER_SNAPSHOT = 50
SNAPSHOT = "view"


def stream_points(spark: SparkSession, source: str | None, topic: str = INGEST_TOPIC, **reading) -> DataFrame:
    """Unmerged points of a message stream, with their arrival time.

    ``reading`` goes to :func:`read_messages`, such as ``format="kafka"`` and ``options``.
    """
    configure_job(spark)
    stream = read_messages(spark, source, topic=topic, streaming=True, **reading)
    return I.envelope_to_points(stream, topic, carry=("arrival_time",))


def live_bucket_means(points: DataFrame, fields, every, lateness, start=None, end=None) -> DataFrame:
    """Watermarked per-bucket means of a point stream: bucket plus one column per field.

    With ``start``/``end``, points outside the range are not counted; the
    watermark still follows every point.
    """
    marked = points.withWatermark("time", f"{duration_micros(lateness)} microseconds")
    if start is not None:
        marked = marked.where(F.col("time").between(ts_lit(start), ts_lit(end)))
    grouped = marked.groupBy(F.window("time", f"{duration_micros(every)} microseconds").alias("w"))
    means = grouped.agg(*[F.avg(f).alias(f) for f in fields])
    return means.select(F.col("w.start").alias("bucket"), *fields)


def write_updates(updates: DataFrame, key, out: str, checkpoint: str, trigger=None):
    """Runs an update-mode stream of rows by ``key`` into the live view ``out``; returns the started query."""
    schema = updates.schema

    def land(batch: DataFrame, batch_id: int) -> None:
        land_update(batch, batch_id, key, out, schema)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(land)
    return _trigger(writer, trigger).start()


def land_update(rows: DataFrame, batch_id: int, key, out: str, schema: StructType) -> None:
    """Adds one batch of rows by ``key`` to the live view ``out``; one that it has already changes nothing."""
    whole = batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1
    name = f"{batch_id:012d}-{SNAPSHOT if whole else 'update'}"
    if name in complete_tables(rows.sparkSession, out):
        return  # a batch that ran before the stream was restarted
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if whole:
        rows = latest_rows(landed_rows(rows.sparkSession, out, schema).unionByName(rows), key)
    # An update is small; the hint gathers it into few files by size.
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{out}/{name}")


def landed_rows(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The last whole view and all updates after it, with their ``batch_id``."""
    names = complete_tables(spark, out)
    first = max((n for n, name in enumerate(names) if name.endswith(SNAPSHOT)), default=0)
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out}/{name}" for name in names[first:]])


def latest_rows(landed: DataFrame, key) -> DataFrame:
    """The row of every key from its latest batch."""
    values = [c for c in landed.columns if c not in key]
    return landed.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*key, "_v.*")


def current_rows(spark: SparkSession, out: str, key, schema_of: DataFrame) -> DataFrame:
    """The live view ``out`` as of now: the latest row of every key. Its stream may be running."""
    return latest_rows(landed_rows(spark, out, schema_of.schema), key).select(*schema_of.columns)


def run_live_means(spark, source, out, checkpoint, fields, every, lateness, start=None, end=None):
    """Runs the live bucket means until the available messages are consumed; returns wide rows.

    For a view that goes on, start :func:`write_updates` over
    :func:`live_bucket_means` with a trigger such as ``"10 seconds"`` and read it
    with :func:`current_rows` whenever needed.
    """
    means = live_bucket_means(stream_points(spark, source), fields, every, lateness, start, end)
    write_updates(means, ("bucket",), out, checkpoint).awaitTermination()
    return current_rows(spark, out, ("bucket",), means)


def bucket_means_long(wide: DataFrame, aliases: dict) -> DataFrame:
    """Wide live means as (bucket, metric, value) rows holding a value."""
    return S.to_long(wide, aliases).where(F.col("value").isNotNull())


def live_status(wide: DataFrame, metrics=STATUS_METRICS) -> DataFrame:
    """Status rows from live means: latest bucket with a mean per metric, band and label."""
    return status_of_wide(wide, list(metrics))


def live_trend(wide: DataFrame, start, end, every, aliases=ALL_SENSOR_ALIASES) -> DataFrame:
    """Live means on the range's full grid, gaps NULL."""
    filled = S.fill_grid(wide.where(S.in_grid(F.col("bucket"), start, end, every)), start, end, every)
    return S.to_long(filled, aliases).select("bucket", "metric", "value")


def live_device_register(points: DataFrame) -> DataFrame:
    """Per device: latest event time, latest arrival and number of points (stateful, no lateness)."""
    return points.groupBy("device_id").agg(
        F.max("time").alias("last_time"),
        F.max("arrival_time").alias("last_arrival"),
        F.count(F.lit(1)).alias("points"),
    )


def run_device_register(spark, source, out, checkpoint) -> DataFrame:
    """Runs the device register until the available messages are consumed; returns its rows."""
    register = live_device_register(stream_points(spark, source))
    write_updates(register, ("device_id",), out, checkpoint).awaitTermination()
    return current_rows(spark, out, ("device_id",), register)
