"""Summaries of all fields at several bucket widths, kept current while messages stream in.

A summary holds the number, sum, least and greatest of a bucket's values. Each
micro-batch is merged into the versioned store first. Then the narrow buckets it touched
are summed up again from the store's points, and the wider ones around them from the
narrow summaries. So late points and replaced values count, however late they come, and
a long trend reads summaries only.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.functions.time import MICROS_PER_SECOND, bucket_start, ts_lit, utc_date
from pointstream.operators import ingest as I
from pointstream.operators.series import bucket_grid, grid_size, in_grid
from pointstream.schema import FIELDS, INGEST_TOPIC, MEASUREMENT
from pointstream.session import configure_job
from pointstream.sources.log import read_messages
from pointstream.sources.versions import PointVersions
from pointstream.streaming.aggregates import land_update, landed_rows, latest_rows
from pointstream.streaming.ingest import _trigger
from pointstream.streaming.upsert import upsert_batch

# Bucket widths in seconds, each a multiple of the one before.
WIDTHS = (900, 3600, 86_400)
KEY = ("width_seconds", "metric", "bucket")
SUMMARY = (
    T.StructType()
    .add("width_seconds", T.LongType())
    .add("metric", T.StringType())
    .add("bucket", T.TimestampType())
    .add("n", T.LongType())
    .add("total", T.DoubleType())
    .add("minimum", T.DoubleType())
    .add("maximum", T.DoubleType())
)


def summaries(points: DataFrame, width: int) -> DataFrame:
    """The summary of every field and bucket with a value in it."""
    value = lambda f: F.col(f).cast("double")
    by_field = lambda f: F.struct(F.count(f).alias("n"), F.sum(value(f)).alias("total"), F.min(value(f)).alias("minimum"), F.max(value(f)).alias("maximum"))
    wide = points.groupBy(bucket_start("time", width * MICROS_PER_SECOND).alias("bucket")).agg(*[by_field(f).alias(f) for f in FIELDS])
    long = wide.unpivot("bucket", list(FIELDS), "metric", "summary").where("summary.n > 0")
    return long.select(F.lit(width).cast("bigint").alias("width_seconds"), "metric", "bucket", "summary.*")


def widened(narrow: DataFrame, width: int) -> DataFrame:
    """The summaries of wider buckets, from all narrower ones in them."""
    merged = narrow.groupBy("metric", bucket_start("bucket", width * MICROS_PER_SECOND).alias("bucket")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum")
    )
    return merged.select(F.lit(width).cast("bigint").alias("width_seconds"), *merged.columns)


def all_widths(narrow: DataFrame, widths=WIDTHS) -> DataFrame:
    """Narrow summaries together with the wider ones that they make up."""
    levels = narrow
    for width in widths[1:]:
        levels = levels.unionByName(widened(narrow, width))
    return levels


def start_view(store: PointVersions, out: str, widths=WIDTHS) -> None:
    """Makes the summaries of all points in the store the first rows of the view ``out``."""
    points = store.points().where(F.col("measurement") == MEASUREMENT)
    land_update(all_widths(summaries(points, widths[0]), widths), 0, KEY, out, SUMMARY)


def update_view(store: PointVersions, batch: DataFrame, batch_id: int, out: str, widths=WIDTHS) -> None:
    """Brings the buckets that a batch of stored points touched up to date."""
    narrow = bucket_start("time", widths[0] * MICROS_PER_SECOND)
    touched = batch.where(F.col("measurement") == MEASUREMENT).select(narrow.alias("touched")).distinct().cache()
    dates = [r.date for r in touched.select(utc_date("touched").alias("date")).distinct().collect()]
    if dates:
        points = store.points(dates=dates).where(F.col("measurement") == MEASUREMENT)
        fresh = summaries(points.join(touched, narrow == F.col("touched"), "left_semi"), widths[0]).cache()
        # What the view holds of the widest buckets around them, with the fresh summaries in place of the old ones.
        held = latest_rows(landed_rows(batch.sparkSession, out, SUMMARY).where(F.col("width_seconds") == widths[0]), KEY).drop("batch_id")
        widest = lambda column: bucket_start(column, widths[-1] * MICROS_PER_SECOND)
        around = touched.select(widest("touched").alias("around")).distinct()
        held = held.join(around, widest("bucket") == F.col("around"), "left_semi").join(fresh, list(KEY), "left_anti")
        wide = all_widths(held.unionByName(fresh), widths).where(F.col("width_seconds") > widths[0])
        land_update(fresh.unionByName(wide), batch_id, KEY, out, SUMMARY)
        fresh.unpersist()
    touched.unpersist()


def start_rollups(spark: SparkSession, source: str | None, store: str, out: str, checkpoint: str, trigger=None, widths=WIDTHS, **reading):
    """Starts the stream of the log into the versioned store ``store`` and the summaries ``out``.

    The summaries begin with what the store holds. ``reading`` goes to
    :func:`read_messages`, such as ``format="kafka"`` and ``options``.
    """
    configure_job(spark)
    stream = read_messages(spark, source, topic=INGEST_TOPIC, streaming=True, **reading)
    points = I.stamp_processing_time(I.envelope_to_points(stream, INGEST_TOPIC, carry=("arrival_time", "partition")))
    versions, name = PointVersions(spark, store), f"{zlib.crc32(checkpoint.encode()):08x}"
    start_view(versions, out, widths)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_batch(versions, batch, batch_id, name)
        update_view(versions, batch, batch_id + 1, out, widths)
        batch.unpersist()

    return _trigger(points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update), trigger).start()


def read_rollups(spark: SparkSession, out: str, start=None, end=None) -> DataFrame:
    """The current summaries, with means, of all buckets or those that begin between ``start`` and ``end``."""
    landed = landed_rows(spark, out, SUMMARY)
    if start is not None:
        landed = landed.where(F.col("bucket").between(ts_lit(start), ts_lit(end)))
    mean = (F.col("total") / F.col("n")).alias("mean")
    return latest_rows(landed, KEY).select(*KEY, "n", mean, "minimum", "maximum")


def rollup_trend(spark: SparkSession, out: str, field: str, start, end, max_points: int, widths=WIDTHS) -> DataFrame:
    """A gap-filled trend of at most ``max_points`` buckets, or of the widest ones, that reads summaries only.

    The first and last bucket count whole, also where the range starts or ends inside them.
    """
    width = next((w for w in widths if grid_size(start, end, w) <= max_points), widths[-1])
    wanted = (F.col("metric") == field) & (F.col("width_seconds") == width) & in_grid(F.col("bucket"), start, end, width)
    means = latest_rows(landed_rows(spark, out, SUMMARY).where(wanted), KEY).select("bucket", (F.col("total") / F.col("n")).alias("value"))
    trend = bucket_grid(spark, start, end, width).join(means, "bucket", "left")
    return trend.select("bucket", F.lit(field).alias("metric"), "value", F.lit(width).cast("bigint").alias("width_seconds"))
