"""Time-bucketed series over stored points: means, gap filling, latest value.

Buckets are tumbling, half-open, aligned to the Unix epoch and labelled by
their start. A range ``[start, end]`` is inclusive at both ends; its grid
runs from the bucket holding ``start`` to the bucket holding ``end``, so the
first bucket may begin before ``start`` (only points at or after ``start``
count).

Plan shape: range scan (pushed down) -> merge (one shuffle on the series
key) -> per-bucket ``avg`` with map-side partial aggregation (a tiny
shuffle: one row per bucket per task) -> join with the generated grid. The
grid and the means both have at most one row per bucket, a size fixed by
the parameters; Spark picks the join by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.time import bucket_start, duration_micros, grid_bounds
from pointstream.operators.merge import compact_points
from pointstream.schema import MEASUREMENT
from pointstream.sources.store import filter_time_range

# Candidate bucket widths of the automatic interval, smallest first; past the
# last one whole days are used.
AUTO_WIDTHS_SECONDS = (
    1, 2, 5, 10, 15, 30,
    60, 120, 300, 600, 900, 1800,
    3600, 7200, 10800, 21600, 43200,
)


def monitored_points(points: DataFrame, start, end, fields, measurement: str = MEASUREMENT, merge: bool = True) -> DataFrame:
    """Points of one measurement in ``[start, end]``, merged per series and time.

    Only the columns the merge and the named fields need are read.
    """
    cols = ["measurement", "time", "device_id", "location", "seq", *fields]
    if "date" in points.columns:
        cols.append("date")
    df = points.select(*cols).where(F.col("measurement") == F.lit(measurement))
    if start is not None:
        df = filter_time_range(df, start, end)
    if merge:
        df = compact_points(df.drop("date"), fields=fields)
    return df


def bucket_means(points: DataFrame, fields, every, by=()) -> DataFrame:
    """Wide means: one row per (by..., bucket) with one ``avg`` column per field.

    An integer field gives a double mean; absent values are ignored.
    """
    width = duration_micros(every)
    bucketed = points.withColumn("bucket", bucket_start("time", width))
    return bucketed.groupBy(*by, "bucket").agg(*[F.avg(f).alias(f) for f in fields])


def to_long(wide: DataFrame, aliases: dict, ids=("bucket",)) -> DataFrame:
    """Stacks wide field columns into (ids..., metric, value), metric being the alias."""
    renamed = wide.select(*ids, *[F.col(f).cast("double").alias(a) for f, a in aliases.items()])
    return renamed.unpivot(list(ids), [renamed[a] for a in aliases.values()], "metric", "value")


def bucket_mean(points: DataFrame, field: str, start, end, every, by=(), measurement: str = MEASUREMENT) -> DataFrame:
    """Mean of one field per bucket over a range; buckets without a value are absent."""
    merged = monitored_points(points, start, end, [field], measurement)
    wide = bucket_means(merged, [field], every, by)
    long = to_long(wide, {field: field}, ids=(*by, "bucket"))
    return long.where(F.col("value").isNotNull()).select(*by, "bucket", "metric", "value")


def bucket_grid(spark: SparkSession, start, end, every) -> DataFrame:
    """Every bucket start of the range's grid, as column ``bucket``."""
    width = duration_micros(every)
    lo, hi = grid_bounds(start, end, width)
    slices = (hi - lo + 1) // 100_000 + 1
    ids = spark.range(lo, hi + 1, numPartitions=slices)
    return ids.select(F.timestamp_micros(F.col("id") * F.lit(width)).alias("bucket"))


def grid_size(start, end, every) -> int:
    lo, hi = grid_bounds(start, end, duration_micros(every))
    return hi - lo + 1


def fill_grid(wide: DataFrame, start, end, every) -> DataFrame:
    """The wide means on the full grid: empty buckets get NULL in every field column."""
    return bucket_grid(wide.sparkSession, start, end, every).join(wide, "bucket", "left")


def multi_series(points: DataFrame, aliases: dict, start, end, every, measurement: str = MEASUREMENT) -> DataFrame:
    """Several aliased field series on one grid, gaps NULL, from one scan and one merge."""
    fields = list(aliases)
    merged = monitored_points(points, start, end, fields, measurement)
    wide = fill_grid(bucket_means(merged, fields, every), start, end, every)
    return to_long(wide, aliases).select("bucket", "metric", "value")


def fill_null_buckets(points: DataFrame, field: str, start, end, every, measurement: str = MEASUREMENT) -> DataFrame:
    """Every grid bucket of the range with the field's mean, NULL where it has none."""
    return multi_series(points, {field: field}, start, end, every, measurement)


def last_not_null(series: DataFrame, key=("metric",)) -> DataFrame:
    """Per metric, the latest bucket whose value is not NULL, and that value.

    A metric whose buckets are all NULL gives one row with NULL bucket and value.
    """
    present_bucket = F.when(F.col("value").isNotNull(), F.col("bucket"))
    return series.groupBy(*key).agg(
        F.max(present_bucket).alias("bucket"),
        F.max_by(F.col("value"), present_bucket).alias("value"),
    )


def choose_width_seconds(start, end, max_points: int) -> int:
    """Smallest candidate width whose grid over the range has at most ``max_points`` buckets."""
    if max_points < 1:
        raise ValueError("max_points must be positive")
    for seconds in AUTO_WIDTHS_SECONDS:
        if grid_size(start, end, seconds) <= max_points:
            return seconds
    days = 1
    while grid_size(start, end, days * 86_400) > max_points:
        days += 1
    return days * 86_400


def downsample(points: DataFrame, field: str, start, end, max_points: int, measurement: str = MEASUREMENT) -> DataFrame:
    """The gap-filled series with the bucket width picked to fit ``max_points``."""
    seconds = choose_width_seconds(start, end, max_points)
    series = fill_null_buckets(points, field, start, end, seconds, measurement)
    return series.withColumn("width_seconds", F.lit(seconds).cast("long"))


def in_grid(column: Column, start, end, every) -> Column:
    """True when a bucket start lies on the range's grid."""
    width = duration_micros(every)
    lo, hi = grid_bounds(start, end, width)
    micros = F.unix_micros(column)
    return micros.between(F.lit(lo * width), F.lit(hi * width))
