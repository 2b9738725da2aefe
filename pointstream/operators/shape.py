"""Fewer points for a chart that keep a series' shape and extremes.

The series is cut into groups of equally many points, and from each the point stays that
forms the largest triangle with the point kept before and the mean of the next group. The
size of such a triangle grows evenly in one direction, so only corners of a group's convex
hull can have the largest. Every task first reduces the points it holds to such corners:
however many points a device has, few of them travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hull(times: list[float], values: list[float]) -> list[int]:
    """Positions of the convex hull's corners among points with ascending times, points on its edges included."""
    kept = set()
    for sign in (1, -1):
        side: list[int] = []
        for n in range(len(times)):
            while len(side) > 1:
                a, b = side[-2], side[-1]
                left = (values[b] - values[a]) * (times[n] - times[a])
                right = (values[n] - values[a]) * (times[b] - times[a])
                # Within rounding of the edge counts as on it.
                if sign * (left - right) >= -1e-12 * max(abs(left), abs(right)):
                    break
                side.pop()
            side.append(n)
        kept.update(side)
    return sorted(kept)


CORNERS = "device_id string, group int, at bigint, value double, n bigint, at_sum double, value_sum double, from bigint"


def corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hulls of the parts of groups in each batch, with the parts' number, sums and first time."""
    for batch in batches:
        rows = batch.sort_values(["device_id", "group", "at"], ignore_index=True)
        if rows.empty:
            continue
        at, value, group = rows["at"].to_numpy(), rows["value"].to_numpy(), rows.groupby(["device_id", "group"], sort=False).ngroup().to_numpy()
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        since = (at - at[starts][group]).astype(float)
        parts = pd.DataFrame({"n": np.bincount(group), "at_sum": np.add.reduceat(since, starts), "value_sum": np.add.reduceat(value, starts), "from": at[starts]})
        since, value = since.tolist(), value.tolist()
        kept = [a + n for a, b in zip(starts, [*starts[1:], len(rows)]) for n in hull(since[a:b], value[a:b])]
        yield pd.concat([rows.loc[kept].reset_index(drop=True), parts.loc[group[kept]].reset_index(drop=True)], axis=1)


def largest_triangles(rows: pd.DataFrame) -> pd.DataFrame:
    """The point that stays from each group of one device, in order; the first and last group are the ends."""
    rows = rows.sort_values(["group", "at"])
    start = rows["at"].iloc[0]
    parts = rows.drop_duplicates(["group", "from"])
    sums = parts.assign(at_sum=parts["at_sum"] + parts["n"] * (parts["from"] - start).astype(float)).groupby("group")[["n", "at_sum", "value_sum"]].sum()
    mean_at, mean_value = (sums["at_sum"] / sums["n"]).to_numpy(), (sums["value_sum"] / sums["n"]).to_numpy()
    at, value = (rows["at"] - start).to_numpy(float), rows["value"].to_numpy()
    bounds = np.flatnonzero(np.diff(rows["group"], prepend=-2))
    kept = [0]
    for n in range(1, len(bounds) - 1):
        some, last = slice(bounds[n], bounds[n + 1]), kept[-1]
        area = np.abs((at[last] - mean_at[n + 1]) * (value[some] - value[last]) - (at[last] - at[some]) * (mean_value[n + 1] - value[last]))
        kept.append(bounds[n] + int(area.argmax()))
    return rows.iloc[kept][["device_id", "at", "value"]]


def numbered(series: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 in time order, and ``n``, the number of points, per device; numbers within a day at a time."""
    day = F.floor(F.col("at") / 86_400_000_000)
    series = series.withColumn("day", day)
    days = series.groupBy("device_id", "day").agg(F.count("*").alias("of_day"))
    of_device = Window.partitionBy("device_id")
    before = F.coalesce(F.sum("of_day").over(of_device.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("device_id", "day", before.alias("before"), F.sum("of_day").over(of_device).alias("n"))
    in_day = Window.partitionBy("device_id", "day").orderBy("at")
    return series.join(days, ["device_id", "day"]).withColumn("place", F.col("before") + F.row_number().over(in_day) - 1)


def keep_shape(points: DataFrame, field: str, most: int = 50) -> DataFrame:
    """At most ``most`` (over 4) real readings of ``field`` per device: ``device_id``, ``metric``, ``time``, ``value``.

    Series of up to ``most`` points stay whole. Otherwise the first and last point, the earliest with the greatest
    and the least value, and one per group stay. At equal times only the largest value counts.
    """
    groups = most - 4
    present = points.where(F.col(field).isNotNull() & F.col("time").isNotNull())
    series = present.groupBy("device_id", F.unix_micros("time").alias("at")).agg(F.max(F.col(field).cast("double")).alias("value"))
    series = numbered(series)
    inner = F.col("n") - 2
    group = F.when((F.col("n") > most) & F.col("place").between(1, inner), F.expr(f"({groups} * place + n - 3) div (n - 2) - 1"))
    series = series.withColumn("group", group.cast("int"))

    hulls = series.where("group IS NOT NULL").select("device_id", "group", "at", "value").mapInPandas(corners, CORNERS)
    ends = series.where((F.col("n") > most) & ((F.col("place") == 0) | (F.col("place") == F.col("n") - 1)))
    ends = ends.select("device_id", F.when(F.col("place") == 0, -1).otherwise(groups).alias("group"), "at", "value", F.lit(1).cast("bigint").alias("n"),
                       F.lit(0.0).alias("at_sum"), F.col("value").alias("value_sum"), F.col("at").alias("from"))

    chosen = hulls.unionByName(ends).groupBy("device_id").applyInPandas(largest_triangles, "device_id string, at bigint, value double")
    extremes = series.where(F.col("n") > most).groupBy("device_id").agg(
        F.min(F.struct(-F.col("value"), "at"))["at"].alias("high_at"), F.max("value").alias("high"),
        F.min(F.struct("value", "at"))["at"].alias("low_at"), F.min("value").alias("low"),
    )
    pick = lambda end: extremes.select("device_id", F.col(f"{end}_at").alias("at"), F.col(end).alias("value"))
    whole = series.where((F.col("n") <= most) | (F.col("place") == F.col("n") - 1)).select("device_id", "at", "value")
    kept = chosen.unionByName(pick("high")).unionByName(pick("low")).unionByName(whole).dropDuplicates(["device_id", "at"])
    return kept.select("device_id", F.lit(field).alias("metric"), F.timestamp_micros("at").alias("time"), "value")
