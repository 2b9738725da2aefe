"""Merging writes that share a series and time, as a time-series store does.

The store is append-only, so one series and time can hold several writes:
replays, retries and late re-writes. Merging keeps one point per
(measurement, device_id, location, time); each field takes its value from
the newest write in which it is present.

Plan: one shuffle on the full series key (fine-grained, so a hot device
spreads over many tasks), with map-side partial aggregation so copies of
one write collapse before they are shuffled. Each field is reduced with
``max(struct(order..., value))`` restricted to rows where it is present:
the struct compares the ordering columns first and the value last, which is
both "newest wins" and the tie-break on equal order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.time import utc_date
from pointstream.schema import FIELDS, POINT_COLUMNS, SERIES_KEY


def _order_struct(order, *extra: Column) -> Column:
    parts = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    return F.struct(*parts, *extra)


def newest_value(field: str, order, with_order: bool = False) -> Column:
    """The field's value from the newest write where it is present; larger value on ties.

    ``with_order`` keeps the order columns before the value ``_v``, for comparing results of several groups.
    """
    present = F.col(field).isNotNull()
    newest = F.max(F.when(present, _order_struct(order, F.col(field).alias("_v"))))
    return newest if with_order else newest.getField("_v")


def merge_newest(
    df: DataFrame,
    keys=SERIES_KEY,
    order=("seq",),
    fields=FIELDS,
    newest=(),
    largest=(),
) -> DataFrame:
    """One row per key; fields from their newest present write.

    ``newest`` columns are taken from the newest write of the group as a
    whole, ``largest`` columns are the group maximum.
    """
    aggs = [newest_value(f, order).alias(f) for f in fields]
    if newest:
        latest = F.max(_order_struct(order, *[F.col(c).alias(c) for c in newest]))
        aggs.append(latest.alias("_newest"))
    aggs += [F.max(c).alias(c) for c in largest]
    merged = df.groupBy(*keys).agg(*aggs)
    if newest:
        merged = merged.select(
            *[c for c in merged.columns if c != "_newest"],
            *[F.col("_newest").getField(c).alias(c) for c in newest],
        )
    return merged


def compact_points(points: DataFrame, fields=FIELDS) -> DataFrame:
    """One point per series and time; fields by highest ``seq``, then larger value.

    ``seq`` and ``processed_time`` are the group maxima and ``date`` the UTC
    date of ``time``. Idempotent: compacting the output again changes nothing.
    """
    largest = [c for c in ("seq", "processed_time") if c in points.columns]
    merged = merge_newest(points, SERIES_KEY, ("seq",), fields, largest=largest)
    merged = merged.withColumn("date", utc_date("time"))
    cols = [c for c in POINT_COLUMNS if c in merged.columns]
    return merged.select(*cols)


def merge_points(points: DataFrame, order=("arrival_time", "partition", "seq"), fields=FIELDS) -> DataFrame:
    """Merges freshly ingested points by arrival order (arrival time, partition, offset).

    ``seq``, ``partition`` and ``arrival_time`` come from the newest write.
    """
    merged = merge_newest(points, SERIES_KEY, order, fields, newest=("seq", "partition", "arrival_time"))
    return merged.select(*SERIES_KEY[:1], "time", *SERIES_KEY[1:3], *fields, "seq", "partition", "arrival_time")


def upsert_merge(stored: DataFrame, new_points: DataFrame) -> DataFrame:
    """Merges new log points into stored points: new writes are newer than stored ones.

    Among new points the order is arrival time, partition, offset; among
    stored points it is ``seq`` (then the larger value).
    """
    old = stored.select(
        *SERIES_KEY, *FIELDS, "seq", "processed_time",
        F.lit(0).alias("_new"),
        F.lit(None).cast("timestamp").alias("arrival_time"),
        F.lit(None).cast("int").alias("partition"),
    )
    new = new_points.select(
        *SERIES_KEY, *FIELDS, "seq", "processed_time",
        F.lit(1).alias("_new"), "arrival_time", "partition",
    )
    order = ("_new", "arrival_time", "partition", "seq")
    merged = merge_newest(old.unionByName(new), SERIES_KEY, order, FIELDS, newest=("seq",), largest=("processed_time",))
    return merged.withColumn("date", utc_date("time")).select(*POINT_COLUMNS)
