"""Status values: the latest bucket mean of a metric, its colour band and label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.functions.bands import MOTION_LABELS, STATUS_STEPS, band_expr, label_expr, metric_band_expr
from pointstream.operators.series import last_not_null


def classify_thresholds(df: DataFrame, base: str, steps, value: str = "value", out: str = "band") -> DataFrame:
    """Adds the band of the highest step reached by ``value``; the base band below the first step."""
    return df.withColumn(out, band_expr(F.col(value), base, steps))


def map_value_labels(df: DataFrame, mapping=None, value: str = "value", out: str = "label") -> DataFrame:
    """Adds a text label for values equal to a mapped value exactly; NULL otherwise."""
    return df.withColumn(out, label_expr(F.col(value), mapping or MOTION_LABELS))


def status_of(series: DataFrame, labelled=("motion",), steps_by_metric=None) -> DataFrame:
    """Per metric of a gap-filled series: latest non-null mean, its band and label.

    ``metric`` holds field names; bands follow their status steps and only the
    ``labelled`` metrics get a label.
    """
    steps_by_metric = STATUS_STEPS if steps_by_metric is None else steps_by_metric
    latest = last_not_null(series)
    label = F.when(F.col("metric").isin(list(labelled)), label_expr(F.col("value")))
    return latest.select(
        "metric",
        "bucket",
        "value",
        metric_band_expr(F.col("metric"), F.col("value"), steps_by_metric).alias("band"),
        label.alias("label"),
    )


def latest_of_wide(wide: DataFrame, metrics) -> DataFrame:
    """Per metric, the latest bucket with a non-null mean and that mean, from wide bucket means.

    One global aggregate (a single row even when there are no buckets), so a
    metric without data still gets its row, with NULL bucket and value.
    """
    aggs = []
    for m in metrics:
        present = F.when(F.col(m).isNotNull(), F.col("bucket"))
        aggs += [F.max(present).alias(f"{m}__bucket"), F.max_by(F.col(m).cast("double"), present).alias(f"{m}__value")]
    row = wide.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}__bucket").alias("bucket"), F.col(f"{m}__value").alias("value"))
            for m in metrics
        ]
    )
    return row.select(F.inline(entries))


def status_of_wide(wide: DataFrame, metrics, labelled=("motion",), steps_by_metric=None) -> DataFrame:
    """Status rows (metric, bucket, value, band, label) straight from wide bucket means."""
    steps_by_metric = STATUS_STEPS if steps_by_metric is None else steps_by_metric
    latest = latest_of_wide(wide, list(metrics))
    label = F.when(F.col("metric").isin(list(labelled)), label_expr(F.col("value")))
    return latest.select(
        "metric",
        "bucket",
        "value",
        metric_band_expr(F.col("metric"), F.col("value"), steps_by_metric).alias("band"),
        label.alias("label"),
    )
