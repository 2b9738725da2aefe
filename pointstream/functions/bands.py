"""Threshold bands, value labels and series aliases of the monitoring dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour steps of the five status panels: the base band below the first step,
# then (threshold, band) pairs in ascending order; a value equal to a step
# takes that step's band.
STATUS_STEPS: dict[str, tuple[str, tuple[tuple[float, str], ...]]] = {
    "temperature": ("blue", ((20, "green"), (25, "yellow"), (30, "red"))),
    "humidity": ("red", ((40, "yellow"), (60, "green"), (70, "blue"))),
    "air_quality": ("green", ((50, "yellow"), (100, "orange"), (150, "red"))),
    "co2": ("green", ((400, "yellow"), (600, "orange"), (800, "red"))),
    "motion": ("green", ((0.5, "red"),)),
}
STATUS_METRICS = tuple(STATUS_STEPS)

# Text shown for exact values of the motion status; other values get no label.
MOTION_LABELS: dict[float, str] = {0: "No Motion", 1: "Motion Detected"}

# Series aliases of the two trend panels, in panel order.
TEMPERATURE_HUMIDITY_ALIASES = {"temperature": "Temperature", "humidity": "Humidity"}
ALL_SENSOR_ALIASES = {
    "temperature": "Temperature",
    "humidity": "Humidity",
    "pressure": "Pressure",
    "air_quality": "Air Quality",
    "light": "Light",
    "sound_level": "Sound Level",
    "co2": "CO2",
    "battery_level": "Battery Level",
}


def band_expr(value: Column, base: str, steps) -> Column:
    """Band of the highest step ``<= value``, the base band below the first, NULL for NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for threshold, band in sorted(steps, key=lambda s: s[0], reverse=True):
        expr = expr.when(value >= F.lit(float(threshold)), F.lit(band))
    return expr.otherwise(F.lit(base))


def metric_band_expr(metric: Column, value: Column, steps_by_metric=None) -> Column:
    """Band of ``value`` by the steps of the row's ``metric``; NULL for other metrics."""
    steps_by_metric = STATUS_STEPS if steps_by_metric is None else steps_by_metric
    expr = None
    for name, (base, steps) in steps_by_metric.items():
        cond = metric == F.lit(name)
        band = band_expr(value, base, steps)
        expr = F.when(cond, band) if expr is None else expr.when(cond, band)
    return expr


def label_expr(value: Column, mapping=None) -> Column:
    """Text of a value that equals a mapped key exactly, else NULL."""
    mapping = MOTION_LABELS if mapping is None else mapping
    expr = None
    for key, text in mapping.items():
        cond = value == F.lit(float(key))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr.otherwise(F.lit(None).cast("string"))


# Documented operating range of each sensor field (low, high), both ends inclusive:
# temperature 18-30 C, humidity 40-70 %, pressure 980-1050 hPa, air quality 20-150 ppm,
# light 100-1000 lux, sound level 30-80 dB, CO2 350-800 ppm, battery level 10-100 %.
DOCUMENTED_RANGES: dict[str, tuple[float, float]] = {
    "temperature": (18, 30),
    "humidity": (40, 70),
    "pressure": (980, 1050),
    "air_quality": (20, 150),
    "light": (100, 1000),
    "sound_level": (30, 80),
    "co2": (350, 800),
    "battery_level": (10, 100),
}
