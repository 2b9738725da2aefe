"""Randomised readings (made up for the test): publish, then read back by the ingest rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointstream.operators import ingest as I
from pointstream.operators.publish import publish_keyed_json, publish_unkeyed_json
from pointstream.schema import FIELDS, READING

text = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=15))
double = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
motion = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
stamp = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))
reading = st.tuples(text, stamp, *[motion if f == "motion" else double for f in FIELDS], text)


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(reading, min_size=20, max_size=60))
def test_published_json_reads_back(spark, rows):
    readings = spark.createDataFrame(rows, READING).withColumn("_id", F.monotonically_increasing_id())
    keep = ("_id",)
    for published, column in ((publish_keyed_json(readings, keep=keep), "value"),
                              (publish_unkeyed_json(readings, keep=keep), "payload")):
        text_col = F.col(column).cast("string").alias("value")
        parsed = I.parse_json(published.select("_id", text_col))
        back = {r._id: r for r in I.flatten_readings(parsed, carry=("_id",)).transform(I.coerce_fields).collect()}
        for r in readings.collect():
            b = back[r._id]
            assert (b.device_id, b.location, b.timestamp) == (r.device_id, r.location, r.timestamp)
            for f in FIELDS:
                v = r[f]
                assert b[f] == (None if v is None or (isinstance(v, float) and not math.isfinite(v)) else v)
