"""Randomised payloads (made up for the test): the Spark ingest chain agrees with the plain rules."""

from __future__ import annotations

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import payload_rules as R
from pointstream.operators import ingest as I
from pointstream.schema import ENVELOPE

ARRIVAL = dt.datetime(2025, 11, 20, 8, 30, 0, 250000, tzinfo=dt.timezone.utc)
KEYS = [*R.FIELDS, "device_id", "location", "timestamp", "Temperature", "CO2", "extra"]

numbers = st.one_of(
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0, 1, 0.0, 1.0, -0.0, 1e300, 5e-324]),
)
texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%f")
    ),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S") + "Z"
    ),
    st.integers(946684800, 2208988800),
    st.sampled_from(["nope", "", "2025-13-45T25:61:00Z", "2025-11-03T10:00:00+02:00", "2025-11-03T10:00:00-05:30"]),
)
values = st.one_of(numbers, texts, st.booleans(), st.none(), times, st.lists(st.integers(), max_size=2))
# Tags are text, whole numbers, booleans or null; other JSON values as tags have no single text form.
tags = st.one_of(texts, st.integers(-(2**40), 2**40), st.booleans(), st.none())
fields = st.dictionaries(st.sampled_from([k for k in KEYS if k not in ("device_id", "location")]), values, max_size=7)
payload = st.builds(
    lambda f, t: {**f, **t}, fields, st.dictionaries(st.sampled_from(["device_id", "location"]), tags, max_size=2)
)


def encode(doc: dict, cut: int | None) -> bytes:
    text = json.dumps(doc, allow_nan=True)
    return text.encode("utf-8")[:cut] if cut is not None else text.encode("utf-8")


@settings(max_examples=6, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(payload, st.one_of(st.none(), st.integers(0, 40))), min_size=40, max_size=80))
def test_random_payloads_follow_the_rules(spark, docs):
    values = [encode(doc, cut) for doc, cut in docs]
    rows = [(None, v, "iot-sensors", 0, i, ARRIVAL) for i, v in enumerate(values)]
    env = spark.createDataFrame(rows, ENVELOPE)
    got = collections.Counter(
        (r.time, r.device_id, r.location, *[r[f] for f in R.FIELDS], r.seq) for r in I.envelope_to_points(env).collect()
    )
    want = collections.Counter(p for i, v in enumerate(values) if (p := R.point_of(v, ARRIVAL, i)) is not None)
    assert got == want, (
        [(values[k[-1]], k) for k in (got - want)][:3],
        [(values[k[-1]], k) for k in (want - got)][:3],
    )
    rejected = {r.offset: r.reason for r in I.reject_messages(env).collect()}
    assert rejected == {i: R.reject_reason(v) for i, v in enumerate(values) if R.point_of(v, ARRIVAL, i) is None}
